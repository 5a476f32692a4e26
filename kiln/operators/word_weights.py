"""Sentiment words with weights of their own, and segmentation by any function from a text to its words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kiln.functions.text import HAN_CHARACTERS
from kiln.operators.joins import broadcast_if_small
from kiln.runtime import cut_lineage, ship_package

#: A function from a text, which is never null, to its words in order.
Segmenter = Callable[[str], list[str]]


def longest_match(words: list[str], stop: list[str] = ()) -> Segmenter:
    """Cut the Chinese characters of a text into the longest words of a dictionary, else single characters.

    Words are looked up in a hashed set, longest first, and only in lengths that
    words with the same first character have.  The time for a text therefore
    depends on the length of the words and hardly on their number.  ``stop`` words
    guide the cuts like all others but are left out.
    """
    chinese, other = re.compile(f"[{HAN_CHARACTERS}]+"), re.compile(f"[^{HAN_CHARACTERS}]+")
    known = {w for w in (*words, *stop) if chinese.fullmatch(w)}
    dropped = frozenset(stop)
    lengths: dict[str, list[int]] = {}
    for first in {w[0] for w in known}:
        lengths[first] = []
    for word in sorted(known, key=len, reverse=True):
        if len(word) not in lengths[word[0]]:
            lengths[word[0]].append(len(word))

    def segment(text: str) -> list[str]:
        text, at, found = other.sub("", text), 0, []
        while at < len(text):
            size = next((n for n in lengths.get(text[at], ()) if text[at : at + n] in known), 1)
            found.append(text[at : at + size])
            at += size
        return [w for w in found if w not in dropped]

    return segment


def with_tokens(reviews: DataFrame, segment: Segmenter, text: str = "review_text") -> DataFrame:
    """``reviews`` with the words of each text in ``tokens``; a null text has none."""
    ship_package(reviews.sparkSession)
    schema = StructType([*reviews.schema.fields, StructField("tokens", ArrayType(StringType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [segment(t) if t is not None else [] for t in batch[text].to_pylist()]
            columns = [c.cast(f.type) for c, f in zip(batch.columns, arrow)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, arrow[-1].type)], schema=arrow)

    return reviews.mapInArrow(run, schema)


def learn_word_weights(reviews: DataFrame, words: DataFrame) -> DataFrame:
    """(word, reviews, weight) for every distinct word of ``words``, from reviews with tokens and original_star.

    A word's weight is the mean star rating of the reviews that use it, less the
    mean of all reviews.  Reviews without a rating don't count, and a word that no
    rated review uses weighs 0.
    """
    rated = reviews.where("original_star IS NOT NULL")
    mean = rated.agg(F.avg("original_star")).first()[0]
    words = broadcast_if_small(words.select("word").distinct())
    used = rated.select("original_star", F.explode(F.array_distinct("tokens")).alias("word")).join(words, "word", "left_semi")
    means = used.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("original_star").alias("_mean"))
    return words.join(means, "word", "left").select(
        "word", F.coalesce("reviews", F.lit(0)).alias("reviews"), F.coalesce(F.col("_mean") - F.lit(mean), F.lit(0.0)).alias("weight")
    )


def score_words(reviews: DataFrame, scores: DataFrame, names: list[str]) -> DataFrame:
    """Add to each review, for every column in ``names``, the sum over its tokens of that column of ``scores`` (word, ...).

    Repeated tokens count each time, tokens without a score count 0.  Tokens are
    added up where they are, so that one row per review is shuffled.
    """
    reviews = cut_lineage(reviews.withColumn("_row", F.monotonically_increasing_id()))
    tokens = reviews.select("_row", F.explode("tokens").alias("word"))
    sums = tokens.join(broadcast_if_small(scores), "word").groupBy("_row").agg(*[F.sum(n).alias(n) for n in names])
    return reviews.join(sums, "_row", "left").drop("_row").na.fill(0, names)
