"""Dictionary segmentation and scoring by joins, for dictionaries too large to inline.

Small dictionaries are compiled into the plan (see ``reviews``).  Beyond
that size the same rules run as joins:

* every substring of a review's Chinese text up to the longest word length
  is a candidate; a semi-join with the vocabulary finds, per position, the
  longest word starting there;
* a JVM-side fold over the positions takes the longest word (or one
  character) and jumps past it, exactly like the inline pattern;
* stop words are removed by an anti-join and polarity is summed after a
  join to the word lists.

Per-review lists hold at most one entry per character of that review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import HAN_CHARACTERS, keep_han
from kiln.runtime import cut_lineage


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Reviews with a surrogate ``_rid``, materialised so the ids stay fixed for the joins."""
    return cut_lineage(reviews.withColumn("_rid", F.monotonically_increasing_id()))


def _positions(han: Column) -> Column:
    return F.when(F.length(han) > 0, F.sequence(F.lit(0), F.length(han) - 1)).otherwise(F.array().cast("array<int>"))


def segment_by_join(reviews: DataFrame, text: str, vocabulary: DataFrame, stop: DataFrame) -> DataFrame:
    """``reviews`` (with ``_rid``) plus ``tokens``: longest-match segmentation minus stop words."""
    words = vocabulary.select("word").where(F.col("word").rlike(f"^[{HAN_CHARACTERS}]+$")).distinct()
    longest = words.agg(F.max(F.length("word"))).first()[0] or 1
    rows = reviews.withColumn("_han", keep_han(F.col(text)))
    starts = rows.select("_rid", "_han", F.explode(_positions(F.col("_han"))).alias("_i"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("_han") - F.col("_i")))
    pieces = starts.select("_rid", "_han", "_i", F.explode(lengths).alias("_k")).select(
        "_rid", "_i", "_k", F.substring(F.col("_han"), F.col("_i") + 1, F.col("_k")).alias("word")
    )
    best = pieces.join(words, "word", "left_semi").groupBy("_rid", "_i").agg(F.max("_k").alias("_k"))
    per_review = best.groupBy("_rid").agg(F.map_from_entries(F.collect_list(F.struct("_i", "_k"))).alias("_best"))

    han = F.col("_han")

    def step(acc, i):
        size = F.coalesce(F.element_at(F.col("_best"), i), F.lit(1))
        take = F.struct((i + size).alias("next"), F.array_append(acc["toks"], F.substring(han, i + 1, size)).alias("toks"))
        return F.when(i == acc["next"], take).otherwise(acc)

    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("toks"))
    walked = rows.join(per_review, "_rid", "left").withColumn(
        "_best", F.coalesce(F.col("_best"), F.create_map().cast("map<int,int>"))
    ).withColumn("_all", F.aggregate(_positions(han), start, step, lambda acc: acc["toks"]))

    kept = (
        walked.select("_rid", F.posexplode("_all").alias("_pos", "word"))
        .join(stop.select("word").distinct(), "word", "left_anti")
        .groupBy("_rid")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_kept"))
    )
    return (
        walked.join(kept, "_rid", "left")
        .withColumn("tokens", F.coalesce(F.transform("_kept", lambda x: x["word"]), F.array().cast("array<string>")))
        .drop("_han", "_best", "_all", "_kept")
    )


def score_by_join(segmented: DataFrame, positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Add ``sentiment_score``: +1 per positive token, -1 per negative-only token, repeats counted."""
    pos = positive.select("word").distinct().withColumn("_p", F.lit(1))
    neg = negative.select("word").distinct().join(pos, "word", "left_anti").withColumn("_p", F.lit(-1))
    polarity = pos.unionByName(neg)
    sums = (
        segmented.select("_rid", F.explode("tokens").alias("word"))
        .join(polarity, "word")
        .groupBy("_rid")
        .agg(F.sum("_p").alias("_score"))
    )
    return segmented.join(sums, "_rid", "left").withColumn(
        "sentiment_score", F.coalesce(F.col("_score"), F.lit(0)).cast("int")
    ).drop("_score")
