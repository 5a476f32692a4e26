"""Choose documents that resemble a target by importance resampling.

Two models give the probability of every hashed word and word pair: one of the
target texts and one of all texts.  Their ratio over a whole document is its
weight.  Adding Gumbel noise to the logarithm and keeping the largest sums draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns, row_key
from kiln.llm.shingles import batches_by_size, code_points, hash_words, mix, token_spans
from kiln.operators.ordering import global_row_number
from kiln.runtime import cut_lineage, ship_package

#: Entries of the models.
BUCKETS = 1 << 18
#: Occurrences added on both sides of a ratio, so that rare words say little.
SMOOTHING = 10.0
#: Target documents that are learned from at most.
LEARNED_DOCUMENTS = 20_000


def hashed_ngrams(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of the texts, and the text of each.  Runs of marks count as words."""
    points = code_points("\n".join(t or "" for t in texts))
    starts, ends = token_spans(points)
    begins = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    of = np.searchsorted(begins, starts, "right") - 1
    words = hash_words(points, starts, ends)
    same = of[1:] == of[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    return (np.concatenate((words, pairs)) & np.uint64(buckets - 1)).astype(np.int64), np.concatenate((of, of[1:][same]))


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows of ``docs`` (text, wanted) and in the wanted ones: two columns.

    Every task counts all of its rows before it returns one row for each bucket it met.
    """
    ship_package(docs.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, wanted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for frame in frames:
            texts, marked = frame["text"].tolist(), frame["wanted"].to_numpy()
            for low, high in batches_by_size(texts):
                found, of = hashed_ngrams(texts[low:high], buckets)
                every += np.bincount(found, minlength=buckets)
                wanted += np.bincount(found[marked[low:high][of]], minlength=buckets)
        met = np.flatnonzero(every)
        yield pd.DataFrame({"bucket": met, "every": every[met], "wanted": wanted[met]})

    parts = docs.mapInPandas(count, "bucket int, every long, wanted long")
    summed = parts.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("wanted").alias("wanted")).toArrow()  # at most ``buckets`` rows
    counts = np.zeros((buckets, 2))
    counts[summed["bucket"].to_numpy()] = np.stack((summed["every"].to_numpy(), summed["wanted"].to_numpy()), 1)
    return counts


def resample(docs: DataFrame, target: DataFrame, share: float, buckets: int = BUCKETS, smoothing: float = SMOOTHING, most_learned: int = LEARNED_DOCUMENTS, seed: int = 5) -> DataFrame:
    """Keep the ``share`` of ``docs`` (doc_id, text) drawn by how much they resemble the documents in ``target`` (doc_id).

    Returns row_key, doc_id, log_weight, log_weight with noise, and kept for every
    row of ``docs``.  The target model learns from at most ``most_learned``
    documents, chosen by a hash of their ids; the other model counts all rows.  A null
    or empty text weighs as much as in the raw model (0).  Without a target all
    weights are 0 and the draw is even.  The same rows and seed are drawn again.
    """
    chosen = target.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_learned)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("_wanted", F.lit(True))), "doc_id", "left")
    every, wanted = count_ngrams(marked.select("text", F.coalesce("_wanted", F.lit(False)).alias("wanted")), buckets).T
    expected = every * (wanted.sum() / max(every.sum(), 1))
    ratios = np.log((wanted + smoothing) / (expected + smoothing)).astype(np.float32)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batch: pa.RecordBatch) -> dict:
        texts, weights = batch["text"].to_pylist(), []
        for low, high in batches_by_size(texts):
            found, of = hashed_ngrams(texts[low:high], buckets)
            weights.append(np.bincount(of, ratios[found], high - low))
        return {"row_key": batch["row_key"], "doc_id": batch["doc_id"], "log_weight": np.concatenate(weights)}

    weighed = map_columns(docs.select(row_key().alias("row_key"), "doc_id", "text"), weigh, f"row_key binary, doc_id {id_type}, log_weight double")
    even = (F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    drawn = cut_lineage(weighed.withColumn("drawn_weight", F.col("log_weight") - F.log(-F.log(even))))
    ranked = global_row_number(drawn, [F.col("drawn_weight").desc(), F.col("row_key")], "_rank")
    return ranked.withColumn("kept", F.col("_rank") <= round(share * drawn.count())).drop("_rank")
