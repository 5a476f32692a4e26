"""Score texts for toxicity with a classifier learned from toxic examples and unlabelled text.

Confirmed examples are few, and unlabelled text holds some toxic documents too, so
it can't serve as the clean class.  Its risk is corrected by the share of toxic
documents to be expected in it, and kept from falling below zero, where a
classifier would only learn the examples by heart.

A text is the set of short character sequences in it, with words apart.  Only those
that speak for toxicity by the same share count, so that a long clean text scores
like a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns
from kiln.llm.shingles import batches_by_size, code_points, mix, word_characters
from kiln.runtime import cut_lineage

#: Lengths of the character sequences, blanks between words included.
LENGTHS = (4, 7)
BUCKETS = 1 << 20
#: Documents that are learned from at most: confirmed toxic ones and unlabelled ones.
MOST_TOXIC, MOST_UNLABELLED = 4_000, 16_000
SAMPLE_TASKS = 16
#: A sequence is used if at least this share of the documents that hold it should be toxic ...
PRECISION = 0.5
#: ... and if chance explains its frequency in toxic documents this badly (log-likelihood ratio).
EVIDENCE = 24.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted buckets with their weights, and the log-odds of a text with none of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        odds = [np.empty(0)]
        for low, high in batches_by_size(texts):
            found, of = sequences(texts[low:high], table != 0)
            odds.append(np.bincount(of, table[found], high - low))
        return _probability(np.concatenate(odds) + self.bias)


def sequences(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of character sequences in each text, and the text of each.

    Case is ignored, and anything between words counts as one blank.  With
    ``wanted``, a flag for every bucket, only those buckets are returned.
    """
    lowered = [f" {(t or '').lower()} " for t in texts]
    points = code_points("".join(lowered))
    of = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    inside = word_characters()[points]
    kept = inside | np.concatenate(([True], inside[:-1])) | np.concatenate(([True], of[1:] != of[:-1]))
    letters, of = np.where(inside, points, 32)[kept].astype(np.uint64), of[kept]
    found = [np.empty(0, np.int64)]
    for length in LENGTHS:
        n = len(letters) - length + 1
        if n < 1:
            continue
        value = np.full(n, length, np.uint64)
        for k in range(length):
            value = value * np.uint64(0x9E3779B97F4A7C15) ^ letters[k : k + n]
        bucket = (mix(value) & np.uint64(BUCKETS - 1)).astype(np.int64)
        use = of[length - 1 :] == of[:n]
        if wanted is not None:
            use &= wanted[bucket]
        found.append(of[:n][use] * BUCKETS + bucket[use])
    different = np.unique(np.concatenate(found))
    return different % BUCKETS, different // BUCKETS


def learn_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> ToxicityModel:
    """A model from confirmed toxic texts and unlabelled ones (each doc_id, text).

    ``prior`` is the share of toxic documents to expect among unlabelled ones.  It
    learns from at most ``most_toxic`` and ``most_unlabelled`` documents, chosen by
    a hash of their ids; only the telling sequences of these reach the driver.  Without any
    toxic text or with a prior of 0 every score is 0.
    """
    sample = _sample(toxic, most_toxic, True).unionByName(_sample(unlabelled, most_unlabelled, False))
    sample = cut_lineage(sample.repartition(SAMPLE_TASKS))
    n = {confirmed: count for confirmed, count in sample.groupBy("confirmed").count().collect()}
    if len(n) < 2 or not prior:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    prior = min(prior, 0.999)
    telling = F.col("confirmed") * (prior / n[True]) >= F.col("unlabelled") * (PRECISION / n[False])
    counts = _count_documents(sample).where(telling & (F.col("confirmed") > 2)).toPandas()
    chosen = _evidence(counts["confirmed"].to_numpy(), n[True], counts["unlabelled"].to_numpy(), n[False]) >= EVIDENCE
    buckets = np.sort(counts["bucket"].to_numpy()[chosen])
    documents = _presence(sample, buckets)
    weights, bias = fit(documents["places"].to_list(), documents["confirmed"].to_numpy(), len(buckets), prior)
    return ToxicityModel(buckets, weights, bias)


def _sample(docs: DataFrame, most: int, confirmed: bool) -> DataFrame:
    """(confirmed, text) of up to ``most`` of the texts."""
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").where("text IS NOT NULL")
    return texts.select(F.lit(confirmed).alias("confirmed"), "text")


def _count_documents(sample: DataFrame) -> DataFrame:
    """(bucket, confirmed, unlabelled): in how many texts of each kind a bucket occurs; each task counts before it returns rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            texts, confirmed = batch["text"].to_pylist(), batch["confirmed"].to_numpy(zero_copy_only=False)
            for low, high in batches_by_size(texts):
                found, of = sequences(texts[low:high])
                for kind in (False, True):
                    counts[int(kind)] += np.bincount(found[confirmed[low:high][of] == kind], minlength=BUCKETS).astype(np.int32)
        met = np.flatnonzero(counts.any(0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[1, met]), pa.array(counts[0, met])], ["bucket", "confirmed", "unlabelled"])

    parts = sample.mapInArrow(count, "bucket int, confirmed int, unlabelled int")
    return parts.groupBy("bucket").agg(F.sum("confirmed").alias("confirmed"), F.sum("unlabelled").alias("unlabelled"))


def _presence(sample: DataFrame, buckets: np.ndarray) -> pd.DataFrame:
    """For each text, which of the ``buckets`` it holds, by their place in that array."""
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    def find(batch: pa.RecordBatch) -> dict:
        texts, made = batch["text"].to_pylist(), []
        for low, high in batches_by_size(texts):
            found, of = sequences(texts[low:high], wanted)
            made += np.split(np.searchsorted(buckets, found).astype(np.int32), np.searchsorted(of, np.arange(1, high - low)))
        return {"confirmed": batch["confirmed"], "places": made}

    return map_columns(sample, find, "confirmed boolean, places array<int>").toPandas()


def _evidence(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Log-likelihood ratio of the counts ``a`` of ``n`` and ``b`` of ``m`` against one common share."""
    together = np.maximum(a + b, 1) / (n + m)

    def part(count, expected):
        return np.where(count > 0, count * np.log(np.maximum(count, 1) / expected), 0.0)

    return 2 * (part(a, n * together) + part(b, m * together))


def fit(documents: list[np.ndarray], confirmed: np.ndarray, n_features: int, prior: float, steps: int = 400, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk; ``confirmed`` flags the documents known to be toxic.

    Where the corrected risk of the unlabelled documents falls below zero, the
    step goes the other way until it no longer does.
    """
    feature = np.concatenate(documents).astype(np.int64)
    of = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    share = np.where(confirmed, prior / max(confirmed.sum(), 1), 1 / max((~confirmed).sum(), 1))
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(of, weights[feature], len(documents)) + weights[-1]
        chance = _probability(odds)
        as_clean = share * np.logaddexp(0, odds)
        if as_clean[~confirmed].sum() >= as_clean[confirmed].sum():
            slope = share * np.where(confirmed, -1.0, chance)  # both terms of a confirmed document: (p - 1) - p
        else:
            slope = share * np.where(confirmed, chance, -chance)
        change = np.append(np.bincount(feature, slope[of], n_features), slope.sum())
        change[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * change
        second = 0.999 * second + 0.001 * change**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) / np.sqrt(step)
    return weights[:-1], float(weights[-1])


def _probability(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text), from its whole text.

    ``predicted`` is 1 from ``threshold`` on, else 0.  A null or empty text scores
    as one without any telling sequence.  Repeated rows score alike, other columns
    are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batch: pa.RecordBatch) -> dict:
        score = model.score(batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_columns(docs.select("doc_id", "text"), judge, f"doc_id {id_type}, score double, predicted int")
