"""Near-duplicate texts: bands of MinHash values find candidates, their shingle sets are compared exactly.

Texts that agree in all values of some band are candidates.  All bands have one
length, the longest at which two texts at the wanted similarity agree in some band
with the target probability.  Texts that are only somewhat alike agree in a band by
chance now and then.  So candidates are first compared by one byte of each MinHash
value, and only those that may be near copies are joined into groups, whose texts are
then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import compare_within_groups, connected_components
from kiln.llm.frames import map_columns, row_key
from kiln.llm.shingles import batches_by_size, mix, shingle_texts
from kiln.runtime import cut_lineage

WORDS = 5
SIMILARITY = 0.8
TREES = 32
LONGEST_PREFIX = 16
TARGET_RECALL = 0.999


def prefix_length(similarity: float, trees: int, longest: int, target: float) -> int:
    """The longest prefix at which a pair at ``similarity`` meets in one of ``trees`` tries with probability ``target``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < target:
        length -= 1
    return length


def forest_prefixes(hashes: np.ndarray, bounds: np.ndarray, trees: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, a 64-bit key of its signature's prefix in each trie, and a byte of each value; texts must have shingles."""
    draw = np.random.default_rng(20_231)
    factors = draw.integers(0, 1 << 31, (trees, length), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, (trees, length), dtype=np.uint32)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(bounds) - 1, trees), np.uint64)
    marks = np.zeros((len(bounds) - 1, trees, length), np.uint8)
    for t in range(trees):
        key = np.full(len(bounds) - 1, t, np.uint64)
        for k in range(length):
            least = np.minimum.reduceat(small * factors[t, k] + shifts[t, k], bounds[:-1])
            key = mix(key + least + np.uint64(1))
            marks[:, t, k] = least & np.uint32(255)
        keys[:, t] = key
    return keys, marks.reshape(len(marks), -1)


def may_be_similar(marks: list[bytes], similarity: float, rows: int = 64) -> np.ndarray:
    """The boolean matrix of texts whose signatures agree about as often as ``similarity`` asks.

    The share of equal values estimates the similarity; pairs up to five standard
    deviations below it count, so that less than one near copy in 100,000 is missed.
    """
    values = np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), -1)
    n = values.shape[1]
    least = n * (similarity - 5 * (similarity * (1 - similarity) / n) ** 0.5)
    return np.concatenate([(values[i : i + rows, None] == values[None]).sum(2, dtype=np.uint16) >= least for i in range(0, len(values), rows)])


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, trees: int = TREES, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Link the rows of ``docs`` (doc_id, text) whose word shingles have Jaccard ``similarity`` or more.

    Returns a row for every row of ``docs``: row_key, doc_id, class_id (the
    smallest doc_id that links lead to), n_links (other rows linked directly)
    and kept (one row of each class).  Copies of a text are compared once and
    counted as often as they occur.  A text of fewer words than a shingle has
    one shingle; a row without any word (null, empty, punctuation) links with
    nothing.  An empty table gives no rows.
    """
    length = prefix_length(similarity, trees, LONGEST_PREFIX, target_recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        keys: list = []
        marks: list = []
        for start, end in batches_by_size(texts):
            hashes, bounds = shingle_texts(texts[start:end], words)
            some = np.flatnonzero(np.diff(bounds))
            made: list = [(None, None)] * (end - start)
            if len(some):
                prefixes, values = forest_prefixes(hashes, np.append(bounds[some], bounds[-1]), trees, length)
                for i, row, value in zip(some, prefixes.view(np.int64), values):
                    made[i] = row, value.tobytes()
            keys += [m[0] for m in made]
            marks += [m[1] for m in made]
        return {"row_key": batch["row_key"], "doc_id": batch["doc_id"], "text_key": batch["text_key"], "prefixes": keys, "marks": marks}

    keyed = docs.select(row_key().alias("row_key"), "doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    rows = cut_lineage(map_columns(keyed, sketch, f"row_key binary, doc_id {id_type}, text_key binary, prefixes array<long>, marks binary"))
    texts = cut_lineage(
        rows.where("prefixes IS NOT NULL").groupBy("text_key")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("prefixes").alias("prefixes"), F.first("marks").alias("marks"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    leaves = texts.select("node", F.explode("prefixes").alias("prefix"))
    shared = leaves.groupBy("prefix").agg(F.min("node").alias("_first"), F.max("node").alias("_last"), F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("node")).alias("_all"))
    # Near copies share many prefixes; the same texts are compared under one of them.
    shared = shared.where("_n > 1").groupBy("_first", "_last", "_n", "_all").agg(F.min("prefix").alias("prefix"))
    candidates = leaves.join(shared.select("prefix"), "prefix").join(texts.select("node", "copies", "marks"), "node")
    alike = compare_within_groups(candidates.withColumnRenamed("prefix", "group"), "marks", lambda some: may_be_similar(some, similarity))
    groups = connected_components(alike.select(F.col("node").alias("a"), F.col("parent").alias("b")))

    wanted = groups.join(texts.select("node", "copies", "row_key"), "node")
    members = keyed.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["node"])
    members = members.select(F.col("root").alias("group"), "node", "copies", "text")

    def similar(some: list[str]) -> np.ndarray:
        return jaccard_at_least(*shingle_texts(some, words), similarity)

    found = cut_lineage(compare_within_groups(members, "text", similar))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = texts.drop("prefixes", "marks", "row_key").join(classes, "node", "left").join(links, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("class_id"), F.min_by("node", F.struct(F.col("least_id").isNull(), "least_id", "node")).alias("_first"))
    by_text = linked.join(least, "root").select(
        "text_key", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("node") == F.col("_first")).alias("_first"), "least_id",
    )
    return rows.drop("prefixes", "marks").join(by_text, "text_key", "left").select(
        "row_key", "doc_id",
        F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("n_links").isNull() | (F.col("_first") & F.col("doc_id").eqNullSafe(F.col("least_id")))).alias("kept"),
    )


def jaccard_at_least(hashes: np.ndarray, bounds: np.ndarray, similarity: float, columns: int = 4096) -> np.ndarray:
    """The boolean matrix of text pairs whose shingle sets have Jaccard ``similarity`` or more."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    sizes = np.bincount(text, minlength=n)
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    counts = np.diff(np.append(starts, len(hashes)))
    shared = counts > 1
    column = np.repeat(np.cumsum(shared) - 1, counts)
    keep = np.repeat(shared, counts)
    column, text = column[keep], text[keep]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), columns):
        start, end = np.searchsorted(column, (low, low + columns))
        present = np.zeros((n, min(columns, int(shared.sum()) - low)), np.float32)
        present[text[start:end], column[start:end] - low] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    return common >= similarity * union - 1e-6 * union
