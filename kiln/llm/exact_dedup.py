"""Exact duplicates by deterministic block naming.

Every text, without its white space, is cut into blocks of fixed size.  The
distinct blocks are sorted and numbered, so a block's number is its name.  Then
the names of adjacent blocks are paired and the distinct pairs are numbered in
the same way, until one name is left for each document.  Equal names mean equal
texts: names stand for contents, not for hashes of them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns, row_key
from kiln.runtime import cut_lineage

#: Bytes of a block.
BLOCK = 4096
_SPACE = b" \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal without white space.

    White space is the space and the characters from tab to carriage return; a
    null text counts as empty.  Of each group the row with the most characters
    stays, then the one with the smallest doc_id (null last), then one of the
    repeated rows.  Returns a row for every row of ``docs``: row_key, doc_id,
    keep_id, group_size, kept and text_sha256.  An empty table gives no rows.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), row_key().alias("row_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> dict:
        """A row for each block; the first one carries what is known of the document."""
        raw = batch["text"].cast(pa.binary()).to_pylist()
        bare = [t.translate(None, _SPACE) for t in raw]
        parts = [_blocks(t, block) for t in bare]
        counts = np.array([len(p) for p in parts])
        of = np.repeat(np.arange(len(parts)), counts)
        place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = pa.array(np.where(place == 0, of, -1), pa.int64(), mask=place > 0)
        return {
            "row": batch["row"].take(pa.array(of)), "place": place, "n_blocks": counts[of],
            "block": [b for p in parts for b in p],
            "row_key": batch["row_key"].take(first), "doc_id": batch["doc_id"].take(first),
            "n_chars": pa.array(_code_points(raw)).take(first),
            "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in bare]).take(first),
        }

    def contents(batch: pa.RecordBatch) -> dict:
        return {"block": [b for t in batch["text"].cast(pa.binary()).to_pylist() for b in _blocks(t.translate(None, _SPACE), block)]}

    places = map_columns(
        texts, cut,
        f"row long, place long, n_blocks long, block binary, row_key binary, doc_id {id_type}, n_chars long, text_sha256 string",
    )
    # A sorted partition of distinct blocks is numbered in order: partition number, then position.
    names = (
        map_columns(texts.select("text"), contents, "block binary").distinct()
        .sortWithinPartitions("block").withColumn("name", F.monotonically_increasing_id())
    )
    named = cut_lineage(places.join(names, "block").drop("block"))
    rows = named.where("place = 0").select("row", "row_key", "doc_id", "n_chars", "text_sha256")
    return _choose(rows, _document_names(named.select("row", "place", F.col("n_blocks").alias("left"), "name")))


def _document_names(names: DataFrame) -> DataFrame:
    """(row, level, name) from the names of each row's blocks (row, place, left, name).

    Rows have equal level and name exactly if their block names are equal.  An
    odd last name is paired with -1, which names nothing.
    """
    done, level = [], 0
    while True:
        done.append(names.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
        longer = names.where("left > 1")
        if longer.limit(1).count() == 0:
            break
        pairs = cut_lineage(
            longer.groupBy("row", F.floor(F.col("place") / 2).alias("place"), F.ceil(F.col("left") / 2).alias("left")).agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
            )
        )
        numbers = (
            pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
            .withColumn("name", F.monotonically_increasing_id())
        )
        names = cut_lineage(pairs.join(numbers, ["first", "second"]).select("row", "place", "left", "name"))
        level += 1
    return reduce(DataFrame.unionByName, done)


def _choose(rows: DataFrame, names: DataFrame) -> DataFrame:
    named = rows.join(names, "row")
    best = F.struct(F.col("n_chars").alias("n"), F.col("doc_id").isNotNull().alias("has"), (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))
    groups = named.groupBy("level", "name").agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best"))
    return named.join(groups, ["level", "name"]).select(
        "row_key", "doc_id", (-F.col("best.id")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"), "text_sha256",
    )


def _code_points(texts: list[bytes]) -> list[int]:
    """Characters of each UTF-8 text: its bytes that do not continue a character."""
    return [len(t) - int(np.count_nonzero((np.frombuffer(t, np.uint8) & 0xC0) == 0x80)) for t in texts]


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)] or [b""]
