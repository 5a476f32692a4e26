"""Pack token sequences of fixed capacity by large-item matching and best fit.

Where a document goes depends only on its length, so the plan is made for the
number of documents of each length: as many numbers as a sequence has tokens,
however many documents there are.  Pieces over a third of the capacity fit at most
twice in a sequence and are matched largest first, each with the largest partner
that still fits.  Smaller ones fill the gap that they leave smallest.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken._tiktoken import CoreBPE
from tokenizers import Tokenizer

from kiln.llm.frames import map_columns, rank_within, row_key
from kiln.runtime import cut_lineage

CAPACITY = 2048
#: Id after each document's last token.
END_ID = 0

#: The byte-level vocabulary's split of a text; a merge never crosses its borders.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Splitting by the pattern above needs memory for every blank of a run; longer runs go to the tokenizers library.
_LONG_BLANK = re.compile(r"\s{100000}")
# The vocabulary writes visible bytes as themselves and the others as characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


@cache
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers.

    ``path`` is a byte-level vocabulary in the format of the tokenizers library, in
    which a token's id is also its merge rank.  Merging by rank gives that
    library's ids several times faster.  The name of an added token in a text
    is that token, as in that library.
    """
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    special = {t["content"]: t["id"] for t in made["added_tokens"]}
    ranks = {bytes(map(_BYTE_OF.__getitem__, token)): i for token, i in made["model"]["vocab"].items() if token not in special}
    encode = CoreBPE(ranks, special, _SPLIT).encode_to_tiktoken_buffer
    names = set(special)
    plain = Tokenizer.from_file(path)

    def ids(text: str) -> bytes:
        if _LONG_BLANK.search(text):
            return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.frombuffer(encode(text, names), np.uint32).astype("<u4").tobytes()

    return ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(row_key, doc_id, piece, start, length, ids_crc32) for every row of ``docs`` (doc_id, text), and the ids on demand.

    A document is its token ids and one end id, so an empty or null text is one
    token.  A document over the capacity is cut into full pieces after a first one
    that holds the remainder.  ``tokenizer`` is the path of a byte-level vocabulary
    that every worker can read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> dict:
        encode = encoder(tokenizer)
        of, piece, start, length, crc, kept = [], [], [], [], [], []
        for i, text in enumerate(batch["text"]):
            ids = encode(text.as_py() or "") + end
            n = len(ids) // 4
            at, size, k = 0, n % capacity or capacity, 0
            while at < n:
                part = ids[4 * at : 4 * (at + size)]
                of.append(i), piece.append(k), start.append(at), length.append(size), crc.append(zlib.crc32(part))
                if with_ids:
                    kept.append(np.frombuffer(part, "<u4").astype(np.int32))
                at, size, k = at + size, capacity, k + 1
        rows = pa.array(of, pa.int64())
        made = {"row_key": batch["row_key"].take(rows), "doc_id": batch["doc_id"].take(rows), "piece": piece, "start": start, "length": length, "ids_crc32": crc}
        return made | ({"ids": kept} if with_ids else {})

    return map_columns(
        docs.select(row_key().alias("row_key"), "doc_id", "text"), cut,
        f"row_key binary, doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids,
    )


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: (length, first, last, sequence, offset).

    The pieces of that length numbered ``first`` to ``last`` - 1 go to the sequences
    from ``sequence`` on, one each, at ``offset``.  The rows returned depend on the
    lengths that occur, not on how many pieces there are.
    """
    left, used = dict(counts), defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: ranges of sequences
    sequences = 0

    def place(size: int, first: int, n: int, gap: int) -> None:
        plan.append((size, used[size], used[size] + n, first, capacity - gap))
        used[size] += n
        left[size] -= n

    large = [s for s in sorted(left, reverse=True) if 3 * s > capacity]
    for size in large:
        while n := left[size]:
            partner = next((s for s in large if s + size <= capacity and left[s] > (s == size)), 0)
            n = n if not partner else n // 2 if partner == size else min(n, left[partner])
            place(size, sequences, n, capacity)
            if partner:
                place(partner, sequences, n, capacity - size)
            gaps[capacity - size - partner].append((sequences, sequences + n))
            sequences += n

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            gap = min((g for g, some in gaps.items() if g >= size and some), default=capacity)
            if gap == capacity:
                each = min(capacity // size, left[size])
                gaps[gap].append((sequences, sequences + left[size] // each))
                sequences += left[size] // each
            first, last = gaps[gap].pop()
            each = min(gap // size, left[size])
            n = min(last - first, left[size] // each)
            if first + n < last:
                gaps[gap].append((first + n, last))
            for k in range(each):
                place(size, first, n, gap - k * size)
            gaps[gap - each * size].append((first, first + n))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to the ``token_pieces`` of ``docs``.

    Sequences are numbered from 0 and filled without gaps from offset 0.  Reruns
    agree.  An empty table gives no pieces.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most ``capacity`` rows
    places = pieces.sparkSession.createDataFrame(plan_packing(counts, capacity), "length long, _first long, _last long, _sequence long, offset long")
    ranked = rank_within(pieces, ["length"], ["doc_id", "piece", "row_key"], "_rank")
    here = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    # The plan's size is bounded by the capacity, whatever the table's.
    return ranked.join(F.broadcast(places), "length").where(here).select(
        "row_key", "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset"
    )


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, ids) of the sequences that ``pack_documents`` planned for ``docs``."""
    # Repeated rows have equal pieces; each takes one of their places.
    with_ids = token_pieces(docs, tokenizer, capacity, with_ids=True).select("row_key", "piece", "ids").dropDuplicates(["row_key", "piece"])
    parts = places.select("row_key", "piece", "sequence_id", "offset").join(with_ids, ["row_key", "piece"])
    whole = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_parts"))  # at most ``capacity`` ids
    return whole.select("sequence_id", F.flatten(F.col("_parts.ids")).alias("ids"))
