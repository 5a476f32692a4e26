"""Delete passages that repeat earlier ones, wherever in a line they begin and end.

The runs of 2, 4, 8, ... words that start at every word are named by prefix
doubling: a run's name is a hash of the names of its two halves.  Places with equal
names form an interval of the suffix array with a common prefix of that length; its
first place stays and the words at its later places go.

Most places share nothing.  So each run is first looked up by the least name of the
short runs in it, which equal runs have in common and neighbours mostly share; only
runs whose least name occurs again are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns, row_key
from kiln.llm.shingles import batches_by_size, code_points, filled_spans, hash_words, mix

#: Words that a repeated passage has at least.
MIN_WORDS = 25


def _over_runs(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over the ``size`` values from each place on, by doubling; the last two parts may overlap."""
    if len(values) < size:
        return values[:0]
    done = 1
    while done < size:
        step = min(done, size - done)
        values = join(values[: len(values) - step], values[step:])
        done += step
    return values


def _name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _runs(texts: list[str | None], size: int) -> tuple[np.ndarray, ...]:
    """Of all runs of ``size`` words: text, first word, name and least short name; and text and name of the short runs that are least in some run."""
    filled = [t or "" for t in texts]
    points = code_points("\n".join(filled))
    starts, ends = filled_spans(points)
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in filled]), starts, "right")
    words = hash_words(points, starts, ends)
    short = max(1, size // 3)
    across = size - short + 1
    names, parts = _over_runs(words, size, _name), _over_runs(words, short, _name)
    least = _over_runs(parts, across, np.minimum)
    whole = of[: len(names)] == of[len(of) - len(names) :]
    edge = np.zeros(across - 1, np.uint64)
    chosen = np.flatnonzero(_over_runs(np.concatenate((edge, np.where(whole, least, np.uint64(0)), edge)), across, np.maximum)[: len(parts)] == parts) if len(names) else np.zeros(0, np.int64)
    at = np.flatnonzero(whole)
    return of[at], at - np.searchsorted(of, of[at]), names[at], least[at], of[chosen], parts[chosen]


def repeated_runs(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row_key, start) of the runs of ``min_words`` words in ``rows`` (row, row_key, _row with doc_id, text) that occurred before.

    ``start`` counts words.  Texts stand in the order of their ids, null last.
    ``row`` is a number made from ``row_key``; rows that share it by chance only
    have more runs compared.
    """

    def choose(batch: pa.RecordBatch) -> dict:
        texts, found = batch["text"].to_pylist(), []
        for low, high in batches_by_size(texts):
            *_, of, names = _runs(texts[low:high], min_words)
            found.append((of + low, names))
        of, names = (np.concatenate(x) for x in zip(*found))
        return {"row": batch["row"].take(pa.array(of)), "name": names.view(np.int64)}

    def compare(batch: pa.RecordBatch) -> dict:
        texts, found = batch["text"].to_pylist(), []
        shared = batch["names"]
        for low, high in batches_by_size(texts):
            of, start, names, least, *_ = _runs(texts[low:high], min_words)
            bounds = np.searchsorted(of, np.arange(high - low + 1))
            for i in range(high - low):
                some = slice(bounds[i], bounds[i + 1])
                again = np.flatnonzero(np.isin(least[some].view(np.int64), shared[low + i].values.to_numpy())) + bounds[i]
                found.append((np.full(len(again), low + i), start[again], least[again], names[again]))
        of, start, least, names = (np.concatenate(x) for x in zip(*found))
        # Neighbours with the same short name go together: one row for all of them.
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1] + 1) | (least[1:] != least[:-1])
        first = np.flatnonzero(new)
        taken = pa.array(of[first])
        return {
            "row_key": batch["row_key"].take(taken), "doc_id": batch["_row"].field("doc_id").take(taken), "first": start[first], "short_name": least[first].view(np.int64),
            "names": pa.ListArray.from_arrays(pa.array(np.append(first, len(of)), pa.int32()), pa.array(names.view(np.int64))),
        }

    id_type = rows.schema["_row"].dataType["doc_id"].dataType.simpleString()
    chosen = map_columns(rows.select("row", "text"), choose, "row long, name long")
    beside = Window.partitionBy("name").orderBy("row")
    again = chosen.withColumn("_other", F.coalesce(F.lag("row").over(beside), F.lead("row").over(beside))).where("_other IS NOT NULL")
    shared = again.groupBy("row").agg(F.collect_set("name").alias("names"))  # of one text
    together = map_columns(rows.join(shared, "row").drop("row"), compare, f"row_key binary, doc_id {id_type}, first int, short_name long, names array<long>")
    # Dealt out before they are taken apart, which moves far less.  Equal runs agree in both names; one name of 64 bits
    # alone would be shared by chance in a very large corpus.
    runs = together.repartition("short_name").select("row_key", "doc_id", "short_name", "first", F.posexplode("names").alias("_at", "name"))
    runs = runs.select("row_key", "doc_id", "short_name", "name", (F.col("first") + F.col("_at")).alias("start"))
    # Rows that repeat in both id and text have equal places, so none is later than the other.
    place = F.rank().over(Window.partitionBy("short_name", "name").orderBy(F.col("doc_id").asc_nulls_last(), "row_key", "start"))
    return runs.withColumn("_place", place).where("_place > 1").select("row_key", "start")


def _without(text: str, gone: np.ndarray) -> tuple[str, int]:
    """``text`` without the words marked in ``gone``, and the number of lines that lose any; lines left without words go."""
    lines, changed, at = [], 0, 0
    for line in text.split("\n"):
        starts, ends = filled_spans(code_points(line))
        lost = gone[at : at + len(starts)]
        at += len(starts)
        if not lost.any():
            lines.append(line)
            continue
        changed += 1
        if not lost.all():
            edges = np.flatnonzero(np.diff(np.concatenate(([True], lost, [True])).astype(np.int8)))
            lines.append(" ".join(line[starts[a] : ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])))
    return "\n".join(lines), changed


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that repeat an earlier one, and n_removed, the number of lines that lost words.

    A passage counts from ``min_words`` words on, wherever in a line it begins or
    ends and however many lines it spans; its earliest copy stays, by doc_id (null
    last), and a text that is a later copy as a whole becomes empty.  White space
    does not count; in scripts without spaces, such as Chinese, every character is a word.  Other texts, null and empty ones included, stay as they are.
    Rows that repeat in both id and text are treated as one row, and all get its
    result.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_removed")]
    rows = docs.select(row_key().alias("row_key"), F.struct(*[f"`{c}`" for c in rest]).alias("_row"), "text").withColumn("row", F.xxhash64("row_key"))
    gone = repeated_runs(rows, min_words).groupBy("row_key").agg(F.collect_set("start").alias("starts"))  # of one text
    # Joined by the same number as before, so that the texts are dealt out only once.
    gone = gone.groupBy(F.xxhash64("row_key").alias("row")).agg(F.collect_list(F.struct("row_key", "starts")).alias("_runs"))

    def remove(batch: pa.RecordBatch) -> dict:
        texts, removed = [], []
        for key, text, runs in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist(), batch["_runs"].to_pylist()):
            n = 0
            if starts := next((r["starts"] for r in runs or () if r["row_key"] == key), None):
                steps = np.zeros(len(text) + min_words + 1, np.int64)
                steps[starts] += 1
                steps[np.array(starts) + min_words] -= 1
                text, n = _without(text, np.cumsum(steps) > 0)
            texts.append(text)
            removed.append(n)
        return {"_row": batch["_row"], "text": texts, "n_removed": removed}

    made = map_columns(rows.join(gone, "row", "left").drop("row"), remove, f"_row {rows.schema['_row'].dataType.simpleString()}, text string, n_removed long")
    return made.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns if c != "n_removed"], "n_removed")
