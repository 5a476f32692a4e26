"""Word counting, its variants and line bookkeeping over text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import ascii_words, letter_shard
from kiln.operators.ordering import global_row_number


def tokenize_words(lines: DataFrame, column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One lowercased row per word of ``column`` (flat map); lines without words give no rows."""
    words = lines.select(*keep, F.explode(ascii_words(F.col(column))).alias("_word"))
    return words.select(*keep, F.lower(F.col("_word")).alias("word"))


def word_count(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word as a 64-bit count (partial counts are combined map-side)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def with_letter_shard(counts: DataFrame) -> DataFrame:
    """Add the first-letter shard 0-25 of each word."""
    return counts.select(letter_shard(F.col("word")).alias("shard"), "word", "count")


def ranked_counts(counts: DataFrame) -> DataFrame:
    """Rank words by count descending, ties by word in byte order; ranks are unique."""
    return global_row_number(counts, [F.desc("count"), F.asc("word")], "rank")


def with_size_class(counts: DataFrame, cut: int = 5) -> DataFrame:
    """Label words shorter than ``cut`` characters 'short' and the rest 'long'."""
    size = F.when(F.length("word") < cut, "short").otherwise("long")
    return counts.select(size.alias("size_class"), "word", "count")


def inverted_index(lines: DataFrame, path: str, column: str) -> DataFrame:
    """Per word: sorted distinct paths containing it, their number and total occurrences.

    Counting per (word, path) first means the per-word list is built from one
    row per file, never from the raw occurrences.
    """
    per_file = word_count(tokenize_words(lines, column, keep=(path,)), by=(path,))
    return per_file.groupBy("word").agg(
        F.array_sort(F.collect_list(path)).alias("paths"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("count").alias("count"),
    )


def keywords(lines: DataFrame, path: str, column: str, most: int = 10) -> DataFrame:
    """The words that tell each file from the others: (path, rank, word, count, score), up to ``most`` per file.

    A word's score is its count in the file times the logarithm of how many files
    there are for each one that contains it, so a word of every file scores nothing.
    Ties go by word.  Files without words count for nothing.
    """
    per_file = word_count(tokenize_words(lines, column, keep=(path,)), by=(path,))
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    total = F.broadcast(per_file.agg(F.countDistinct(path).alias("_total")))  # one row
    score = F.round(F.col("count") * F.log(F.col("_total") / F.col("_files")), 6)
    scored = per_file.join(spread, "word").join(total).withColumn("score", score).where("score > 0")
    place = F.row_number().over(Window.partitionBy(path).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= most).select(path, "rank", "word", "count", "score")


def line_byte_offsets(
    lines: DataFrame, path: str = "path", line_no: str = "line_no", line: str = "line", block_lines: int = 65536
) -> DataFrame:
    """Byte offset of each line in its file, as a line reader reports it.

    A file is its lines in ``line_no`` order, each followed by one newline.
    A running sum over a whole file would put a large file into one task, so
    lines are cut into blocks of ``block_lines`` line numbers: the offset of
    each block comes from a running sum over the (few) block totals of the
    file, and the offset inside a block from a running sum over that block.
    """
    sized = lines.select(
        F.col(path).alias("path"),
        F.col(line_no).alias("line_no"),
        F.octet_length(line).cast("long").alias("line_bytes"),
        F.floor(F.col(line_no) / block_lines).alias("_block"),
    )
    block_totals = sized.groupBy("path", "_block").agg(F.sum(F.col("line_bytes") + 1).alias("_block_bytes"))
    earlier_blocks = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = block_totals.select(
        "path", "_block", F.coalesce(F.sum("_block_bytes").over(earlier_blocks), F.lit(0)).alias("_block_start")
    )
    earlier_lines = Window.partitionBy("path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = sized.select(
        "path", "line_no", "line_bytes", "_block",
        F.coalesce(F.sum(F.col("line_bytes") + 1).over(earlier_lines), F.lit(0)).alias("_inside"),
    )
    return inside.join(block_start, ["path", "_block"]).select(
        "path", "line_no", (F.col("_block_start") + F.col("_inside")).cast("long").alias("offset"), "line_bytes"
    )

