"""Text, CSV and JSON outputs with the layouts the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Written for a null field in delimited exports, so every line keeps its field count.
NULL_FIELD = r"\N"


def write_kv_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines, replacing the folder."""
    df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_letter_shards(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines in one folder per shard, sorted by word in byte order.

    Rows are range-partitioned on (shard, line) so a large shard spreads over
    several tasks; the part files of a shard, in name order, continue one
    another.  A tab sorts below every letter and digit, so ordering by the
    whole line orders by word.
    """
    lines = counts.select("shard", F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
    (
        lines.repartitionByRange("shard", "value")
        .sortWithinPartitions("shard", "value")
        .write.mode("overwrite")
        .partitionBy("shard")
        .text(path)
    )


def read_letter_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``write_letter_shards`` wrote as (shard, word, count)."""
    raw = spark.read.schema("value STRING, shard INT").text(path)
    parts = F.split("value", "\t", 2)
    return raw.select("shard", F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count"))


def write_tuple_lines(ranked: DataFrame, path: str) -> None:
    """Write ``('word', n)`` lines in the rows' order, one part file per partition."""
    ranked.select(F.format_string("('%s', %d)", "word", "count").alias("value")).write.mode("overwrite").text(path)


def delimited_line(cols: list[Column], sep: str) -> Column:
    """Join fields with ``sep``, writing ``\\N`` for nulls so fields never shift."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(NULL_FIELD)) for c in cols])


def write_delimited(df: DataFrame, path: str, sep: str = "-") -> None:
    """Overwrite ``path`` with one delimited text line per row; nothing is quoted."""
    df.select(delimited_line([F.col(c) for c in df.columns], sep).alias("value")).write.mode("overwrite").text(path)


def write_csv_single(df: DataFrame, path: str) -> None:
    """One UTF-8 CSV file with a header, replacing the folder; meant for small summaries."""
    df.repartition(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, replacing the folder."""
    df.write.mode("overwrite").json(path)
