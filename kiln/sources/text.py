"""Readers for text-shaped inputs: lines, key-value lines, delimited rows, CSV exports, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.functions.text import strip_white_space

# Columns of the movie review export, all read as text.
REVIEW_EXPORT_COLUMNS = ["ID", "Number", "Movie_Name_EN", "Movie_Name_CN", "Username", "Date", "Star", "Comment", "Like"]


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as ``value``."""
    return spark.read.text(path)


def scan_text_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with the byte offset where each starts, as Hadoop's line reader reports them.

    The only RDD use of the library: the line reader's offsets are not
    exposed by the DataFrame text source.
    """
    pairs = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
    )
    return pairs.toDF("offset long, line string")


def split_key_value(lines: DataFrame, column: str, sep: str = "\t") -> DataFrame:
    """Cut each line at the first ``sep``: ``key`` before it, ``rest`` after it ('' when absent)."""
    parts = F.split(F.col(column), "\\Q" + sep + "\\E", 2)
    return lines.withColumns({"key": F.get(parts, 0), "rest": F.coalesce(F.get(parts, 1), F.lit(""))})


def scan_key_value_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Key-value text files as (key, rest)."""
    return split_key_value(spark.read.text(path), "value", sep).select("key", "rest")


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Typed, headerless delimited rows; quotes are literal, bad or missing fields are null."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_review_export(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 CSV export with a header, quoted newlines and doubled quotes; every column as text.

    A multi-line CSV file cannot be split, so the rows are spread over the
    cluster right after reading.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .csv(path)
    )
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*[F.col(c).cast("string") for c in REVIEW_EXPORT_COLUMNS]).repartition(spread)


def clean_word_lists(raw: DataFrame, list_col: str = "list_name", line_col: str = "line") -> DataFrame:
    """Strip each dictionary line of Unicode white space, drop blanks, remove repeats."""
    word = strip_white_space(F.col(line_col))
    return (
        raw.select(F.col(list_col).alias("list_name"), word.alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def scan_word_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """One dictionary file, one word per line, cleaned as ``clean_word_lists``."""
    raw = spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value").alias("line"))
    return clean_word_lists(raw)
