"""File listings as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_SIZE = 128 * 1024 * 1024


def file_inventory(spark: SparkSession, root: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every file below ``root``: path, size, modification time and number of ``block_size`` blocks.

    The listing is distributed and file contents are never read (only
    metadata columns are selected).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
        F.ceil(F.col("length") / F.lit(block_size)).cast("long").alias("blocks"),
    )
