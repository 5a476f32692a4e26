"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``,
which may be a single file or a directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` as a DataFrame (columns pruned lazily by Catalyst)."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A path the streaming file source accepts for ``name``.

    The file source only takes directories or glob patterns, so the last
    character becomes a one-letter character class: the pattern matches the
    table whether it is one file or a directory of part files.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"
