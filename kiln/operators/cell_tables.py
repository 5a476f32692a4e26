"""Cell tables that know their families: created, described and dropped by name, each safe to repeat."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

#: Table property that holds the families and their version limits.
FAMILIES = "kiln.families"
#: A property is one string of the catalog, so the families of a table must be few.
MAX_FAMILIES = 1_000
CELLS = "row_key STRING, qualifier STRING, version INT, ts TIMESTAMP, value STRING, seq BIGINT, family STRING"


def create_cells(table: str, families: DataFrame) -> None:
    """Create the managed cell table with ``families`` (family, max_versions), if there is none of that name.

    The families are stored with the table in the same statement.  An existing
    table keeps its own families and its cells.
    """
    rows = families.select("family", "max_versions").distinct().orderBy("family").limit(MAX_FAMILIES + 1).collect()
    if len(rows) > MAX_FAMILIES:
        raise ValueError(f"a cell table has at most {MAX_FAMILIES} families")
    held = json.dumps([tuple(r) for r in rows]).replace("\\", "\\\\").replace("'", "\\'")
    families.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CELLS}) USING parquet PARTITIONED BY (family) TBLPROPERTIES ('{FAMILIES}' = '{held}')")


def describe_cells(spark: SparkSession, table: str) -> DataFrame:
    """The families that the table was created with: (family, max_versions)."""
    held = spark.sql(f"SHOW TBLPROPERTIES {table} ('{FAMILIES}')").first()["value"]
    return spark.createDataFrame([tuple(r) for r in json.loads(held)], "family STRING, max_versions INT")


def drop_cells(spark: SparkSession, table: str) -> None:
    """Remove the table with its cells; without such a table nothing happens."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
