"""Warehouse jobs over the roster landing data (``roster_lines``: dt, file, line).

Each run creates its own database below the run folder; ``roster`` there is
partitioned by dt with typed columns id BIGINT, name STRING, age INT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import warehouse as wh
from kiln.operators.roster import ROSTER_COLUMNS, parse_roster_lines
from kiln.runtime import run_dir, unique_name
from kiln.sinks.text import write_delimited
from kiln.sources.tables import read_table

ROSTER_DDL = "id BIGINT, name STRING, age INT, dt STRING"
# The partition roster_partition_scan reads.
SCAN_DT = "2025-06-03"
# The partition and columns roster_export_delimited exports, and its field separator.
EXPORT_DT, EXPORT_SEP = "2025-06-01", "-"
# roster_bucketed_table and roster_bucket_sample: bucket count and the sampled bucket.
BUCKETS, SAMPLE_BUCKET = 4, 1
# Rows roster_insert_values appends, and the partition they go to.
INSERTED_ROWS = [(1, "test", 20), (1, "test", 20), (None, "x", None)]
INSERT_DT = "2025-06-15"


def load_roster(spark: SparkSession, lines: DataFrame, database: str, location: str) -> str:
    """Create the database and partitioned table if absent and load every dt into its partition.

    The landing data is only read.  Returns the table name.
    """
    wh.create_database(spark, database, location)
    table = f"{database}.roster"
    wh.create_partitioned_table(spark, table, ROSTER_DDL, "dt")
    wh.load_partitions(parse_roster_lines(lines), table)
    return table


def _fresh_roster(spark: SparkSession, data_folder: str) -> tuple[str, str]:
    root = run_dir(spark, "roster")
    table = load_roster(spark, read_table(spark, data_folder, "roster_lines"), unique_name("warehouse"), f"{root}/db")
    return table, root


def roster_partition_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the landing lines into a dt-partitioned table and return its rows."""
    table, _ = _fresh_roster(spark, data_folder)
    return spark.table(table).select(*ROSTER_COLUMNS)


def roster_partition_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rows of partition dt = 2025-06-03, reading only that partition's files."""
    table, _ = _fresh_roster(spark, data_folder)
    return wh.scan_partition(spark, table, "dt", SCAN_DT).select(*ROSTER_COLUMNS)


def roster_bucketed_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """The loaded roster stored again hashed into four bucket files on id, read back."""
    table, _ = _fresh_roster(spark, data_folder)
    bucketed = table + "_bucketed"
    wh.write_bucketed(spark.table(table), bucketed, "id", BUCKETS, partition="dt")
    return spark.table(bucketed).select(*ROSTER_COLUMNS)


def roster_bucket_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roster rows whose id is in bucket 1 of 4 (id mod 4, non-negative)."""
    table, _ = _fresh_roster(spark, data_folder)
    return wh.bucket_sample(spark.table(table), "id", SAMPLE_BUCKET, BUCKETS).select(*ROSTER_COLUMNS)


def roster_export_delimited(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export id, name, age of dt 2025-06-01 as dash-delimited lines (\\N for nulls); return the lines."""
    table, root = _fresh_roster(spark, data_folder)
    out = f"{root}/export"
    write_delimited(wh.scan_partition(spark, table, "dt", EXPORT_DT).select("id", "name", "age"), out, EXPORT_SEP)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def roster_table_describe(spark: SparkSession, data_folder: str) -> DataFrame:
    """Columns of the loaded roster table: position, name, type and whether it partitions."""
    table, _ = _fresh_roster(spark, data_folder)
    return wh.describe_columns(spark, table)


def roster_insert_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """The loaded roster plus three literal rows appended into partition 2025-06-15."""
    table, _ = _fresh_roster(spark, data_folder)
    wh.insert_values(spark, table, INSERTED_ROWS, ("dt", INSERT_DT))
    return spark.table(table).select(*ROSTER_COLUMNS)


def read_external_roster(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Define an external table over landing files in ``landing/dt=<day>/`` and parse its lines."""
    wh.create_external_text_table(spark, table, landing, "dt")
    return parse_roster_lines(spark.table(table))


ROSTER_PARSED_SQL = """
SELECT CASE WHEN regexp_full_match(string_split(line, ',')[1], '-?[0-9]+')
            THEN TRY_CAST(string_split(line, ',')[1] AS BIGINT) END AS id,
       nullif(string_split(line, ',')[2], '') AS name,
       CASE WHEN regexp_full_match(string_split(line, ',')[3], '-?[0-9]+')
            THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS age,
       dt
FROM roster_lines WHERE line <> ''
"""

ROSTER_PARTITION_LOAD_SQL = ROSTER_PARSED_SQL

ROSTER_PARTITION_SCAN_SQL = f"SELECT * FROM ({ROSTER_PARSED_SQL}) WHERE dt = '2025-06-03'"

ROSTER_BUCKETED_TABLE_SQL = ROSTER_PARSED_SQL

ROSTER_BUCKET_SAMPLE_SQL = f"SELECT * FROM ({ROSTER_PARSED_SQL}) WHERE id IS NOT NULL AND ((id % 4) + 4) % 4 = 1"

ROSTER_EXPORT_DELIMITED_SQL = f"""
SELECT coalesce(CAST(id AS VARCHAR), '\\N') || '-' || coalesce(name, '\\N') || '-' || coalesce(CAST(age AS VARCHAR), '\\N')
       AS line
FROM ({ROSTER_PARSED_SQL}) WHERE dt = '2025-06-01'
"""

ROSTER_TABLE_DESCRIBE_SQL = """
SELECT * FROM (VALUES (1, 'id', 'bigint', false), (2, 'name', 'string', false), (3, 'age', 'int', false),
                      (4, 'dt', 'string', true)) AS t(position, column_name, data_type, is_partition)
"""

ROSTER_INSERT_VALUES_SQL = f"""
SELECT * FROM ({ROSTER_PARSED_SQL})
UNION ALL SELECT * FROM (VALUES (1::BIGINT, 'test', 20, '2025-06-15'), (1::BIGINT, 'test', 20, '2025-06-15'),
                                (NULL::BIGINT, 'x', NULL::INTEGER, '2025-06-15'))
"""
