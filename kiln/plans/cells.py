"""Versioned cell table: change-log resolution and the reads built on it.

``cell_changes`` is the ordered change log and ``cell_families`` the table's
families with their version limits.  Reads that concern some rows or one
family filter the log first; resolution is per row, so this is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import cells as ops
from kiln.operators.cell_tables import create_cells, describe_cells, drop_cells
from kiln.operators.roster import parse_roster_lines
from kiln.operators.warehouse import create_database
from kiln.runtime import run_dir, unique_name
from kiln.sources.tables import read_table

# The cell whose versions cells_versions lists, and how many.
VERSIONS_ROW, VERSIONS_FAMILY, VERSIONS_QUALIFIER, VERSIONS_N = "1", "score", "math", 3
# The row keys cells_get_rows looks up.
GET_ROW_KEYS = ("1", "2", "10", "100")
# The family cells_scan_family reads (all of its columns).
SCAN_FAMILY = "score"
# cells_scan_limit: the first this many rows that have cells in this family.
SCAN_LIMIT_N, SCAN_LIMIT_FAMILY = 10, "info"


def _inputs(spark: SparkSession, data_folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_folder, "cell_changes"), read_table(spark, data_folder, "cell_families")


def create_cell_table(spark: SparkSession, table: str, location: str, families: DataFrame | None = None) -> None:
    """Create the cell table (a partition per family) if absent; repeating does nothing.

    With ``families``, a partition is declared for each of them, so the
    table lists its families even before they hold cells.
    """
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (
              row_key STRING, qualifier STRING, version INT, ts TIMESTAMP, value STRING, seq BIGINT, family STRING)
            USING parquet PARTITIONED BY (family) LOCATION '{location}'"""
    )
    spark.catalog.recoverPartitions(table)
    if families is not None:
        for row in families.select("family").distinct().toLocalIterator():
            quoted = row.family.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (family = '{quoted}')")


def cells_table_lifecycle(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create a cell table with the given families, read its families back from it, and drop it."""
    database = unique_name("cells")
    create_database(spark, database, f"{run_dir(spark, 'cells')}/db")
    table = f"{database}.cells"
    create_cells(table, _inputs(spark, data_folder)[1])
    described = describe_cells(spark, table)
    drop_cells(spark, table)
    return described


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a resolved snapshot to a new folder, partitioned by family and sorted by row key; a large row may span files."""
    (
        snapshot.repartitionByRange("family", "row_key", "qualifier", "version")
        .sortWithinPartitions("family", "row_key", "qualifier", "version")
        .write.mode("errorifexists")
        .partitionBy("family")
        .parquet(path)
    )


def apply_changes(
    spark: SparkSession, changes: DataFrame, families: DataFrame, new_path: str, previous_path: str | None = None
) -> DataFrame:
    """Apply ``changes`` on top of the snapshot at ``previous_path`` (if any) into ``new_path``.

    The new snapshot never overwrites the one being read.  Applying a log in
    two seq-ordered batches gives the same snapshot as applying it at once.
    """
    log = changes.select("seq", "op", *ops.CELL, "ts", "value")
    if previous_path:
        log = ops.snapshot_as_changes(spark.read.parquet(previous_path)).unionByName(log)
    write_snapshot(ops.resolve_versions(log, families), new_path)
    return spark.read.parquet(new_path).select(*ops.CELL, "version", "ts", "value", "seq")


def cells_apply_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve the whole change log into the cell table and return its versions."""
    changes, families = _inputs(spark, data_folder)
    root = run_dir(spark, "cells")
    table = unique_name("cells")
    snapshot = apply_changes(spark, changes, families, f"{root}/snapshot-1")
    create_cell_table(spark, table, f"{root}/snapshot-1", families)
    return snapshot


def resolved(spark: SparkSession, data_folder: str, where=None) -> DataFrame:
    changes, families = _inputs(spark, data_folder)
    if where is not None:
        changes = changes.where(where)
    return ops.resolve_versions(changes, families)


def cells_invalid_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Puts and cell deletes naming a family the table does not have (exact text)."""
    changes, families = _inputs(spark, data_folder)
    return ops.invalid_changes(changes, families)


def cells_latest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each cell's value from its newest put by seq, ignoring deletes."""
    return ops.latest_puts(*_inputs(spark, data_folder))


def cells_retain(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each cell's newest puts up to its family's version limit, ignoring deletes."""
    changes, families = _inputs(spark, data_folder)
    widest = families.agg(F.max("max_versions")).first()[0] or 0
    return ops.retained_puts(changes, families, widest)


def cells_versions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Up to three versions of cell 1 / score:math, newest first."""
    snap = resolved(spark, data_folder, F.col("row_key") == VERSIONS_ROW)
    cell = (F.col("family") == VERSIONS_FAMILY) & (F.col("qualifier") == VERSIONS_QUALIFIER)
    return snap.where(cell & (F.col("version") <= VERSIONS_N)).select("version", "ts", "value")


def cells_get_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Current cells of the row keys 1, 2, 10 and 100."""
    snap = resolved(spark, data_folder, F.col("row_key").isin(*GET_ROW_KEYS))
    return ops.current(snap).select("row_key", "family", "qualifier", "ts", "value")


def cells_scan_family(spark: SparkSession, data_folder: str) -> DataFrame:
    """Current cells of the score family across all rows."""
    snap = resolved(spark, data_folder, (F.col("family") == SCAN_FAMILY) | (F.col("op") == "delete_row"))
    return ops.current(snap).where(F.col("family") == SCAN_FAMILY).select("row_key", "qualifier", "ts", "value")


def cells_scan_limit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Current info cells of the first ten row keys (byte order) that have one."""
    snap = resolved(spark, data_folder, (F.col("family") == SCAN_LIMIT_FAMILY) | (F.col("op") == "delete_row"))
    return ops.first_rows_in_family(snap, SCAN_LIMIT_FAMILY, SCAN_LIMIT_N).select("row_key", "qualifier", "ts", "value")


def cells_to_wide(spark: SparkSession, data_folder: str) -> DataFrame:
    """Current cells as one record per row key, with a map of the columns not shown."""
    return ops.to_wide(resolved(spark, data_folder))


def cells_put_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roster records written as info:name and info:age cells keeping one version.

    For each id and column the record with the greatest dt wins, ties by the
    greatest value text.
    """
    roster = parse_roster_lines(read_table(spark, data_folder, "roster_lines")).where(F.col("id").isNotNull())
    puts = roster.select(
        F.col("id").cast("string").alias("row_key"),
        "dt",
        F.explode(F.array(
            F.struct(F.lit("name").alias("qualifier"), F.col("name").alias("value")),
            F.struct(F.lit("age").alias("qualifier"), F.col("age").cast("string").alias("value")),
        )).alias("_cell"),
    ).select("row_key", "dt", "_cell.qualifier", "_cell.value").where(F.col("value").isNotNull())
    newest = F.max(F.struct("dt", "value"))
    return puts.groupBy("row_key", "qualifier").agg(newest.alias("_w")).select("row_key", "qualifier", "_w.value")


_VALID_CHANGES_SQL = """
WITH valid AS (
  SELECT c.*, f.max_versions FROM cell_changes c JOIN cell_families f ON c.family = f.family
  WHERE c.op IN ('put', 'delete_cell')
), row_deletes AS (
  SELECT row_key, max(seq) AS last_delete FROM cell_changes WHERE op = 'delete_row' GROUP BY row_key
), live AS (
  SELECT v.* FROM valid v LEFT JOIN row_deletes d USING (row_key)
  WHERE d.last_delete IS NULL OR v.seq > d.last_delete
), walked AS (
  SELECT *, sum(CASE WHEN op = 'put' THEN 1 ELSE -1 END) OVER w AS s FROM live
  WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), bounds AS (
  SELECT *, min(s) OVER f AS low, max(s) OVER f AS high, last(s) OVER a AS s_end FROM walked
  WINDOW f AS (PARTITION BY row_key, family, qualifier ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
         a AS (PARTITION BY row_key, family, qualifier ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), snapshot AS (
  SELECT row_key, family, qualifier, CAST(s_end - s + 1 AS INTEGER) AS version, ts, value, seq
  FROM bounds WHERE op = 'put' AND low >= s AND high <= s + max_versions - 1
)
"""

CELLS_APPLY_CHANGES_SQL = _VALID_CHANGES_SQL + "SELECT * FROM snapshot"

CELLS_INVALID_CHANGES_SQL = """
SELECT * FROM cell_changes
WHERE op IN ('put', 'delete_cell') AND (family IS NULL OR family NOT IN (SELECT family FROM cell_families))
"""

CELLS_LATEST_SQL = """
SELECT row_key, family, qualifier, ts, value, seq FROM (
  SELECT c.*, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM cell_changes c JOIN cell_families f USING (family) WHERE op = 'put'
) WHERE rn = 1
"""

CELLS_RETAIN_SQL = """
SELECT row_key, family, qualifier, CAST(rn AS INTEGER) AS version, ts, value, seq FROM (
  SELECT c.*, f.max_versions, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM cell_changes c JOIN cell_families f USING (family) WHERE op = 'put'
) WHERE rn <= max_versions
"""

CELLS_VERSIONS_SQL = _VALID_CHANGES_SQL + """
SELECT version, ts, value FROM snapshot
WHERE row_key = '1' AND family = 'score' AND qualifier = 'math' AND version <= 3
"""

CELLS_GET_ROWS_SQL = _VALID_CHANGES_SQL + """
SELECT row_key, family, qualifier, ts, value FROM snapshot
WHERE version = 1 AND row_key IN ('1', '2', '10', '100')
"""

CELLS_SCAN_FAMILY_SQL = _VALID_CHANGES_SQL + """
SELECT row_key, qualifier, ts, value FROM snapshot WHERE version = 1 AND family = 'score'
"""

CELLS_SCAN_LIMIT_SQL = _VALID_CHANGES_SQL + """
SELECT row_key, qualifier, ts, value FROM snapshot
WHERE version = 1 AND family = 'info' AND row_key IN (
  SELECT DISTINCT row_key FROM snapshot WHERE version = 1 AND family = 'info' ORDER BY row_key LIMIT 10)
"""

CELLS_TO_WIDE_SQL = _VALID_CHANGES_SQL + """
, cur AS (SELECT *, concat_ws(':', family, qualifier) AS k FROM snapshot WHERE version = 1)
SELECT row_key,
  max(value) FILTER (WHERE k = 'info:name') AS info_name,
  max(value) FILTER (WHERE k = 'info:stu_id') AS info_stu_id,
  max(value) FILTER (WHERE k = 'info:city') AS info_city,
  max(value) FILTER (WHERE k = 'score:chinese') AS score_chinese,
  max(value) FILTER (WHERE k = 'score:math') AS score_math,
  max(value) FILTER (WHERE k = 'score:english') AS score_english,
  max(value) FILTER (WHERE k = 'score:physics') AS score_physics,
  max(value) FILTER (WHERE k = 'hist:visit') AS hist_visit,
  max(value) FILTER (WHERE k = 'hist:note') AS hist_note,
  coalesce(map_from_entries(list({'key': k, 'value': value}) FILTER (WHERE k NOT IN (
    'info:name', 'info:stu_id', 'info:city', 'score:chinese', 'score:math', 'score:english', 'score:physics',
    'hist:visit', 'hist:note'))), MAP {}) AS extra
FROM cur GROUP BY row_key
"""

CELLS_PUT_ROWS_SQL = """
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(string_split(line, ',')[1], '-?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[1] AS BIGINT) END AS id,
         nullif(string_split(line, ',')[2], '') AS name,
         CASE WHEN regexp_full_match(string_split(line, ',')[3], '-?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS age,
         dt
  FROM roster_lines WHERE line <> ''
), puts AS (
  SELECT CAST(id AS VARCHAR) AS row_key, 'name' AS qualifier, name AS value, dt FROM parsed WHERE id IS NOT NULL
  UNION ALL
  SELECT CAST(id AS VARCHAR), 'age', CAST(age AS VARCHAR), dt FROM parsed WHERE id IS NOT NULL
)
SELECT row_key, qualifier, arg_max(value, (dt, value)) AS value FROM puts WHERE value IS NOT NULL
GROUP BY row_key, qualifier
"""

CELLS_TABLE_LIFECYCLE_SQL = "SELECT family, max_versions FROM cell_families"
