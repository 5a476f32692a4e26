"""Incremental loads: log lines day by day, and delimited files into an existing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.logs import utc8_day
from kiln.operators import logs as lg
from kiln.operators.incremental import append_missing
from kiln.operators.ordering import running_total
from kiln.operators.roster import parse_roster_lines
from kiln.operators.warehouse import create_database, create_partitioned_table, load_partitions, partition_values, scan_partition
from kiln.plans.logs import LOG_EVENTS_SQL, messages
from kiln.plans.warehouse import ROSTER_PARSED_SQL
from kiln.runtime import cut_lineage, run_dir, unique_name
from kiln.sources.tables import read_table

LOG_TABLE = "value STRING, log_partition INT, log_offset BIGINT, event_time TIMESTAMP, user_id BIGINT, action STRING, load_day DATE, event_day DATE"
INVALID_TABLE = "log_partition INT, log_offset BIGINT, value STRING, load_day DATE"


def load_log_day(raw: DataFrame, day: dt.date, table: str, invalid_table: str) -> None:
    """Add the log lines that arrived on ``day`` (at UTC+8) to the partitions of their event days.

    ``raw`` has log_partition, log_offset, arrival and value.  A line that the table
    holds already, from this run or an earlier one, is not added again, and no
    partition is rewritten.  Invalid messages go to ``invalid_table`` with their
    offsets.  Both tables are created if absent.
    """
    spark = raw.sparkSession
    create_partitioned_table(spark, table, LOG_TABLE, "event_day")
    create_partitioned_table(spark, invalid_table, INVALID_TABLE, "load_day")
    # A range of instants, unlike a computed day, is compared with the statistics of the files.
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    arrived = raw.where((F.col("arrival") >= F.lit(start)) & (F.col("arrival") < F.lit(start + dt.timedelta(days=1))))
    load_day = F.lit(day).alias("load_day")
    lines = lg.valid_events(lg.first_deliveries(arrived), extra=("value",)).withColumnRenamed("day", "event_day")
    append_missing(cut_lineage(lines.select("*", load_day)), table, ["value"], "event_day")
    append_missing(lg.malformed_messages(arrived).select("*", load_day), invalid_table, ["log_partition", "log_offset"], "load_day", day)


def load_report(loaded: DataFrame) -> DataFrame:
    """Per run and event day that it changed: lines added, and lines and users that the table then held for the day.

    A user counts from the run that brought their first line of the day, so all
    runs are reported in one pass.
    """
    added = loaded.groupBy("event_day", "load_day").agg(F.count(F.lit(1)).alias("added"))
    first = loaded.groupBy("event_day", "user_id").agg(F.min("load_day").alias("load_day"))
    new = first.groupBy("event_day", "load_day").agg(F.count(F.lit(1)).alias("new_users"))
    both = added.unionByName(new, allowMissingColumns=True).groupBy("event_day", "load_day").agg(F.sum("added").alias("added"), F.sum("new_users").alias("new_users"))
    # One row per run in each window.
    so_far = Window.partitionBy("event_day").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return both.select("load_day", "event_day", "added", F.sum("added").over(so_far).alias("total"), F.coalesce(F.sum("new_users").over(so_far), F.lit(0)).alias("users"))


def log_daily_load_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the log one arrival day after the other and report how each run changed each event day."""
    database = unique_name("log_loads")
    create_database(spark, database, f"{run_dir(spark, 'log_loads')}/db")
    # Laid down by arrival day once, so that a run opens its own day's messages instead of searching the whole log.
    arrived = f"{database}.arrived"
    by_day = messages(spark, data_folder).withColumn("arrival_day", utc8_day(F.unix_millis("arrival")))
    by_day.write.partitionBy("arrival_day").saveAsTable(arrived)
    days = partition_values(spark, arrived)  # one run each
    for day in days:
        load_log_day(scan_partition(spark, arrived, "arrival_day", day), dt.date.fromisoformat(day), f"{database}.log_lines", f"{database}.invalid_messages")
    if not days:
        create_partitioned_table(spark, f"{database}.log_lines", LOG_TABLE, "event_day")
    return load_report(spark.table(f"{database}.log_lines"))


def load_roster_files(lines: DataFrame, table: str) -> DataFrame:
    """Append all landing files to ``table`` (id, name, age) and report on each in the order of their names.

    ``lines`` has file and line.  The table keeps the rows it holds, which count in
    table_rows, and the landing data is only read.  Every call appends: a file
    handed over twice is loaded twice.
    """
    held = lines.sparkSession.table(table).count()
    parsed = parse_roster_lines(lines, dt="file")
    load_partitions(parsed, table)
    sizes = lines.groupBy("file").agg(F.count("line").alias("lines"))
    rows = parsed.groupBy(F.col("dt").alias("file")).agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(F.col("id").isNull()).alias("null_ids"), F.count_if(F.col("age").isNull()).alias("null_ages")
    )
    report = sizes.join(rows, "file", "left").na.fill(0)
    return running_total(report, ["file"], "loaded", "table_rows").withColumn("table_rows", F.col("table_rows") + held)


def roster_file_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load every roster landing file into a new unpartitioned table and report what each brought."""
    database = unique_name("roster_files")
    create_database(spark, database, f"{run_dir(spark, 'roster_files')}/db")
    spark.sql(f"CREATE TABLE {database}.roster (id BIGINT, name STRING, age INT) USING parquet")
    return load_roster_files(read_table(spark, data_folder, "roster_lines").select("file", "line"), f"{database}.roster")


LOG_DAILY_LOAD_SQL = LOG_EVENTS_SQL + """
, first_loads AS (
  SELECT value, any_value(user_id) AS user_id, any_value(day) AS event_day,
         min(DATE '1970-01-01' + CAST(floor((epoch_ms(arrival) + 28800000) / 86400000) AS INTEGER)) AS load_day
  FROM ev GROUP BY value
), runs AS (SELECT load_day, event_day, count(*) AS added FROM first_loads GROUP BY ALL)
SELECT r.load_day, r.event_day, r.added, count(*) AS total, count(DISTINCT f.user_id) AS users
FROM runs r JOIN first_loads f ON f.event_day IS NOT DISTINCT FROM r.event_day AND f.load_day <= r.load_day
GROUP BY r.load_day, r.event_day, r.added
"""

ROSTER_FILE_LOAD_SQL = f"""
WITH parsed AS ({ROSTER_PARSED_SQL.replace("dt\nFROM", "file FROM")}),
sizes AS (SELECT file, count(*) AS lines FROM roster_lines GROUP BY file),
loaded AS (
  SELECT file, count(*) AS loaded, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE age IS NULL) AS null_ages
  FROM parsed GROUP BY file
)
SELECT file, lines, coalesce(loaded, 0) AS loaded, coalesce(null_ids, 0) AS null_ids, coalesce(null_ages, 0) AS null_ages,
       CAST(coalesce(sum(loaded) OVER (ORDER BY file), 0) AS BIGINT) AS table_rows
FROM sizes LEFT JOIN loaded USING (file)
"""
