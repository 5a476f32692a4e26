"""The same SQL over a stream and over its history.

Streaming aggregations cannot count distinct values, so a report with
distinct users is split: the streaming SQL keeps one row per (group, user),
and the same outer SQL rolls those rows up, over the stream's changelog or
over a batch table alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.streaming.sinks import changelog, finish, read_latest

# Events per (day, action, user); the inner step of the daily report.
DAILY_USER_ACTIONS_SQL = "SELECT day, action, user_id, count(*) AS events FROM {events} GROUP BY day, action, user_id"
# Roll-up of the inner step into events and distinct users per day and action.
DAILY_ACTIONS_ROLLUP_SQL = "SELECT day, action, sum(events) AS events, count(*) AS users FROM {per_user} GROUP BY day, action"


def run_sql(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Run ``sql`` with ``{events}`` bound to ``df`` (batch or streaming) through a temporary view."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql.format(events=view))


def daily_actions_over_stream(spark: SparkSession, events: DataFrame, root: str, view: str) -> DataFrame:
    """The daily action report by SQL over a stream of parsed events, replayed to completion."""
    per_user = run_sql(spark, events, view, DAILY_USER_ACTIONS_SQL)
    finish(changelog(per_user, f"{root}/changelog", f"{root}/checkpoint"))
    read_latest(spark, f"{root}/changelog", ["day", "action", "user_id"]).createOrReplaceTempView(f"{view}_per_user")
    return spark.sql(DAILY_ACTIONS_ROLLUP_SQL.format(per_user=f"{view}_per_user"))


def daily_actions_over_table(spark: SparkSession, events: DataFrame, view: str) -> DataFrame:
    """The same two SQL steps over a batch DataFrame of parsed events."""
    run_sql(spark, events, view, DAILY_USER_ACTIONS_SQL).createOrReplaceTempView(f"{view}_per_user")
    return spark.sql(DAILY_ACTIONS_ROLLUP_SQL.format(per_user=f"{view}_per_user"))
