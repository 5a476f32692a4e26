"""Sessions: runs of a key's events separated by gaps longer than a limit.

Ordering all events of a key in one window would put a very active key
into one task.  Instead events are cut into short time buckets per key:
inside a bucket, gaps split them into fragments (many small windows, in
parallel); then each key's fragments, at most a few per active bucket,
are chained in time order, and a fragment starts a new session when the
time since the previous event exceeds the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame, key: str, time: str, gap_seconds: int, measures: dict[str, Column], bucket_seconds: int = 600
) -> DataFrame:
    """One row per session: key, session_start (first event), session_end (last event + gap) and ``measures``.

    ``measures`` are additive per-event counts (name -> 0/1 or numeric column),
    summed over each session's events; ``events`` counts all of them.
    """
    micros = F.unix_micros(F.col(time))
    gap_us = gap_seconds * 1_000_000
    ev = events.select(
        F.col(key).alias("_key"), micros.alias("_t"), F.floor(micros / (bucket_seconds * 1_000_000)).alias("_bucket"),
        *[m.alias(n) for n, m in measures.items()],
    )
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_t")
    starts = F.when(F.col("_t") - F.lag("_t").over(in_bucket) <= gap_us, 0).otherwise(1)
    ev = ev.withColumn("_starts", starts).withColumn(
        "_fragment", F.sum("_starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    fragments = ev.groupBy("_key", "_bucket", "_fragment").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("events"),
        *[F.sum(n).alias(n) for n in measures],
    )
    by_key = Window.partitionBy("_key").orderBy("_first")
    previous_last = F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    fragments = fragments.withColumn(
        "_new", F.when(F.col("_first") - previous_last <= gap_us, 0).otherwise(1)
    ).withColumn("_session", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = fragments.groupBy("_key", "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("events").alias("events"),
        *[F.sum(n).alias(n) for n in measures],
    )
    return sessions.select(
        F.col("_key").alias(key),
        F.timestamp_micros(F.col("_first")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        F.col("events").cast("long").alias("events"),
        *[F.col(n).cast("long").alias(n) for n in measures],
    )
