"""Distinct visitors of any span of hours, from one small mergeable summary per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary as a power of two: at most 16 KB, with a standard error of 0.8 %.
SUMMARY_BITS = 14


def hourly_summaries(events: DataFrame) -> DataFrame:
    """(hour_start, visitors): a sketch of the distinct user ids of each hour; works on streams too."""
    hours = events.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.hll_sketch_agg("user_id", SUMMARY_BITS).alias("visitors"))
    return hours.select(F.col("w.start").alias("hour_start"), "visitors")


def visitors_between(summaries: DataFrame, start, end) -> DataFrame:
    """(visitors): about how many different users came from ``start`` until before ``end``, both whole hours."""
    span = summaries.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).alias("visitors"))


def trailing_visitors(summaries: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For each hour with a summary, the visitors of the hours that end with it; ``spans`` gives a number of hours per column."""
    hours = summaries.select("hour_start")
    result = hours
    for name, length in spans.items():
        # Every summary goes to the hours whose span it lies in: ``length`` copies of one row per hour.
        later = F.explode(F.expr(f"sequence(hour_start, hour_start + INTERVAL {length - 1} HOURS, INTERVAL 1 HOUR)"))
        spread = summaries.select(later.alias("hour_start"), "visitors").join(hours, "hour_start", "left_semi")
        counts = spread.groupBy("hour_start").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(name))
        result = result.join(counts, "hour_start")
    return result
