"""Transformations of the streaming jobs.  Each takes and returns a streaming DataFrame.

Aggregations keep no watermark unless ``allowed_lateness`` is given: then
state older than the watermark is dropped and later events are ignored,
which bounds state at the price of dropping events later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.logs import log_fields
from kiln.operators.joins import broadcast_if_small
from kiln.operators.logs import valid_events
from kiln.operators.words import tokenize_words


def _watermarked(events: DataFrame, column: str, allowed_lateness: str | None) -> DataFrame:
    return events.withWatermark(column, allowed_lateness) if allowed_lateness else events


def word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Running count per word of arriving text lines."""
    return tokenize_words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def relayed_event_cells(relayed: DataFrame) -> DataFrame:
    """Cells keyed ``<action>_<epoch text>`` in family cf, qualifier the action, value the epoch text.

    Events with the same action and millisecond share one cell.
    """
    ev = valid_events(relayed, extra=("value",))
    epoch_text = F.get(log_fields(F.col("value")), 3)
    return ev.select(
        F.concat(F.col("action"), F.lit("_"), epoch_text).alias("row_key"),
        F.lit("cf").alias("family"),
        F.col("action").alias("qualifier"),
        epoch_text.alias("value"),
    )


def lowercase_cells(messages: DataFrame) -> DataFrame:
    """Each non-null console message lowercased, keyed ``row_<arrival millis>_<offset>``.

    ``lower`` applies the locale-independent Unicode full case mapping,
    including the Greek final sigma.
    """
    return messages.where(F.col("value").isNotNull()).select(
        F.concat(
            F.lit("row_"), F.unix_millis(F.col("arrival")).cast("string"), F.lit("_"), F.col("msg_offset").cast("string")
        ).alias("row_key"),
        F.lit("cf").alias("family"),
        F.lit("qualifier").alias("qualifier"),
        F.lower(F.col("value")).alias("value"),
    )


def windowed(events: DataFrame, size: str, slide: str | None, keys: tuple[str, ...], allowed_lateness: str | None):
    ev = _watermarked(events, "event_time", allowed_lateness)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return ev.groupBy(window.alias("w"), *keys)


def flat_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w")


def window_user_counts(events: DataFrame, size: str, keys: tuple[str, ...] = (), allowed_lateness: str | None = None):
    """Events per window, keys and user: the state behind exact distinct-user counts.

    Streaming aggregations cannot count distinct values, so the job keeps one
    row per (window, keys, user) and the report sums them up on read.
    """
    agg = windowed(events, size, None, (*keys, "user_id"), allowed_lateness).agg(F.count(F.lit(1)).alias("events"))
    return flat_window(agg)


def window_counts(
    events: DataFrame, size: str, slide: str | None = None, keys: tuple[str, ...] = (), allowed_lateness: str | None = None
) -> DataFrame:
    """Events per (possibly sliding) window and keys."""
    return flat_window(windowed(events, size, slide, keys, allowed_lateness).agg(F.count(F.lit(1)).alias("events")))


def window_views_approx(events: DataFrame, size: str, allowed_lateness: str | None = None, rsd: float = 0.02):
    """Exact views and approximate distinct viewers per window (HyperLogLog++, relative error ``rsd``)."""
    views = events.where(F.col("action") == "View")
    agg = windowed(views, size, None, (), allowed_lateness).agg(
        F.count(F.lit(1)).alias("page_views"), F.approx_count_distinct("user_id", rsd).alias("visitors_approx")
    )
    return flat_window(agg)


def sessions(events: DataFrame, gap: str = "30 minutes", allowed_lateness: str | None = None) -> DataFrame:
    """Per user, sessions split by gaps longer than ``gap``; end = last event + gap."""
    ev = _watermarked(events, "event_time", allowed_lateness)
    agg = ev.groupBy(F.session_window("event_time", gap).alias("s"), "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("action") == "Buy").alias("buys")
    )
    return agg.select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "events", "buys")


def running_totals(events: DataFrame) -> DataFrame:
    """Per-user running events, carts, buys and activity span."""
    action = F.col("action")
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(action == "Shopping_Car").alias("carts"),
        F.count_if(action == "Buy").alias("buys"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def arrival_counts(messages: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Messages per second of arrival (processing) time.

    Arrival times only grow within a topic partition, so a short
    ``allowed_lateness`` is enough to drop the state of past seconds.
    """
    arrivals = _watermarked(messages, "arrival", allowed_lateness)
    agg = arrivals.groupBy(F.window("arrival", "1 second").alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    return agg.select(F.col("w.start").alias("second"), "messages")


def late_dropping_counts(events: DataFrame, delay: str = "5 minutes", size: str = "1 minute") -> DataFrame:
    """Per-window counts in append mode with a watermark: events later than ``delay`` are dropped."""
    agg = events.withWatermark("event_time", delay).groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def cart_buy_pairs(carts: DataFrame, buys: DataFrame, within_minutes: int = 30, allowed_lateness: str | None = None):
    """Pairs of a user's purchase and each of their cart events in the ``within_minutes`` before it (ends included).

    The join key is (user, time bucket of ``within_minutes``), not the user
    alone, so one very active user spreads over many buckets.  A buy in
    bucket B can only pair with carts of buckets B and B-1, so each cart is
    offered under its own bucket and the next one; every qualifying pair
    then meets under exactly one key.
    """
    width_us = within_minutes * 60 * 1_000_000
    c = carts.select(
        F.col("user_id").alias("c_user"), F.col("log_partition").alias("cart_partition"),
        F.col("log_offset").alias("cart_offset"), F.col("event_time").alias("cart_time"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"),
    ).withColumn("c_bucket", F.floor(F.unix_micros("cart_time") / width_us) + F.col("_shift"))
    b = buys.select(
        F.col("user_id").alias("user_id"), F.col("log_partition").alias("buy_partition"),
        F.col("log_offset").alias("buy_offset"), F.col("event_time").alias("buy_time"),
    ).withColumn("b_bucket", F.floor(F.unix_micros("buy_time") / width_us))
    if allowed_lateness:
        c = c.withWatermark("cart_time", allowed_lateness)
        b = b.withWatermark("buy_time", allowed_lateness)
    cond = (
        (F.col("c_user") == F.col("user_id"))
        & (F.col("c_bucket") == F.col("b_bucket"))
        & (F.col("cart_time") >= F.col("buy_time") - F.expr(f"INTERVAL {within_minutes} MINUTES"))
        & (F.col("cart_time") <= F.col("buy_time"))
    )
    return b.join(c, cond, "inner").select(
        "user_id", "cart_partition", "cart_offset", "cart_time", "buy_partition", "buy_offset", "buy_time"
    )


def with_region_area(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Stream-static left join to the small region table; unmatched regions get a null area."""
    return events.join(broadcast_if_small(areas.select("region", "area")), "region", "left")
