"""Clickstream operators over raw log messages and parsed events.

They take and return DataFrames, so the ones without global ordering work
on streaming DataFrames too.  Raw messages carry ``log_partition``,
``log_offset``, ``arrival`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.logs import MAX_TIMESTAMP_MS, parsed_log_columns, utc8_day, utc8_hour
from kiln.operators.joins import broadcast_if_small

EVENT_COLUMNS = [
    "log_partition", "log_offset", "ip", "region", "local_time", "event_ms", "event_time", "user_id", "site", "action",
]
# Substrings that mark purchase and cart lines for the relay filter (case-sensitive, anywhere in the line).
RELAY_NEEDLES = ("Buy", "Shopping_Car")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed fields and a ``valid`` flag."""
    return messages.withColumns(parsed_log_columns(F.col("value")))


def valid_events(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages as typed events, with their UTC+8 ``day``."""
    parsed = parse_messages(messages).where(F.col("valid"))
    return parsed.select(*EVENT_COLUMNS, *extra, utc8_day(F.col("event_ms")).alias("day"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail parsing, as (log_partition, log_offset, value) for quarantine."""
    return parse_messages(messages).where(~F.col("valid")).select("log_partition", "log_offset", "value")


def relay_filter(messages: DataFrame, needles: tuple[str, ...] = RELAY_NEEDLES) -> DataFrame:
    """Messages whose raw line contains any needle, unchanged; null lines are dropped."""
    hit: Column = F.lit(False)
    for needle in needles:
        hit = hit | F.col("value").contains(needle)
    return messages.where(F.col("value").isNotNull() & hit)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct non-empty line: its earliest delivery and the number of deliveries."""
    first = F.min(F.struct("arrival", "log_partition", "log_offset"))
    return (
        messages.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("value", "_first.log_partition", "_first.log_offset", "_first.arrival", "copies")
    )


def distinct_users(col: str = "user_id") -> Column:
    return F.count_distinct(F.col(col))


def daily_actions(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC+8 day and action."""
    return events.groupBy("day", "action").agg(F.count(F.lit(1)).alias("events"), distinct_users().alias("users"))


def peak_hours(events: DataFrame, actions: tuple[str, ...] = ("Buy", "Shopping_Car")) -> DataFrame:
    """Events and users per action and UTC+8 hour of day, ranked by events within the action."""
    per_hour = (
        events.where(F.col("action").isin(*actions))
        .groupBy("action", utc8_hour(F.col("event_ms")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), distinct_users().alias("users"))
    )
    rank = F.rank().over(Window.partitionBy("action").orderBy(F.desc("events")))
    return per_hour.withColumn("rank", rank.cast("int"))


def daily_usage(events: DataFrame) -> DataFrame:
    """Per user and day: all events and the View, Shopping_Car and Buy counts."""
    action = F.col("action")
    return events.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(action == "View").alias("views"),
        F.count_if(action == "Shopping_Car").alias("carts"),
        F.count_if(action == "Buy").alias("buys"),
    )


def with_area(events: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the sales area of each event's region (exact text match); the small region table is broadcast."""
    return events.join(broadcast_if_small(areas.select("region", "area")), "region", how)


def area_day_action(events_with_area: DataFrame) -> DataFrame:
    return events_with_area.groupBy("area", "day", "action").agg(
        F.count(F.lit(1)).alias("events"), distinct_users().alias("users")
    )


def area_day_action_cube(events_with_area: DataFrame) -> DataFrame:
    """Every grouping set of (area, day, action) with events and users; grouping_id 4/2/1 marks rolled-up columns."""
    # The cube copies its input once for each grouping set: copy users' counts, not events.
    per_user = events_with_area.groupBy("area", "day", "action", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.cube("area", "day", "action").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").alias("events"),
        distinct_users().alias("users"),
    )


def shopping_funnel(events: DataFrame) -> DataFrame:
    """Per day: viewers, carters, buyers, and users with a purchase at or after their own cart that day.

    Aggregating per (day, user) first keeps each user's day to one row, then
    the day totals are sums of flags.
    """
    action = F.col("action")
    per_user = events.groupBy("day", "user_id").agg(
        F.max(F.when(action == "View", 1).otherwise(0)).alias("_viewed"),
        F.min(F.when(action == "Shopping_Car", F.col("event_ms"))).alias("_first_cart"),
        F.max(F.when(action == "Buy", F.col("event_ms"))).alias("_last_buy"),
    )
    return per_user.groupBy("day").agg(
        F.sum("_viewed").cast("long").alias("viewers"),
        F.count("_first_cart").alias("carters"),
        F.count("_last_buy").alias("buyers"),
        F.count_if(F.col("_last_buy") >= F.col("_first_cart")).alias("cart_then_buy_users"),
    )


def log_profile(messages: DataFrame) -> DataFrame:
    """One-row profile: messages, null or empty, valid, distinct lines and users, event range, worst delay."""
    # One row for each different line, which gives both distinct counts without copying messages.
    lines = messages.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.max("arrival").alias("arrival"))
    fields = parsed_log_columns(F.col("value"))
    parsed = lines.withColumns({c: fields[c] for c in ("valid", "user_id", "event_ms", "event_time")})
    valid = F.col("valid")

    def messages_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n")).otherwise(0)), F.lit(0))

    return parsed.agg(
        messages_where(F.lit(True)).alias("messages"),
        messages_where(F.col("value").isNull() | (F.col("value") == "")).alias("null_or_empty"),
        messages_where(valid).alias("valid"),
        F.count("value").alias("distinct_values"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
        F.min(F.when(valid, F.col("event_time"))).alias("first_event"),
        F.max(F.when(valid, F.col("event_time"))).alias("last_event"),
        F.max(F.when(valid, F.unix_millis("arrival") - F.col("event_ms"))).alias("max_delay_ms"),
    )


def late_dropping_counts_exact(events: DataFrame, delay_ms: int = 300_000, size_ms: int = 60_000) -> DataFrame:
    """Per-window counts as a watermarked stream in arrival order would emit them, computed in batch.

    The watermark seen by a message is the greatest event time among messages
    with strictly earlier arrival, minus ``delay_ms``; a message counts if its
    window ends after that watermark.  Windows are emitted once the final
    watermark (greatest event time minus ``delay_ms``) has passed their end.
    An epoch beyond the range of timestamps belongs to no window and is left out.

    The running maximum over arrival order is split in two so no task holds
    the whole stream: a running maximum over per-minute arrival buckets (one
    small row per minute of arrival), and inside each minute a running
    maximum over the strictly earlier arrivals of that minute.
    """
    arrival_us = F.unix_micros(F.col("arrival"))
    ev = events.where(F.abs("event_ms") <= MAX_TIMESTAMP_MS - size_ms).select(
        F.col("event_ms"),
        arrival_us.alias("_arr"),
        F.floor(arrival_us / 60_000_000).alias("_minute"),
    )
    per_minute = ev.groupBy("_minute").agg(F.max("event_ms").alias("_minute_max"))
    before_minute = per_minute.select(
        "_minute",
        F.max("_minute_max")
        .over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_minute"),
    )
    earlier_in_minute = Window.partitionBy("_minute").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    seen = ev.withColumn("_in_minute", F.max("event_ms").over(earlier_in_minute)).join(before_minute, "_minute")
    watermark = F.greatest(F.col("_in_minute"), F.col("_before_minute")) - delay_ms
    start_ms = F.floor(F.col("event_ms") / size_ms) * size_ms
    counted = seen.withColumn("_start", start_ms).where(
        watermark.isNull() | (F.col("_start") + size_ms > watermark)
    )
    # The greatest event time is the greatest of the per-minute maxima: no second pass over the events.
    final_watermark = per_minute.agg((F.max("_minute_max") - delay_ms).alias("_final"))
    per_window = counted.groupBy("_start").agg(F.count(F.lit(1)).alias("events"))
    # ``final_watermark`` is a one-row aggregate.
    return per_window.join(F.broadcast(final_watermark), F.col("_start") + size_ms <= F.col("_final")).select(
        F.timestamp_millis(F.col("_start")).alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        "events",
    )


def waiting_carts(events: DataFrame) -> DataFrame:
    """Users with a cart and no purchase at or after it: (user_id, cart_time, carts, best_hour).

    ``carts`` counts the cart events since the last purchase.  ``best_hour`` is the
    UTC+8 hour in which the user bought most often, or for users who never bought the
    usual hour of all users; the earliest of equal ones.
    """
    cart, buy = F.col("action") == "Shopping_Car", F.col("action") == "Buy"
    some = events.where(cart | buy)
    # One row per user, event time and action first, so that a busy user's repeats are counted before they move.
    times = some.groupBy("user_id", "event_ms", "event_time", "action").agg(F.count(F.lit(1)).alias("n"))
    users = times.groupBy("user_id").agg(F.max(F.when(cart, F.struct("event_ms", "event_time"))).alias("_cart"), F.max(F.when(buy, F.col("event_ms"))).alias("_bought"))
    waiting = users.where(F.col("_cart").isNotNull() & (F.col("_bought").isNull() | (F.col("_bought") < F.col("_cart.event_ms"))))
    since = times.where(cart).join(waiting, "user_id").where(F.col("_bought").isNull() | (F.col("event_ms") > F.col("_bought")))
    carts = since.groupBy("user_id", F.col("_cart.event_time").alias("cart_time")).agg(F.sum("n").alias("carts"))
    hours = times.where(buy).groupBy("user_id", utc8_hour(F.col("event_ms")).alias("hour")).agg(F.sum("n").alias("n"))
    most = F.max(F.struct("n", -F.col("hour")))
    own = hours.groupBy("user_id").agg((-most["col2"]).alias("_own"))
    usual = hours.groupBy("hour").agg(F.sum("n").alias("n")).agg((-most["col2"]).alias("_usual"))
    # ``usual`` is a one-row aggregate.
    return carts.join(own, "user_id", "left").join(F.broadcast(usual), how="cross").select("user_id", "cart_time", "carts", F.coalesce("_own", "_usual").alias("best_hour"))
