"""Reminders of carts that no purchase followed, from summaries of each user's half hours.

A reminder is due half an hour after a user last added to the cart, unless the user
buys first.  Within a half hour of the clock only the last cart can lead to one, and
only that half hour and the next can prevent it.  So a few numbers per user and half
hour decide every reminder, in whatever order the events arrive: a late purchase
changes its half hour's numbers, and the reminder is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.logs import epoch_ms_to_time

#: Time from the last cart to its reminder, and length of a summary.
WAIT_MS = 30 * 60 * 1000


def half_hours(events: DataFrame) -> DataFrame:
    """Carts and purchases per user and half hour of ``events`` (user_id, event_ms, action), a table or a stream.

    On a stream, the state holds the times of one user's carts of one half hour.
    """
    cart, buy = (F.when(F.col("action") == name, F.col("event_ms")) for name in ("Shopping_Car", "Buy"))
    per_user = events.groupBy("user_id", F.floor(F.col("event_ms") / WAIT_MS).alias("half_hour")).agg(
        F.max("event_ms").alias("last_event"), F.min(cart).alias("first_cart"), F.max(cart).alias("last_cart"),
        F.min(buy).alias("first_buy"), F.max(buy).alias("last_buy"), F.collect_list(cart).alias("_carts"),
    )
    open_carts = F.size(F.filter("_carts", lambda at: F.col("last_buy").isNull() | (at > F.col("last_buy"))))
    return per_user.withColumn("open_carts", open_carts.cast("long")).drop("_carts")


def due_reminders(summaries: DataFrame) -> DataFrame:
    """Reminders (user_id, cart_time, remind_time, carts) due by the greatest event time in ``summaries`` of ``half_hours``.

    ``carts`` counts the user's carts since the last purchase.  A user has at most 48
    rows a day here, however busy, so the windows per user stay small.
    """
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    since_buy = Window.partitionBy("user_id", "_buys").orderBy("half_hour")
    after = F.lead(F.struct("half_hour", "first_cart", "first_buy")).over(in_order)
    placed = summaries.withColumn("_after", after).withColumn("_buys", F.count("last_buy").over(in_order))
    counted = placed.withColumn("carts", F.sum("open_carts").over(since_buy))

    def in_time(event: str):
        return F.coalesce((F.col("_after.half_hour") == F.col("half_hour") + 1) & (F.col(f"_after.{event}") - F.col("last_cart") <= WAIT_MS), F.lit(False))

    bought = F.coalesce(F.col("last_buy") >= F.col("last_cart"), F.lit(False))
    waiting = counted.where(F.col("last_cart").isNotNull() & ~bought & ~in_time("first_cart") & ~in_time("first_buy"))
    clock = F.broadcast(summaries.agg(F.max("last_event").alias("_now")))  # one row
    return waiting.join(clock, F.col("_now") - F.col("last_cart") >= WAIT_MS).select(
        "user_id", epoch_ms_to_time(F.col("last_cart")).alias("cart_time"), epoch_ms_to_time(F.col("last_cart") + WAIT_MS).alias("remind_time"), "carts"
    )
