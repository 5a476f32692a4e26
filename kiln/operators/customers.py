"""A yearly review for each customer, and the standing of values within very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small
from kiln.operators.ordering import running_total


def share_below(df: DataFrame, group: str, value: str, name: str, among: DataFrame | None = None) -> DataFrame:
    """Add the share of the rows of the same ``group`` whose ``value`` is smaller.

    ``among`` has the same groups and values as ``df``, if they can be had with less work.

    Rows are counted per value first.  The counts of all groups are added up in one
    distributed order, from which each group's start is taken off, so no group is
    sorted in a single task.  ``group`` and ``value`` must not be null.
    """
    counts = (df if among is None else among).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_total(counts, [group, value], "_n", "_until").withColumn("_before", F.col("_until") - F.col("_n"))
    whole = broadcast_if_small(placed.groupBy(group).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_all")))
    shares = placed.join(whole, group).select(group, value, ((F.col("_before") - F.col("_start")) / F.col("_all")).alias(name))
    return df.join(shares, [group, value])


def yearly_reviews(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One row per customer and year: number and value of orders, busiest month, favourite product type and standing.

    Orders without customer, date or price are left out.  Of equally busy months
    the earliest counts, of equally bought types the first in byte order.
    """
    known = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL").select(
        "o_orderkey", F.col("o_custkey").cast("long").alias("customer"), F.year("o_orderdate").alias("year"), F.month("o_orderdate").alias("month"), "o_totalprice"
    )
    keys = ["customer", "year"]
    totals = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum("o_totalprice"), 2).cast("double").alias("spent"), F.max("o_totalprice").cast("double").alias("biggest_order"),
        F.mode("month", deterministic=True).alias("busiest_month"),  # the earliest of equal ones
    )
    bought = lineitem.where("l_quantity IS NOT NULL").join(known, lineitem["l_orderkey"] == known["o_orderkey"])
    typed = bought.join(part.where("p_type IS NOT NULL").select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    per_type = typed.groupBy(*keys, "p_type").agg(F.sum("l_quantity").alias("quantity"))
    favourite = per_type.groupBy(*keys).agg(F.min(F.struct(-F.col("quantity"), "p_type"))["p_type"].alias("favourite_type"))
    # Both sides are dealt out by customer and year already; only the standing needs another order.
    reviews = totals.join(favourite, keys, "left")
    return share_below(reviews, "year", "spent", "spent_more_than", among=totals).select(
        *keys, "orders", "spent", "biggest_order", "busiest_month", "favourite_type", "spent_more_than"
    )
