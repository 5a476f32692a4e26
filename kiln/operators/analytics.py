"""Reporting building blocks: period totals, period-over-period change, cubes, star joins, sampling, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small


def period_report(df: DataFrame, time: str, grain: str, keys: tuple[str, ...], measures: dict[str, Column]) -> DataFrame:
    """Totals per ``grain`` period ('day', 'week', 'month', 'quarter', 'year') of ``time`` and keys."""
    period = F.date_trunc(grain, F.col(time)).alias("period")
    return df.groupBy(period, *keys).agg(*[m.alias(n) for n, m in measures.items()])


def period_over_period(report: DataFrame, key: str, period_no: Column, measure: str, lags: dict[str, int]) -> DataFrame:
    """Add, per lag name, the measure ``lag`` periods earlier for the same key and the relative change.

    ``period_no`` is an integer period index (day number, year, ...).  A
    range frame finds exactly that earlier period, or nothing, so missing
    periods are never filled from others; the change is null when the
    earlier value is missing or zero.  Each key's window holds one row per
    period, so it stays small however large the data.
    """
    out = report
    for name, lag in lags.items():
        frame = Window.partitionBy(key).orderBy(period_no).rangeBetween(-lag, -lag)
        earlier = f"{name}_{measure}"
        # A row without a period has no earlier period (a range frame would match other nulls).
        out = out.withColumn(earlier, F.when(period_no.isNotNull(), F.max(F.col(measure)).over(frame)))
        change = F.when(F.col(earlier) != 0, F.col(measure) / F.col(earlier) - 1).cast("double")
        out = out.withColumn(f"change_vs_{name}", change)
    return out


def cube_report(df: DataFrame, dims: list[str], measures: dict[str, Column]) -> DataFrame:
    """Every combination of ``dims`` rolled up or not, with ``grouping_id`` (first dimension = highest bit)."""
    return df.cube(*dims).agg(F.grouping_id().cast("int").alias("grouping_id"), *[m.alias(n) for n, m in measures.items()])


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row with probability ``fraction``, the same rows however the input is split.

    A row is drawn by a hash of the seed, its columns and its number among
    identical rows, which are thereby drawn independently of each other.
    """
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    numbered = df.withColumn("_row", whole).withColumn("_nth", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_row", "_nth"), F.lit(1 << 40))
    return numbered.where(draw < int(fraction * (1 << 40))).drop("_row", "_nth")


def hash_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose key hash falls below ``fraction``: repeatable on any partitioning, and equal keys go together."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
    return df.where(bucket < int(fraction * 1_000_000))


def sort_by_key(df: DataFrame, key: str, within_partitions: bool = False) -> DataFrame:
    """Byte order of ``key``, globally (range-partitioned sort) or inside each partition only."""
    return df.sortWithinPartitions(key) if within_partitions else df.orderBy(key)


def group_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each key's values gathered into a sorted array."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("values"))


def sales_by_order_dims(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame):
    """Order lines with their order year and the customer's region.

    Dimensions are joined to orders first (orders are far fewer than lines);
    nation and region are tables of a few rows and are broadcast after a size check.
    """
    geo = broadcast_if_small(
        nation.join(broadcast_if_small(region), nation["n_regionkey"] == region["r_regionkey"]).select(
            "n_nationkey", F.col("r_name").alias("region")
        )
    )
    order_dims = (
        orders.join(customer.select("c_custkey", "c_nationkey"), orders["o_custkey"] == customer["c_custkey"])
        .join(geo, F.col("c_nationkey") == F.col("n_nationkey"))
        .select("o_orderkey", "o_orderdate", F.year("o_orderdate").alias("order_year"), "region")
    )
    revenue = F.col("l_extendedprice").cast("decimal(20,4)") * (F.lit(1) - F.col("l_discount").cast("decimal(6,4)"))
    facts = lineitem.select("l_orderkey", "l_partkey", revenue.alias("revenue"), "l_quantity")
    return facts.join(order_dims, facts["l_orderkey"] == order_dims["o_orderkey"])


def sales_star(lines_with_dims: DataFrame, part: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per order year, region and part type.

    Lines are aggregated per (year, region, part) before the part table is
    joined, so the part join sees one row per combination, not per line.
    """
    per_part = lines_with_dims.groupBy("order_year", "region", "l_partkey").agg(
        F.sum("revenue").alias("revenue"), F.sum("l_quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )
    typed = per_part.join(part.select("p_partkey", F.col("p_type").alias("part_type")), F.col("l_partkey") == F.col("p_partkey"))
    return typed.groupBy("order_year", "region", "part_type").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("lines").cast("long").alias("lines"),
    )
