"""Global ordering without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.runtime import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    ``row_number()`` over an unpartitioned window moves every row into one
    task.  Instead the rows are range-partitioned and sorted by ``order``
    (a distributed sort), checkpointed so the partitioning is fixed, and each
    row's position is its partition's starting offset plus its index inside
    the partition.  Only one small row per partition is aggregated globally.
    The broadcast join keeps every partition in place, so the result's
    partitions, read in order, are already in rank order.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    # _mid = (partition index << 33) + index within the partition.
    position = F.coalesce(F.col("_start"), F.lit(0)) + (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1
    return (
        # One row per partition.
        tagged.join(F.broadcast(offsets), "_part")
        .select(position.alias(name), *[F.col(c) for c in df.columns])
    )


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over a row and all rows before it in the order of ``order``, which must be unique.

    Like ``global_row_number``, it adds up inside range partitions and then
    moves each on by the total of those before it.
    """
    ordered = cut_lineage(df.orderBy(*order)).withColumn("_part", F.spark_partition_id())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = ordered.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ordered.withColumn("_inside", inside).join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_start") + F.col("_inside")).alias(name))
