"""Adding to tables what they do not hold yet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many partitions are named in the filter of a scan; beyond it the whole table is compared.
MAX_NAMED_PARTITIONS = 1_000


def in_same_partitions(table: DataFrame, rows: DataFrame, partition: str) -> DataFrame:
    """The part of ``table`` in the partitions that ``rows`` fall in, so that a scan opens no other folder."""
    values = [r[0] for r in rows.select(partition).distinct().limit(MAX_NAMED_PARTITIONS + 1).collect()]
    if len(values) > MAX_NAMED_PARTITIONS:
        return table
    return table.where(F.col(partition).isin([v for v in values if v is not None]) | (F.col(partition).isNull() & F.lit(None in values)))


def append_missing(rows: DataFrame, table: str, key: list[str], partition: str, value=None) -> None:
    """Append the ``rows`` whose ``key`` the table does not hold in their partition.

    ``value`` names the partition if all rows fall in one that is known.
    ``rows`` must not repeat a key, and equal keys must belong to one partition.
    Nothing that the table holds is written again, and a repeated or resumed call
    adds only what is still missing.
    """
    held = rows.sparkSession.table(table)
    held = in_same_partitions(held, rows, partition) if value is None else held.where(F.col(partition) == F.lit(value))
    held = held.select(*[F.col(c).alias(f"_held_{c}") for c in (partition, *key)])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in (partition, *key)])
    columns = rows.sparkSession.table(table).columns
    # Rebalancing writes few files a partition, and splits a partition that is large.
    rows.join(held, same, "left_anti").select(*columns).hint("rebalance", partition).write.insertInto(table)
