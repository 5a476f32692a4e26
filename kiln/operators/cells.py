"""Versioned wide-column cells resolved from an ordered change log.

A change is ``(seq, op, row_key, family, qualifier, ts, value)`` with op
``put``, ``delete_cell`` or ``delete_row``; ``seq`` orders changes.  A cell
is ``(row_key, family, qualifier)`` and keeps at most its family's
``max_versions`` versions.  Row keys are text and sort by bytes.

Resolving a cell is a stack fold: a put pushes a version (evicting the
oldest beyond the limit) and a delete_cell pops the newest.  The fold is
computed without gathering a cell's history anywhere: between two changes
an element's depth in the stack moves by exactly +1 per put and -1 per
delete, whatever else the stack holds.  With ``S`` the running sum of those
steps in seq order, the put at position i is still present at the end iff
every later ``S(j)`` stays within ``[S(i), S(i) + max_versions - 1]``, and its
version (1 = newest) is ``1 + S(last) - S(i)``.  Running sums and suffix
minima and maxima are window aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small

CELL = ["row_key", "family", "qualifier"]
OPS = ("put", "delete_cell", "delete_row")
# Columns shown by the wide view, as (family, qualifier); other cells go to the ``extra`` map.
WIDE_COLUMNS = [
    ("info", "name"), ("info", "stu_id"), ("info", "city"),
    ("score", "chinese"), ("score", "math"), ("score", "english"), ("score", "physics"),
    ("hist", "visit"), ("hist", "note"),
]


def known_family_changes(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Changes that apply: valid ops, and puts and cell deletes naming an existing family exactly.

    The family table has one row per family; it is broadcast once its size is checked.
    """
    fams = broadcast_if_small(families.select("family", "max_versions"))
    cell_ops = changes.where(F.col("op").isin("put", "delete_cell")).join(fams, "family", "inner")
    row_deletes = changes.where(F.col("op") == "delete_row").withColumn("max_versions", F.lit(None).cast("int"))
    return cell_ops.unionByName(row_deletes)


def invalid_changes(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Puts and cell deletes whose family is null or not exactly a family of the table."""
    fams = broadcast_if_small(families.select("family"))
    cell_ops = changes.where(F.col("op").isin("put", "delete_cell"))
    return cell_ops.join(fams, "family", "left_anti").select(*changes.columns)


def after_row_deletes(changes: DataFrame) -> DataFrame:
    """Drop every change older than its row's last delete_row (and the delete_rows themselves).

    The per-row maxima are aggregated first (partial aggregation tolerates a
    hot row key) and joined back on the row key.
    """
    last_delete = (
        changes.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("seq").alias("_last_delete"))
    )
    return (
        changes.where(F.col("op") != "delete_row")
        .join(last_delete, "row_key", "left")
        .where(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete")))
        .drop("_last_delete")
    )


def resolve_versions(changes: DataFrame, families: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Apply an ordered change log; one row per surviving version (version 1 = current).

    A cell's changes are cut into blocks of ``block_size`` consecutive seq
    values, so even a cell holding a large share of all changes is spread
    over many tasks.  Inside each block the running sum and its suffix
    minimum and maximum are window aggregates; each block then contributes
    one summary row (total, lowest and highest running sum), and a window
    over a cell's few summary rows supplies the block's starting offset and
    the extremes of all later blocks.
    """
    live = after_row_deletes(known_family_changes(changes, families))
    steps = live.withColumns(
        {"_step": F.when(F.col("op") == "put", 1).otherwise(-1), "_block": F.floor(F.col("seq") / block_size)}
    )
    # Dealt out by block: the join on the row key may have left a whole row in one task.
    steps = steps.repartition(*CELL, "_block")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_block = Window.partitionBy(*CELL, "_block")
    walked = steps.withColumn("_s", F.sum("_step").over(in_block.orderBy("seq").rowsBetween(*so_far)))
    # The rest of a block is what came so far in the opposite order, which takes one pass.
    rest_of_block = in_block.orderBy(F.desc("seq")).rowsBetween(*so_far)
    walked = walked.withColumns({"_low": F.min("_s").over(rest_of_block), "_high": F.max("_s").over(rest_of_block)})

    blocks = walked.groupBy(*CELL, "_block").agg(
        F.sum("_step").alias("_total"), F.min("_s").alias("_min"), F.max("_s").alias("_max")
    )
    by_block = Window.partitionBy(*CELL).orderBy("_block")
    blocks = blocks.withColumns(
        {
            "_offset": F.coalesce(F.sum("_total").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_end": F.sum("_total").over(by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    later = Window.partitionBy(*CELL).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *[F.col(c).alias(f"_b_{c}") for c in CELL], F.col("_block").alias("_b_block"), "_offset", "_end",
        F.min(F.col("_offset") + F.col("_min")).over(later).alias("_later_low"),
        F.max(F.col("_offset") + F.col("_max")).over(later).alias("_later_high"),
    )

    s = F.col("_offset") + F.col("_s")
    low = F.least(F.col("_offset") + F.col("_low"), F.coalesce(F.col("_later_low"), F.col("_offset") + F.col("_low")))
    high = F.greatest(F.col("_offset") + F.col("_high"), F.coalesce(F.col("_later_high"), F.col("_offset") + F.col("_high")))
    # Null-safe: a cell may have a null qualifier.
    same_block = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in CELL] + [F.col("_block") == F.col("_b_block")]
    kept = walked.where(F.col("op") == "put").join(blocks, same_block).where(
        (low >= s) & (high <= s + F.col("max_versions") - 1)
    )
    return kept.select(*CELL, (F.col("_end") - s + 1).cast("int").alias("version"), "ts", "value", "seq")


def snapshot_as_changes(snapshot: DataFrame) -> DataFrame:
    """A resolved snapshot re-expressed as puts, so later changes can be applied on top of it."""
    return snapshot.select("seq", F.lit("put").alias("op"), *CELL, "ts", "value")


def latest_puts(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Each cell's value from its put with the greatest seq; deletes are ignored."""
    puts = known_family_changes(changes.where(F.col("op") == "put"), families)
    newest = F.max_by(F.struct("ts", "value", "seq"), "seq")
    return puts.groupBy(*CELL).agg(newest.alias("_v")).select(*CELL, "_v.ts", "_v.value", "_v.seq")


def retained_puts(changes: DataFrame, families: DataFrame, widest: int) -> DataFrame:
    """Each cell's puts with the family's ``max_versions`` greatest seqs; deletes are ignored.

    ``widest`` is the largest ``max_versions`` of any family.  Ranking against
    that constant lets Spark keep only the top rows per cell on each side of
    the shuffle; the per-family limit is applied after.
    """
    puts = known_family_changes(changes.where(F.col("op") == "put"), families)
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("seq")))
    return (
        puts.withColumn("version", rank)
        .where(F.col("version") <= widest)
        .where(F.col("version") <= F.col("max_versions"))
        .select(*CELL, F.col("version").cast("int"), "ts", "value", "seq")
    )


def current(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("version") == 1)


def first_rows_in_family(snapshot: DataFrame, family: str, n: int) -> DataFrame:
    """Current cells of ``family`` for the first ``n`` row keys (byte order) that have one."""
    cells = current(snapshot).where(F.col("family") == family)
    first_keys = cells.select("row_key").distinct().orderBy("row_key").limit(n)
    # At most ``n`` keys.
    return cells.join(F.broadcast(first_keys), "row_key", "left_semi")


def _column_key(family: str, qualifier: str) -> str:
    return f"{family}:{qualifier}"


def to_wide(snapshot: DataFrame) -> DataFrame:
    """One record per row key: a column per known family:qualifier and a map of the rest.

    A cell without a qualifier is keyed by its family alone.
    """
    cells = current(snapshot).withColumn("_key", F.concat_ws(":", "family", "qualifier"))
    known = [_column_key(f, q) for f, q in WIDE_COLUMNS]
    picks: list[Column] = [
        F.max_by(F.col("value"), F.when(F.col("_key") == _column_key(f, q), F.lit(1))).alias(f"{f}_{q}")
        for f, q in WIDE_COLUMNS
    ]
    extra = F.map_from_entries(
        F.collect_list(F.when(~F.col("_key").isin(*known), F.struct(F.col("_key"), F.col("value"))))
    ).alias("extra")
    return cells.groupBy("row_key").agg(*picks, extra)


def wide_to_puts(
    wide: DataFrame, key: str, columns: list[str], families: list[str], qualifiers: list[str], seq: str, ts: str
) -> DataFrame:
    """One put per non-null mapped column of each record: row key ``key``, value as text.

    ``columns``, ``families`` and ``qualifiers`` pair up position by
    position; lists of different lengths are refused.
    """
    if not (len(columns) == len(families) == len(qualifiers)) or not columns:
        raise ValueError("columns, families and qualifiers must be non-empty and of equal length")
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
        for c, f, q in zip(columns, families, qualifiers)
    ])).alias("_cell")
    return (
        wide.select(F.col(seq).alias("seq"), F.col(key).cast("string").alias("row_key"), F.col(ts).alias("ts"), cells)
        .select("seq", F.lit("put").alias("op"), "row_key", "_cell.family", "_cell.qualifier", "ts", "_cell.value")
        .where(F.col("value").isNotNull())
    )
