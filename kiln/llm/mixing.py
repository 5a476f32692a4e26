"""Mix sources to target weights by systematic sampling.

Every document of a source is expected equally often: target words divided by the
source's words.  The expected copies are summed up along the source, a random
offset is added, and a document is emitted once for each whole number that the
sum passes at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.frames import rank_within, row_key
from kiln.operators.ordering import global_row_number
from kiln.runtime import cut_lineage

#: Weights of the sources in the order of their names, from the start again after the last.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Random offsets of which each source uses the one that meets its target best.
OFFSETS = 32


def word_count(text: str = "text") -> Column:
    """Runs of characters other than the space and those from tab to carriage return; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size).

    The sources, by name with null last, take the weights in turn and share the
    sum of all sizes.  None gets more than ``most_repeats`` times its size; what it
    can't use is shared again among the others.  Only sums come to the driver.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    weighed = cut_lineage(ranked.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).drop("_rank"))
    most = F.col("source_size") * float(most_repeats)
    total, rest = weighed.agg(F.sum("source_size"), F.sum("_weight")).first()
    share, last = (total or 0) / (rest or 1), None
    while share != last:
        over = F.col("_weight") * share > most
        used, rest = weighed.agg(F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("_weight")))).first()
        share, last = max(share, (total - (used or 0)) / rest) if rest else share, share
    return weighed.withColumn("target", F.least(F.col("_weight") * share, most)).drop("_weight")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns row_key, doc_id, source, size (words), source_size, target, copies and
    taken (copies times size).  The documents of a source stand in the order of
    their sizes, so that short and long ones are taken evenly, and of a few random
    offsets the one counts that brings the words nearest to the target.  A null text has no words; null is a source of its own; the
    same rows and seed give the same mix.
    """
    rows = cut_lineage(docs.select(
        row_key().alias("row_key"), "doc_id", "source", F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"), word_count().alias("size")
    ))
    group = ["_none", "_source"]
    by_size = rows.groupBy(*group, "size").agg(F.count(F.lit(1)).alias("_n"))
    sizes = by_size.groupBy(*group).agg(F.sum(F.col("_n") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes.select(F.when(~F.col("_none"), F.col("_source")).alias("source"), "source_size"), weights, most_repeats)
    targets = targets.select(F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"), "source_size", "target")

    # Documents before those of a size: one row for each size that a source has.
    before = Window.partitionBy(*group).orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    starts = by_size.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(targets, group).withColumn("_rate", rate)

    def passed(first: Column, n: Column, offset: Column) -> Column:
        """Whole numbers that the sum of expected copies passes at ``n`` documents."""
        return F.floor((first + n) * F.col("_rate") + offset) - F.floor(first * F.col("_rate") + offset)

    def tried(k: int) -> Column:
        offset = F.pmod(F.xxhash64(F.lit(seed), F.lit(k), *group), F.lit(1 << 30)) / float(1 << 30)
        taken = F.sum(passed(F.col("_before"), F.col("_n"), offset) * F.col("size"))
        return F.struct(F.abs(taken - F.first("target")).alias("miss"), F.first(offset).alias("offset"))

    offsets = starts.groupBy(*group).agg(F.array_min(F.array(*[tried(k) for k in range(OFFSETS)]))["offset"].alias("_offset"))
    placed = rank_within(rows, [*group, "size"], ["doc_id", "row_key"], "_nth").join(starts.drop("_n").join(offsets, group), [*group, "size"])
    copies = passed(F.col("_before") + F.col("_nth"), F.lit(1), F.col("_offset"))
    return placed.withColumn("copies", copies).select(
        "row_key", "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, with their own columns."""
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("row_key").alias("_key")).agg(F.sum("copies").alias("_copies"))
    # Rows that agree on id and text share a key: the first of them stands for all.
    own = docs.withColumn("_key", row_key()).dropDuplicates(["_key"])
    return own.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[f"`{c}`" for c in docs.columns])
