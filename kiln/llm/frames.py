"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kiln.runtime import ship_package


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """128-bit key of a document row: rows that agree on id and text share it.

    It joins decisions back to the documents without relying on unique or
    non-null ids; rows that share a key are repeats and interchangeable.
    """
    return F.unhex(F.md5(F.concat_ws("\x00", F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.coalesce(text, F.lit("")))))


def map_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Run ``fn`` on Arrow batches of ``df``; it returns one array or list per column of ``schema``."""
    ship_package(df.sparkSession)
    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = fn(batch)
                yield pa.RecordBatch.from_arrays([_array(made[f.name], f.type) for f in wanted], schema=wanted)

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def keep_one_row_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept``, one for each key."""
    return (
        docs.withColumn("_kept_key", row_key())
        .join(kept.select(F.col("row_key").alias("_kept_key")).distinct(), "_kept_key", "left_semi")
        .dropDuplicates(["_kept_key"])
        .select(*[docs[c] for c in docs.columns])
    )


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str = "rank", blocks: int = 256) -> DataFrame:
    """Number the rows of each key from 0 without gathering a key in one task.

    The rows of a key are spread over ``blocks`` by a hash of ``order``, numbered
    within their block, and moved on by the sizes of the blocks before.  The same
    rows get the same numbers in every run.  The keys must not be null.
    """
    spread = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*keys, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return (
        spread.withColumn("_place", place).join(starts, [*keys, "_block"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_block", "_place", "_start")
    )
