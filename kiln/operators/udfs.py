"""Running a caller's own Python functions over DataFrames, on the vectorised (Arrow) paths.

* ``map_reduce``: a caller's flat map and per-key reduce, as a map and
  reduce job with a map-side combine;
* ``apply_scalar``: a caller's scalar function over one column, optionally
  reading a broadcast value;
* ``apply_table``: a caller's table function producing rows per input row;
* ``aggregate_groups``: a caller's aggregate over each group's column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kiln.runtime import ship_package


def map_reduce(
    df: DataFrame,
    mapper: Callable[[Any], Iterable[tuple[Any, Any]]],
    reducer: Callable[[Any, Any], Any],
    column: str,
    key_type: str = "string",
    value_type: str = "long",
) -> DataFrame:
    """Apply ``mapper`` to every value of ``column`` and fold each key's values with ``reducer``.

    ``mapper(value)`` yields (key, value) pairs.  ``reducer(a, b)`` must be
    associative and commutative, like a MapReduce combiner: it first folds
    each map batch's pairs per key, then the partial results after the
    shuffle, so no task ever holds all values of a key.
    """
    def map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            folded: dict = {}
            for value in batch[column].to_pylist():
                for k, v in mapper(value):
                    folded[k] = reducer(folded[k], v) if k in folded else v
            yield from folded.items()

    def reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = ((k, v) for batch in batches for k, v in zip(batch["key"].to_pylist(), batch["value"].to_pylist()))
        for key, same in groupby(pairs, key=itemgetter(0)):
            yield key, reduce(reducer, map(itemgetter(1), same))

    schema = StructType.fromDDL(f"key {key_type}, value {value_type}")
    partials = _map_rows(df.select(column), map_side, schema)
    # Equal keys follow each other, so that a task holds one of them at a time.
    return _map_rows(partials.repartition("key").sortWithinPartitions("key"), reduce_side, schema)


def _map_rows(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: StructType, size: int = 10_000) -> DataFrame:
    """Rows that ``fn`` makes from Arrow batches, whose values keep their exact types, nulls included."""
    ship_package(df.sparkSession)
    wanted = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = fn(batches)
        while some := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*some), wanted)], schema=wanted)

    return df.mapInArrow(run, schema)


def apply_scalar(
    df: DataFrame, column: str, fn: Callable[..., Any], return_type: str, output: str, broadcast_value: Any = None
) -> DataFrame:
    """Add ``output`` = ``fn(value)`` (or ``fn(value, shared)``) for every row, in Arrow batches.

    ``broadcast_value`` is shipped once per executor through a broadcast
    variable, not once per task.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(broadcast_value) if broadcast_value is not None else None

    kind = to_arrow_schema(StructType.fromDDL(f"value {return_type}"))[0].type

    @F.arrow_udf(return_type)
    def run(values: pa.Array) -> pa.Array:
        more = () if shared is None else (shared.value,)
        return pa.array([fn(v, *more) for v in values.to_pylist()], kind)

    return df.withColumn(output, run(F.col(column)))


def apply_table(
    df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str | StructType, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows produced by ``fn(row)`` for each input row, with the ``keep`` columns of that row in front."""
    made = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record in batch.to_pylist():
                kept = tuple(record[c] for c in keep)
                yield from (kept + tuple(row) for row in fn(record))

    return _map_rows(df, expand, StructType([*(df.schema[c] for c in keep), *made]))


def aggregate_groups(df: DataFrame, keys: list[str], column: str, fn: Callable[[pd.Series], Any], return_type: str, output: str):
    """``fn`` over each group's values of ``column`` (a series-to-scalar pandas aggregate)."""
    ship_package(df.sparkSession)

    @F.pandas_udf(return_type)
    def agg(values: pd.Series) -> Any:
        return fn(values)

    return df.groupBy(*keys).agg(agg(F.col(column)).alias(output))
