"""State that a caller's own function updates as a stream arrives."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from kiln.runtime import ship_package

#: From a key's stored state (None at first) and its new rows in order to its new state.
Update = Callable[[tuple | None, Iterator[tuple]], tuple | None]


@cache
def namedtuple_of(names: tuple[str, ...]) -> type:
    return namedtuple("Message", names, rename=True)


def update_state(stream: DataFrame, key: str, order: list[str], state: str, update: Update) -> DataFrame:
    """Keep a state per ``key`` with the caller's ``update`` function: (key, columns of ``state``) whenever it changes.

    ``update`` gets the values stored for the key, in the order of the DDL string
    ``state``, and the key's new rows as named tuples in the order of the columns
    ``order``.  It returns the new values, or None to leave the key as it is.  Spark
    keeps the state in the checkpoint, so a query started again goes on from it.  A
    key's rows of one trigger are sorted together in memory; the source's limit per
    trigger bounds them.
    """
    ship_package(stream.sparkSession)
    fields = StructType.fromDDL(state)
    output = StructType([stream.schema[key], *fields])

    names = stream.columns
    places = [names.index(c) for c in order]

    def in_order(row: tuple) -> list:
        return [(1, 0) if row[i] is None or row[i] != row[i] else (0, row[i]) for i in places]

    def run(group: tuple, frames: Iterator[pd.DataFrame], stored: GroupState) -> Iterator[pd.DataFrame]:
        # Most keys have a few rows per trigger, for which plain tuples sort far faster than data frames.
        message = namedtuple_of(tuple(names))
        rows = [row for frame in frames for row in zip(*(frame[c].tolist() for c in names))]
        rows.sort(key=in_order)
        before = tuple(stored.get) if stored.exists else None
        after = update(before, map(message._make, rows))
        if after is not None and after != before:
            stored.update(after)
            yield pd.DataFrame([(*group, *after)], columns=output.names, dtype=object)

    return stream.groupBy(key).applyInPandasWithState(run, output, fields, "update", GroupStateTimeout.NoTimeout)
