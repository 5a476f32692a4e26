"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb



def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows(values, places: int = 6) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in values), key=repr)


def assert_matches_sql(df, sql: str, folder: str, places: int = 6) -> None:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = rows(df.collect(), places)
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows(cur.fetchall(), places)
    assert names == df.columns, (names, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
