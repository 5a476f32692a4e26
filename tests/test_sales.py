import pytest
from pyspark.sql import functions as F

from kiln.operators import analytics as an
from kiln.plans import sales
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (sales.sales_star_report, sales.SALES_STAR_REPORT_SQL),
        (sales.sales_cube, sales.SALES_CUBE_SQL),
        (sales.sales_yearly_change, sales.SALES_YEARLY_CHANGE_SQL),
    ],
)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder, places=4)


def test_period_over_period_leaves_gaps(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 0), ("a", 3, 5), ("a", 5, 8)], "k string, p int, v long")
    out = {r.p: (r.prev_v, r.change_vs_prev) for r in an.period_over_period(df, "k", F.col("p"), "v", {"prev": 1}).collect()}
    assert out == {1: (None, None), 2: (10, -1.0), 3: (0, None), 5: (None, None)}


def test_period_report_and_cube(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5), "x", 1), (dt.datetime(2024, 1, 20), "y", 2), (dt.datetime(2024, 2, 1), "x", 4)],
        "t timestamp, k string, v long",
    )
    months = {(str(r.period)[:7], r.k, r.total) for r in an.period_report(df, "t", "month", ("k",), {"total": F.sum("v")}).collect()}
    assert months == {("2024-01", "x", 1), ("2024-01", "y", 2), ("2024-02", "x", 4)}
    cube = an.cube_report(df, ["k"], {"total": F.sum("v")})
    assert {(r.k, r.grouping_id, r.total) for r in cube.collect()} == {("x", 0, 5), ("y", 0, 2), (None, 1, 7)}


def test_hash_sample_is_repeatable_and_keeps_keys_together(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("k"))
    a = an.hash_sample(df, ["k"], 0.1, 7)
    b = an.hash_sample(df.repartition(13), ["k"], 0.1, 7)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    assert abs(a.count() - 2000) < 400 and a.groupBy("k").count().where("count != 4").count() == 0
