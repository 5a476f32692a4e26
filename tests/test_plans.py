"""Physical plan shapes: JVM-only default paths, pruned scans, top-k limits and broadcast lookups."""

import pytest

from kiln.plans import cells, logs, reviews, sales, wordcount


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [wordcount.inverted_index, reviews.top_comments, reviews.movie_summary, logs.daily_action_report,
     logs.clickstream_cube, cells.cells_to_wide, sales.sales_star_report],
)
def test_default_paths_stay_in_the_jvm(spark, small, query):
    plan = physical(query(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_log_reports_read_only_the_line(spark, small):
    plan = physical(logs.daily_action_report(spark, small))
    assert "ReadSchema: struct<value:string>" in plan


def test_top_comments_limit_before_the_shuffle(spark, small):
    plan = physical(reviews.top_comments(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_tables_are_broadcast(spark, small):
    assert "BroadcastHashJoin" in physical(logs.clickstream_star_report(spark, small))
    assert "BroadcastHashJoin" in physical(cells.cells_latest(spark, small))
