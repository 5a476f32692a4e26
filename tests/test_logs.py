import re

import pytest
from pyspark.sql import functions as F

from kiln.functions.logs import LOG_ACTIONS
from kiln.operators import logs as lg
from kiln.plans import logs as plans
from tests.duckdb_compare import assert_matches_sql

QUERIES = [
    (plans.log_parse, plans.LOG_PARSE_SQL),
    (plans.log_action_filter, plans.LOG_ACTION_FILTER_SQL),
    (plans.log_key_value_split, plans.LOG_KEY_VALUE_SPLIT_SQL),
    (plans.user_log_lookup, plans.USER_LOG_LOOKUP_SQL),
    (plans.log_global_stats, plans.LOG_GLOBAL_STATS_SQL),
    (plans.action_peak_hours, plans.ACTION_PEAK_HOURS_SQL),
    (plans.daily_action_report, plans.DAILY_ACTION_REPORT_SQL),
    (plans.user_daily_usage, plans.USER_DAILY_USAGE_SQL),
    (plans.daily_change_report, plans.DAILY_CHANGE_REPORT_SQL),
    (plans.clickstream_star_report, plans.CLICKSTREAM_STAR_REPORT_SQL),
    (plans.clickstream_cube, plans.CLICKSTREAM_CUBE_SQL),
    (plans.log_replay_dedup, plans.LOG_REPLAY_DEDUP_SQL),
    (plans.view_cart_buy_funnel, plans.VIEW_CART_BUY_FUNNEL_SQL),
    (plans.events_to_log_lines, plans.EVENTS_TO_LOG_LINES_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(0, i, None, v) for i, v in enumerate(lines)], "log_partition int, log_offset long, arrival timestamp, value string"
    )


def test_valid_lines_are_told_by_one_look_at_the_line(spark):
    """Lines made up for the test, with numbers around the greatest BIGINT, odd blanks and missing or extra fields."""
    numbers = ["0", "7", "9" * 18, "8" * 19, "0" * 18 + "1", str(2**63 - 1), str(2**63), "9" * 19, "1" * 20, "", "-1", "+1", " 1", "1.0", "\u0661"]
    lines = [f"ip\t\t\t{a}\t{b}\tsite\tBuy" for a in numbers for b in numbers]
    lines += [f"i\np\t北京\t\t1\t2\t{site}\t{action}" for site in ("", "a\nb", "a\tb") for action in ("View", "view", "View ", "View\n", "View\r", "View\tView", "Buy|View", "")]
    lines += [None, "", "\t" * 6, "1\t2\tBuy", "x\tip\t\t\t1\t2\tsite\tBuy"]

    def valid(line):
        f = (line or "").split("\t")
        return len(f) == 7 and all(re.fullmatch("[0-9]{1,19}", n) and int(n) < 2**63 for n in f[3:5]) and f[6] in LOG_ACTIONS

    df = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "log_partition int, log_offset long, value string")
    events = lg.valid_events(df)
    expected = {i: tuple(map(int, line.split("\t")[3:5])) for i, line in enumerate(lines) if valid(line)}
    assert {r.log_offset: (r.event_ms, r.user_id) for r in events.collect()} == expected and len(expected) > 36
    assert {r.log_offset for r in lg.malformed_messages(df).collect()} == set(range(len(lines))) - set(expected)
    assert "Filter coalesce((RLIKE(value" in events._jdf.queryExecution().optimizedPlan().toString()


def test_filter_and_parse_rules(spark):
    base = "1.2.3.4\t北京\t2025-06-06 11:52:18\t1749181938662\t7385912606247310221\t%s\t%s"
    lines = [base % ("shop.example", "Shopping_Car"), base % ("BuyNow.example", "View"), base % ("shop.example", "buy"),
             "1.2.3.4\t北京\tBuy", base % ("shop.example", "Buy") + "\r", base % ("shop.example", "Buy ") , None, ""]
    df = lines_df(spark, lines)
    kept = [r.log_offset for r in lg.relay_filter(df).collect()]
    assert kept == [0, 1, 3, 4, 5]
    valid = {r.log_offset: (r.user_id, r.action) for r in lg.valid_events(df).collect()}
    assert valid == {0: (7385912606247310221, "Shopping_Car"), 1: (7385912606247310221, "View"), 2: (7385912606247310221, "buy")} or valid == {
        0: (7385912606247310221, "Shopping_Car"), 1: (7385912606247310221, "View")}
    assert set(valid) == {0, 1}
    assert [r.log_offset for r in lg.malformed_messages(df).collect()] == [2, 3, 4, 5, 6, 7]


def test_day_is_utc_plus_8(spark):
    df = lines_df(spark, ["a\tb\tc\t1749139200000\t1\ts\tBuy"])  # 2025-06-05 16:00 UTC = 2025-06-06 00:00 UTC+8
    r = lg.valid_events(df).select("day", F.col("event_time").cast("string").alias("t")).first()
    assert str(r.day) == "2025-06-06" and r.t.startswith("2025-06-05 16:00:00")


def test_rendered_ip_is_exact_for_large_ids(spark):
    import datetime as dt

    u = 7385912606247310221
    events = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 8, 0, 0, 999000), u, "purchase")],
                                   "event_id long, ts timestamp_ntz, user_id long, event_type string")
    areas = spark.createDataFrame([(f"r{i:02d}", "a") for i in range(34)], "region string, area string")
    line = plans.render_log_lines(events, areas).first().line.split("\t")
    assert line[0] == ".".join(str((u // 224 ** k) % 224) for k in range(4))
    assert line[1] == f"r{u % 34:02d}" and line[2] == "2024-01-01 08:00:00" and line[3] == "1704067200999"
