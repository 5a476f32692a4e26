import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kiln.operators import logs as lg
from kiln.plans import streams as st
from kiln.streaming import jobs
from kiln.streaming.sinks import append_files, changelog, finish, read_latest
from kiln.streaming.sources import roll_into_files, stream_folder
from tests.duckdb_compare import assert_matches_sql

QUERIES = [
    (st.stream_word_count, st.STREAM_WORD_COUNT_SQL),
    (st.clickstream_job, st.CLICKSTREAM_JOB_SQL),
    (st.log_archive_stream, st.LOG_ARCHIVE_STREAM_SQL),
    (st.log_fan_out, st.LOG_FAN_OUT_SQL),
    (st.collector_merge, st.COLLECTOR_MERGE_SQL),
    (st.action_counts_tumbling, st.ACTION_COUNTS_TUMBLING_SQL),
    (st.action_moving_counts, st.ACTION_MOVING_COUNTS_SQL),
    (st.user_sessions, st.USER_SESSIONS_SQL),
    (st.user_quiet_alerts, st.USER_QUIET_ALERTS_SQL),
    (st.user_running_totals, st.USER_RUNNING_TOTALS_SQL),
    (st.late_event_counts, st.LATE_EVENT_COUNTS_SQL),
    (st.arrival_rate_per_second, st.ARRIVAL_RATE_PER_SECOND_SQL),
    (st.hourly_pv_uv, st.HOURLY_PV_UV_SQL),
    (st.user_traffic_anomaly, st.USER_TRAFFIC_ANOMALY_SQL),
    (st.cart_then_buy, st.CART_THEN_BUY_SQL),
    (st.log_region_enrich, st.LOG_REGION_ENRICH_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


MESSAGE_SCHEMA = "log_partition int, log_offset long, arrival timestamp, value string"


def made_up_messages(spark, first, n):
    """Log lines made up for the test: user i % 7, a purchase or a view, one second apart."""
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(first, first + n):
        ms = 1748736000000 + i * 1000
        action = "Buy" if i % 3 == 0 else "View"
        rows.append((i % 2, i, t0 + dt.timedelta(seconds=i), f"1.2.3.4\t北京\tx\t{ms}\t{i % 7}\tshop.example\t{action}"))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_relay_caps_batches_and_resumes(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    roll_into_files(made_up_messages(spark, 0, 100), f"{landing}/a", 20, ["log_partition", "log_offset"])
    schema = made_up_messages(spark, 0, 1).schema
    src = stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1)
    q = append_files(src.select("log_partition", "log_offset", "value"), out, ckpt)
    finish(q)
    assert all(p["numInputRows"] <= 20 for p in q.recentProgress)
    roll_into_files(made_up_messages(spark, 100, 50), f"{landing}/b", 20, ["log_partition", "log_offset"])
    src = stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1)
    finish(append_files(src.select("log_partition", "log_offset", "value"), out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == 150 and got.select("log_offset").distinct().count() == 150
    relayed = st.relay_in_batches(spark, f"{landing}/*", schema, f"{scratch}/relay")
    assert relayed.count() == 150 and relayed.select("log_offset").distinct().count() == 150


def test_relay_lanes_run_side_by_side_and_resume(spark, scratch):
    schema = made_up_messages(spark, 0, 1).schema
    for name, first in (("a", 0), ("b", 100)):
        roll_into_files(made_up_messages(spark, first, 100), f"{scratch}/in/{name}", 20, ["log_partition", "log_offset"], lanes=3)
        relayed = st.relay_in_lanes(spark, f"{scratch}/in/*", 3, schema, f"{scratch}/relay")
        assert sorted(r.log_offset for r in relayed.collect()) == list(range(first + 100))
    files = spark.read.parquet(f"{scratch}/in/*/*").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] <= 20


def test_running_counts_resume_without_repeats(spark, scratch):
    schema = "line string"
    spark.createDataFrame([("a b",), ("b c c",)], schema).write.parquet(f"{scratch}/in/1")

    def src():
        return stream_folder(spark, f"{scratch}/in/*", spark.createDataFrame([], schema).schema)

    finish(changelog(jobs.word_counts(src()), f"{scratch}/log", f"{scratch}/ckpt"))
    spark.createDataFrame([("C d",)], schema).write.parquet(f"{scratch}/in/2")
    finish(changelog(jobs.word_counts(src()), f"{scratch}/log", f"{scratch}/ckpt"))
    got = {r.word: r["count"] for r in read_latest(spark, f"{scratch}/log", ["word"]).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 1}


def test_late_events_dropped_by_watermark(spark, scratch):
    """One event per batch: 20:03, 20:01, 20:30, 20:31, 20:01, 23:00 with a five-minute watermark."""
    schema = "event_time timestamp"
    times = ["20:03", "20:01", "20:30", "20:31", "20:01", "23:00"]
    for i, t in enumerate(times):
        path = f"{scratch}/in/{i}"
        spark.createDataFrame([(dt.datetime.fromisoformat(f"2025-06-01T{t}:00+00:00"),)], schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (1_700_000_000 + i, 1_700_000_000 + i))
    src = stream_folder(spark, f"{scratch}/in/*", spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    finish(append_files(jobs.late_dropping_counts(src), f"{scratch}/out", f"{scratch}/ckpt"))
    got = {(r.window_start.strftime("%H:%M"), r.events) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {("20:01", 1), ("20:03", 1), ("20:30", 1), ("20:31", 1)}
    # The batch computation of the same rule, with arrivals in the same order.
    rows = [(dt.datetime.fromisoformat(f"2025-06-01T{t}:00+00:00"), dt.datetime(2025, 6, 2, 0, 0, i, tzinfo=dt.timezone.utc))
            for i, t in enumerate(times)]
    ev = spark.createDataFrame(rows, "event_time timestamp, arrival timestamp").withColumn("event_ms", F.unix_millis("event_time"))
    exact = {(r.window_start.strftime("%H:%M"), r.events) for r in lg.late_dropping_counts_exact(ev).collect()}
    assert exact == got


def test_lowercase_matches_unicode_full_mapping(spark, odd):
    df = st.lowercase_store_job(spark, odd)
    messages = spark.read.parquet(f"{odd}/typed_messages.parquet").where("value IS NOT NULL")
    want = {f"row_{int(r.arrival.timestamp() * 1000)}_{r.msg_offset}": r.value.lower() for r in messages.collect()}
    got = {r.row_key: r.value for r in df.collect()}
    assert got == want
    # Made-up console input: two English greetings, and Greek, Turkish and German capitals.
    sample = spark.createDataFrame([(0, None, "HELLO WORLD!"), (1, None, "Hello World!"), (2, None, "ΟΔΟΣ"), (3, None, "İẞ")],
                                   "msg_offset long, arrival timestamp, value string")
    out = [r.value for r in jobs.lowercase_cells(sample.withColumn("arrival", F.current_timestamp())).collect()]
    assert out == ["hello world!", "hello world!", "οδος", "i̇ß"]


def test_uv_approx_within_bounds(spark, small):
    approx = {r.hour_start: r.visitors_approx for r in st.hourly_uv_approx(spark, small).collect()}
    exact = {r.hour_start: r.visitors for r in st.hourly_pv_uv(spark, small).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[h] - exact[h]) / exact[h] for h in exact]
    assert max(errors) <= 0.2 and sum(errors) / len(errors) <= 0.05


def test_session_window_stream_equals_batch_sessions(spark, odd, scratch):
    events = lg.valid_events(st._log_stream(spark, odd))
    finish(changelog(jobs.sessions(events), f"{scratch}/log", f"{scratch}/ckpt", output_mode="complete"))
    streamed = read_latest(spark, f"{scratch}/log", None)
    batch = st.user_sessions(spark, odd)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_sessionize_splits_hot_keys_exactly(spark):
    from kiln.operators.sessions import sessionize

    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    minutes = [0, 30, 60, 90, 121, 151, 151, 500, 530, 531]  # gaps of exactly 30 minutes stay in a session
    rows = [(1, t0 + dt.timedelta(minutes=m), "Buy" if m % 2 else "View") for m in minutes]
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp, action string")
    buys = F.when(F.col("action") == "Buy", 1).otherwise(0)
    for bucket in (60, 600, 86400):
        got = sorted((r.session_start.strftime("%H:%M"), r.session_end.strftime("%H:%M"), r.events, r.buys)
                     for r in sessionize(df, "user_id", "event_time", 1800, {"buys": buys}, bucket).collect())
        assert got == [("00:00", "02:00", 4, 0), ("02:01", "03:01", 3, 3), ("08:20", "09:21", 3, 1)], bucket


def test_fan_out_consumer_restart_sees_each_message_once(spark, scratch):
    schema = made_up_messages(spark, 0, 1).schema
    made_up_messages(spark, 0, 30).write.parquet(f"{scratch}/topic/a")

    def consume(name):
        src = stream_folder(spark, f"{scratch}/topic/*", schema).select(F.lit(name).alias("consumer"), "log_partition", "log_offset")
        finish(append_files(src, f"{scratch}/{name}", f"{scratch}/ckpt-{name}"))

    consume("archive")
    made_up_messages(spark, 30, 20).write.parquet(f"{scratch}/topic/b")
    consume("monitor")
    consume("archive")
    for name in ("archive", "monitor"):
        got = spark.read.parquet(f"{scratch}/{name}")
        assert got.count() == 50 and got.select("log_offset").distinct().count() == 50


def test_clickstream_job_resumes_without_repeats(spark, scratch):
    schema = made_up_messages(spark, 0, 1).schema
    made_up_messages(spark, 0, 40).write.parquet(f"{scratch}/topic/a")

    def src():
        return stream_folder(spark, f"{scratch}/topic/*", schema)

    st.run_clickstream(spark, src(), f"{scratch}/job")
    made_up_messages(spark, 40, 40).write.parquet(f"{scratch}/topic/b")
    cells = st.run_clickstream(spark, src(), f"{scratch}/job")
    buys = made_up_messages(spark, 0, 80).where(F.col("value").contains("\tBuy"))
    assert cells.count() == buys.count() and cells.select("row_key").distinct().count() == buys.count()
    relayed = spark.read.parquet(f"{scratch}/job/relay")
    assert relayed.count() == buys.count()


def test_cart_buy_pairs_bucketed_join_is_exact(spark):
    t0 = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    carts = [(1, 0, i, t0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 29, 30, 31, 59, 60, 61, 95])]
    buys = [(1, 1, 100 + i, t0 + dt.timedelta(minutes=m)) for i, m in enumerate([30, 60, 90, 125])]
    schema = "user_id long, log_partition int, log_offset long, event_time timestamp"
    c, b = spark.createDataFrame(carts, schema), spark.createDataFrame(buys, schema)
    got = {(r.cart_offset, r.buy_offset) for r in jobs.cart_buy_pairs(c, b, 30).collect()}
    want = {(ci, bi) for _, _, ci, ct in carts for _, _, bi, bt in buys if bt - dt.timedelta(minutes=30) <= ct <= bt}
    assert got == want and len(want) > 5


def test_daily_report_over_stream_matches_sql(spark, odd):
    assert_matches_sql(st.daily_action_report_stream(spark, odd), st.DAILY_ACTION_REPORT_STREAM_SQL, odd)


def test_timer_alerts_are_sessions_closed_by_the_watermark(spark, small):
    alerts = st.user_quiet_alerts_timers(spark, small)
    sessions = st.user_sessions(spark, small)
    assert alerts.count() > 0
    # Every alert ends a real session of that user (input arrives in one batch, so no event is late).
    joined = alerts.join(sessions, (alerts.user_id == sessions.user_id) & (alerts.alert_time == sessions.session_end))
    assert joined.count() == alerts.count()


def test_relayed_cells_follow_the_line_not_the_action(spark, scratch):
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up log lines: a view on a site whose name contains Buy, a lower-case buy, two carts in one millisecond.
    lines = ["1.2.3.4\t北京\tx\t1749181938662\t5\tBuyNow.example\tView",
             "1.2.3.4\t北京\tx\t1749181938663\t5\tshop.example\tbuy",
             "1.2.3.4\t北京\tx\t1749181938664\t5\tshop.example\tShopping_Car",
             "1.2.3.4\t北京\tx\t1749181938664\t6\tshop.example\tShopping_Car"]
    spark.createDataFrame([(0, i, t0, v) for i, v in enumerate(lines)], MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic/a")
    src = stream_folder(spark, f"{scratch}/topic/*", made_up_messages(spark, 0, 1).schema)
    cells = {tuple(r) for r in st.run_clickstream(spark, src, f"{scratch}/job").collect()}
    assert cells == {("View_1749181938662", "cf", "View", "1749181938662"),
                     ("Shopping_Car_1749181938664", "cf", "Shopping_Car", "1749181938664")}


def test_arrival_rate_with_a_watermark_keeps_every_second(spark, small):
    from tests.duckdb_compare import assert_matches_sql as check

    check(st.arrival_rate_per_second(spark, small, allowed_lateness="10 days"), st.ARRIVAL_RATE_PER_SECOND_SQL, small)
