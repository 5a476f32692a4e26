"""Caller state, visitor summaries, the compacting cell store and cell tables, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.operators import cells
from kiln.operators.cell_tables import create_cells, describe_cells, drop_cells
from kiln.operators.udfs import apply_scalar, apply_table, map_reduce
from kiln.operators.visitors import hourly_summaries, trailing_visitors, visitors_between
from kiln.plans import caller, streams
from kiln.plans import cells as cell_plans
from kiln.plans import logs
from kiln.runtime import unique_name
from kiln.streaming.cell_store import CellStore
from kiln.streaming.sinks import changelog, finish, read_latest
from kiln.streaming.sources import stream_folder
from kiln.streaming.state import update_state
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (streams.caller_stream_state, streams.CALLER_STREAM_STATE_SQL),
    (streams.cell_store_compact_job, streams.CELL_STORE_COMPACT_SQL),
    (cell_plans.cells_table_lifecycle, cell_plans.CELLS_TABLE_LIFECYCLE_SQL),
    (logs.cart_reminder_job, logs.CART_REMINDER_SQL),
    (streams.abandoned_cart_alerts, streams.ABANDONED_CART_SQL),
])
def test_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def longest_word(stored, rows):
    """A caller's update: the longest word so far and the number of rows; blank rows change nothing."""
    word, n = stored or ("", 0)
    for row in rows:
        if row.word:
            word, n = max(word, row.word, key=len), n + 1
    return (word, n) if n else None


def test_caller_state_goes_on_after_a_restart(spark, scratch):
    schema = "k long, at long, word string"

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = stream_folder(spark, f"{scratch}/in", schema)
        state = update_state(stream, "k", ["at"], "word string, n long", longest_word)
        finish(changelog(state, f"{scratch}/out", f"{scratch}/checkpoint"))
        return {r.k: (r.word, r.n) for r in read_latest(spark, f"{scratch}/out", ["k"]).collect()}

    big = 9007199254740993
    assert arrive([(big, 2, "bb"), (big, 1, "aa"), (2, 1, None)]) == {big: ("aa", 2)}
    assert arrive([(big, 3, "ccc"), (2, 2, "x")]) == {big: ("ccc", 3), 2: ("x", 1)}


def test_state_function_gets_rows_in_order_with_nulls_last(spark, scratch):
    schema = "k long, at timestamp, n long, word string"
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, None, 1, "e"), (1, late, None, "d"), (1, late, 2, "c"), (1, early, 9, "b"), (1, early, 3, "a"), (2, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    state = update_state(stream, "k", ["at", "n"], "words string", lambda stored, rows: ("".join(str(r.word) for r in rows),))
    finish(changelog(state, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert {r.k: r.words for r in read_latest(spark, f"{scratch}/out", ["k"]).collect()} == {1: "abcde", 2: "None"}


def test_reminders_come_and_go_while_the_log_streams_in(spark, scratch):
    """Each step adds made-up log lines and starts the stream again in the same folder."""
    minute, start = 60_000, 1_750_000_000_000

    def arrive(offset, *events):
        rows = [(0, offset + i, dt.datetime(2025, 6, 15), "\t".join(["1.1.1.1", "", "", str(start + m * minute), str(user), "a.example", action])) for i, (m, user, action) in enumerate(events)]
        spark.createDataFrame(rows, "log_partition int, log_offset long, arrival timestamp, value string").write.mode("append").parquet(f"{scratch}/log_records.parquet")
        streams.abandoned_cart_alerts(spark, scratch, f"{scratch}/run")
        found = streams.current_cart_reminders(spark, f"{scratch}/run").select("user_id", F.unix_millis("cart_time"), F.unix_millis("remind_time"), "carts")
        return {(u, (c - start) // minute, (r - start) // minute, n) for u, c, r, n in map(tuple, found.collect())}

    assert arrive(0, (0, 1, "Shopping_Car"), (10, 1, "Shopping_Car"), (0, 2, "Shopping_Car"), (30, 2, "Buy"), (39, 3, "View")) == set()
    assert arrive(10, (40, 3, "View")) == {(1, 10, 40, 2)}  # a timer set before the restart
    assert arrive(20, (5, 1, "Buy"), (90, 1, "Shopping_Car"), (200, 3, "View")) == {(1, 10, 40, 1), (1, 90, 120, 2)}
    assert arrive(30, (40, 1, "Buy")) == {(1, 90, 120, 1)}  # late, and just in time


def test_visitors_of_any_span_from_summaries(spark, small):
    hour = dt.datetime(2025, 6, 1)
    rows = [(u, hour + dt.timedelta(hours=h, minutes=u % 60)) for h, users in enumerate([range(3000), range(2000, 4000), [], range(100)]) for u in users]
    summaries = hourly_summaries(spark.createDataFrame(rows, "user_id long, event_time timestamp"))
    found = trailing_visitors(summaries, {"two": 2, "four": 4}).orderBy("hour_start").collect()
    for row, exact in zip(found, [(3000, 3000), (4000, 4000), (100, 4000)], strict=True):
        assert row.two == pytest.approx(exact[0], rel=0.05) and row.four == pytest.approx(exact[1], rel=0.05)
    assert visitors_between(summaries, hour + dt.timedelta(hours=1), hour + dt.timedelta(hours=3)).first()[0] == pytest.approx(2000, rel=0.05)


def test_trailing_visitors_over_the_log(spark, small):
    views = logs.events(spark, small).where("action = 'View'").select(F.unix_seconds("event_time").alias("s"), "user_id").collect()
    for row in streams.visitor_span_counts(spark, small).collect():
        end = row.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() + 3600
        for hours, counted in ((24, row.visitors_day), (168, row.visitors_week)):
            exact = len({v.user_id for v in views if end - 3600 * hours <= v.s < end})
            assert abs(counted - exact) <= 0.05 * exact


@pytest.fixture()
def store(spark, scratch):
    return CellStore(spark, f"{scratch}/cells", "row_key STRING, value STRING")


def put(spark, store, batch, **cells_):
    store.add(spark.createDataFrame(list(cells_.items()), "row_key string, value string"), batch)


def held(store):
    return {r.row_key: r.value for r in store.read().collect()}


def test_merges_change_nothing_for_readers(spark, store):
    assert held(store) == {} and not store.merge()
    put(spark, store, 0, a="1", b="1")
    put(spark, store, 1, b="2")
    before = store.read()
    assert store.merge() and not store.merge()
    put(spark, store, 2, c="3")
    put(spark, store, 1, b="2")  # handed over again after a restart
    assert held(store) == {"a": "1", "b": "2", "c": "3"}
    assert {r.row_key for r in before.collect()} == {"a", "b"}  # replaced batches are still there for it
    assert store.merge() and store.remove_replaced() == 5 and held(store) == {"a": "1", "b": "2", "c": "3"}


def test_a_merge_that_stops_loses_and_repeats_nothing(spark, scratch, store):
    put(spark, store, 0, a="1")
    put(spark, store, 1, a="2")
    # What a merge leaves that was stopped before it finished: data without the mark of success.
    store.read().withColumn("batch", F.lit(1)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/cells/snapshot-000000000001-000000000000")
    again = CellStore(spark, f"{scratch}/cells", "row_key STRING, value STRING")
    assert held(again) == {"a": "2"} and again.merge() and held(again) == {"a": "2"}
    assert again.remove_replaced() == 0  # folders of another run stay


def test_reading_cost_stays_level(spark, store):
    for batch in range(12):
        put(spark, store, batch, **{f"k{batch % 3}": str(batch)})
        if batch % 4 == 3:
            store.merge()
            assert len(store._folders()[1]) == 1
    assert held(store) == {"k0": "9", "k1": "10", "k2": "11"}


def test_cell_tables_keep_their_families(spark, scratch):
    database = unique_name("cells")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    table = f"{database}.t"
    families = [("it's \\ \"x\"", 3), ("info", 1)]
    create_cells(table, spark.createDataFrame(families, "family string, max_versions int"))
    spark.sql(f"INSERT INTO {table} VALUES ('r', 'q', 1, NULL, 'v', 1, 'info')")
    create_cells(table, spark.createDataFrame([("other", 9)], "family string, max_versions int"))
    assert sorted(map(tuple, describe_cells(spark, table).collect())) == sorted(families) and spark.table(table).count() == 1
    for _ in range(2):
        drop_cells(spark, table)
    assert not spark.catalog.tableExists(table)


def test_a_cell_without_qualifier_is_keyed_by_its_family(spark):
    rows = [("r", "hist", None, 1, "a"), ("r", "hist", "", 1, "b"), ("r", "info", "name", 1, "c")]
    wide = cells.to_wide(spark.createDataFrame(rows, "row_key string, family string, qualifier string, version int, value string")).first()
    assert wide.extra == {"hist": "a", "hist:": "b"} and wide.info_name == "c"


def test_log_lines_of_events_without_user_or_time(spark):
    events = spark.createDataFrame([(1, None, None, "view"), (2, 1, None, "view")], "event_id long, user_id long, ts timestamp, event_type string")
    areas = spark.createDataFrame([("A", "x"), ("B", "x")], "region string, area string")
    lines = {r.event_id: r.line.split("\t") for r in logs.render_log_lines(events, areas).collect()}
    assert lines == {1: ["", "", "", "", "", "shop.example", "View"], 2: ["1.0.0.0", "B", "", "", "1", "shop.example", "View"]}


def test_callers_get_whole_numbers_exactly(spark):
    big = 9007199254740993
    table = spark.createDataFrame([(big, "a"), (None, "b"), (big, "c")], "id long, word string")
    assert [r.id for r in apply_table(table, lambda row: [(row["word"],)], "w string", keep=("id",)).collect()] == [big, None, big]
    assert [r.next for r in apply_scalar(table, "id", lambda v: v and v + 1, "long", "next").collect()] == [big + 1, None, big + 1]
    summed = map_reduce(table, lambda v: [(v, 1)] if v else [], lambda a, b: a + b, "id", key_type="long")
    assert [tuple(r) for r in summed.collect()] == [(big, 2)]


def test_a_caller_s_aggregate_gets_repeated_days(spark, small):
    counts = caller.caller_aggregate(spark, small, lambda days: [len(days), 0, 0])
    assert counts.agg(F.sum("active_days")).first()[0] == logs.events(spark, small).where("day IS NOT NULL").count()


def test_only_unicode_white_space_is_stripped():
    assert caller.sentences({"review_text": "　a\x1c。\x85 b"}) == [(1, "a\x1c"), (2, "b")]
