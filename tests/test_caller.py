"""Jobs that run a caller's own functions."""

import datetime as dt
import re

from pyspark.sql import functions as F

from kiln.operators.logs import valid_events
from kiln.plans import caller
from kiln.plans.reviews import review_clean


def test_longest_run_of_days():
    assert caller.longest_run([5, 3, 4, 4, 9, 10, 11, 20]) == [7, 3, 3]
    assert caller.longest_run([7]) == [1, 1, 7]


def test_aggregate_of_each_user(spark, small):
    events = valid_events(spark.read.parquet(f"{small}/log_records.parquet").select("log_partition", "log_offset", "arrival", "value"))
    days: dict[int, set] = {}
    for r in events.select("user_id", "day").collect():
        days.setdefault(r.user_id, set()).add(r.day)
    got = {r.user_id: r for r in caller.caller_aggregate(spark, small).collect()}
    assert got.keys() == days.keys()
    for user, r in got.items():
        run = {r.run_start + dt.timedelta(days=i) for i in range(r.longest_run)}
        assert r.active_days == len(days[user]) and run <= days[user] and r.run_start - dt.timedelta(days=1) not in days[user]


def test_sentences_of_reviews(spark, odd):
    want = []
    for r in review_clean(spark, odd).collect():
        pieces = [p.strip() for p in re.split("[。！？!?\n]", r.review_text)]
        want += [(r.review_id, r.movie_id, i, p) for i, p in enumerate([p for p in pieces if p], 1)]
    assert sorted(map(tuple, caller.caller_table_function(spark, odd).collect())) == sorted(want) and want


def test_stream_writer_stores_each_message_once(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/typed_messages.parquet")
    halves = messages.where("msg_offset % 2 = 0"), messages.where("msg_offset % 2 = 1")
    for half in halves:
        half.write.mode("append").parquet(f"{scratch}/typed_messages.parquet")
        got = caller.caller_stream_writer(spark, scratch, root=f"{scratch}/root")
    assert got.columns == ["msg_offset", "arrival", "value"]
    assert got.exceptAll(messages).count() == 0 and got.count() == messages.count() and got.agg(F.count_distinct("msg_offset")).first()[0] == got.count()
