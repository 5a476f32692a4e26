"""Jobs that go on where they stopped, and inputs at the limits."""

import datetime as dt

from pyspark.sql import functions as F

from kiln.operators import reviews as rv
from kiln.operators.analytics import bernoulli_sample
from kiln.plans import caller, logs, reviews, streams, wordcount
from kiln.streaming import timers
from kiln.streaming.sinks import append_files, finish
from kiln.streaming.sources import stream_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def test_sample_does_not_depend_on_the_split(spark, small):
    raw = spark.read.parquet(f"{small}/review_rows.parquet")
    raw = raw.unionByName(raw.limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(400)))).drop("_n"))  # identical rows
    first = bernoulli_sample(raw.repartition(3), 0.1, 7)
    assert rows(first) == rows(bernoulli_sample(raw.coalesce(1), 0.1, 7)) != rows(bernoulli_sample(raw, 0.1, 8))
    same = first.groupBy(*raw.columns).count().agg(F.max("count")).first()[0]
    assert 10 < same < 90


def test_largest_epoch_passes_through_every_log_query(spark, small, scratch):
    for table in ("province_areas", "events"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    log = spark.read.parquet(f"{small}/log_records.parquet")
    line = f"1.2.3.4\t北京\t2025-06-01 10:00:00\t{(1 << 63) - 1}\t7\tshop.example\tBuy"  # made up for the test
    edge = log.limit(1).withColumn("value", F.lit(line)).withColumn("log_offset", F.lit(10**12))
    log.unionByName(edge).write.parquet(f"{scratch}/log_records.parquet")
    for name in ("log_parse", "action_peak_hours", "daily_action_report", "user_daily_usage", "daily_change_report",
                 "clickstream_star_report", "clickstream_cube", "view_cart_buy_funnel", "log_global_stats"):
        assert getattr(logs, name)(spark, scratch).collect(), name
    assert streams.late_event_counts(spark, scratch).collect()


def test_streaming_jobs_go_on_with_new_input(spark, small, scratch):
    jobs = {
        streams.stream_word_count: "corpus_lines", streams.lowercase_store_job: "typed_messages",
        streams.user_running_totals: "log_records", streams.log_archive_stream: "log_records",
    }
    for i, (job, table) in enumerate(jobs.items()):
        halves = spark.read.parquet(f"{small}/{table}.parquet").randomSplit([0.5, 0.5], 3)
        folder, root = f"{scratch}/{i}", f"{scratch}/{i}-root"
        for half in halves:
            half.write.mode("append").parquet(f"{folder}/{table}.parquet")
            got = job(spark, folder, root=root)
        assert rows(got) == rows(job(spark, folder)), job.__name__


def test_late_event_gets_an_alert_of_its_own(spark, scratch):
    day = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    schema = "user_id long, event_time timestamp"
    out = f"{scratch}/out"
    for i, minutes in enumerate([[720, 730], [660], [2000], [2001]]):
        spark.createDataFrame([(1, day + dt.timedelta(minutes=m)) for m in minutes], schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        source = stream_folder(spark, f"{scratch}/in/*", spark.createDataFrame([], schema).schema)
        finish(append_files(timers.quiet_alerts(source, 30, "2 hours"), out, f"{scratch}/checkpoint"))
    assert sorted((r.alert_time.strftime("%H:%M"), r.events) for r in spark.read.parquet(out).collect()) == [("11:30", 1), ("12:40", 2)]


def test_each_review_is_segmented_once(spark, small):
    for query in (reviews.top_comments, reviews.movie_summary, reviews.review_monthly_report):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1, query.__name__


def test_both_dictionary_methods_know_words_of_other_lists(spark):
    lists = spark.createDataFrame([("positive", "好看"), ("negative", "难看"), ("stop", "的"), ("names", "不好看")], "list_name string, word string")
    texts = spark.createDataFrame([("1", "m", "不好看的好看难看")], "review_id string, movie_id string, review_text string")
    both = [rv.segment_with_lists(texts, lists, most).first().tokens for most in (100, 1)]
    assert both[0] == both[1] == ["不好看", "好看", "难看"]


def test_dictionary_of_several_slices(spark):
    texts = spark.createDataFrame([("abc",), (None,), ("xb",)], "t string")
    got = caller.with_dictionary_hits(texts, "t", ["a", "b", "c", "d", "x"], slice_size=2)
    assert [r.hits for r in got.collect()] == [["a", "b", "c"], [], ["b", "x"]]


def test_words_of_text_files(spark, scratch):
    spark.createDataFrame([("To be, or not",), ("to BE",)], "value string").write.text(f"{scratch}/in")
    got = wordcount.count_words_in_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r["word"], r["count"]) for r in got.collect()} == {("to", 2), ("be", 2), ("or", 1), ("not", 1)}
    ranked = wordcount.count_words_in_files(spark, f"{scratch}/in", f"{scratch}/ranked", ranked=True)
    assert [r.word for r in ranked.orderBy("rank").collect()] == ["be", "to", "not", "or"]
