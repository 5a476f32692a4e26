"""Incremental loads, word weights, recommendations, yearly reviews and forecasts, on small rows made up for the tests."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.customers import share_below, yearly_reviews
from kiln.operators.forecast import forecast, forecast_and_check
from kiln.operators.recommend import recommend, similar_items
from kiln.operators.reviews import segment_reviews, collect_lexicon
from kiln.operators.word_weights import longest_match
from kiln.plans import loads, reviews, sales
from kiln.runtime import unique_name
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (loads.log_daily_load_job, loads.LOG_DAILY_LOAD_SQL),
    (loads.roster_file_load, loads.ROSTER_FILE_LOAD_SQL),
    (reviews.word_weight_sentiment_job, reviews.WORD_WEIGHT_SENTIMENT_SQL),
    (reviews.movie_recommend_job, reviews.MOVIE_RECOMMEND_SQL),
    (sales.customer_year_review_job, sales.CUSTOMER_YEAR_REVIEW_SQL),
])
def test_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def message(offset, arrival, user, hour):
    """A made-up log line of 2025-06-01 at UTC+8, or an invalid one without an hour."""
    ms = int(dt.datetime(2025, 5, 31, 16, tzinfo=dt.timezone.utc).timestamp() * 1000) + (hour or 0) * 3_600_000
    line = f"1.2.3.4\tBeijing\t2025-06-01 00:00:00\t{ms}\t{user}\tshop.example\tView"
    return 0, offset, arrival.replace(tzinfo=dt.timezone.utc), line if hour is not None else "broken"


def test_loading_a_day_again_adds_nothing(spark, scratch):
    first, second = dt.datetime(2025, 6, 1, 3), dt.datetime(2025, 6, 2, 3)
    raw = spark.createDataFrame([
        message(0, first, 7, 1), message(1, first, 7, 1), message(2, first, 8, 2), message(3, first, 0, None),
        message(4, second, 8, 2), message(5, second, 9, 3), message(6, second, 9, 30),
    ], "log_partition int, log_offset long, arrival timestamp, value string")
    database = unique_name("loads")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    lines, invalid = f"{database}.lines", f"{database}.invalid"

    def files():
        return {r[0] for r in spark.table(lines).select(F.input_file_name()).distinct().collect()}

    loads.load_log_day(raw, dt.date(2025, 6, 1), lines, invalid)
    before = files()
    for day in (2, 1, 2):
        loads.load_log_day(raw, dt.date(2025, 6, day), lines, invalid)
    assert before < files() and spark.table(lines).count() == 4 and spark.table(invalid).count() == 1
    report = {(r.load_day.day, r.event_day.day): (r.added, r.total, r.users) for r in loads.load_report(spark.table(lines)).collect()}
    assert report == {(1, 1): (2, 2, 2), (2, 1): (1, 3, 3), (2, 2): (1, 1, 1)}


def test_each_run_is_given_its_own_days_messages(spark, scratch, monkeypatch):
    late, next_day = dt.datetime(2025, 6, 1, 15, 59, 59), dt.datetime(2025, 6, 1, 16)  # 16:00 is midnight at UTC+8
    empty = [(0, 5, next_day.replace(tzinfo=dt.timezone.utc), None), (0, 6, next_day.replace(tzinfo=dt.timezone.utc), "")]
    rows = [message(0, late, 7, 1), message(1, next_day, 7, 1), message(2, next_day, 8, 2), message(3, late, 0, None), message(4, late, 7, 1), *empty]
    log = spark.createDataFrame(rows, "log_partition int, log_offset long, arrival timestamp, value string")
    log.write.parquet(f"{scratch}/full/log_records.parquet")
    log.limit(0).write.parquet(f"{scratch}/none/log_records.parquet")
    given, load = {}, loads.load_log_day

    def recorded(raw, day, table, invalid):
        given[day.day] = sorted(r.log_offset for r in raw.collect())
        load(raw, day, table, invalid)
        given["invalid"] = sorted((r.load_day.day, r.log_offset) for r in spark.table(invalid).collect())

    monkeypatch.setattr(loads, "load_log_day", recorded)
    report = sorted(tuple(r) for r in loads.log_daily_load_job(spark, f"{scratch}/full").collect())
    assert given == {1: [0, 3, 4], 2: [1, 2, 5, 6], "invalid": [(1, 3), (2, 5), (2, 6)]}
    assert report == [(dt.date(2025, 6, 1), dt.date(2025, 6, 1), 1, 1, 1), (dt.date(2025, 6, 2), dt.date(2025, 6, 1), 1, 2, 2)]
    assert loads.log_daily_load_job(spark, f"{scratch}/none").count() == 0


def test_roster_files_are_added_to_what_the_table_holds(spark, scratch):
    database = unique_name("files")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    spark.sql(f"CREATE TABLE {database}.roster (id BIGINT, name STRING, age INT) USING parquet")
    lines = spark.createDataFrame([("b", "1,x,2"), ("a", ""), ("b", "z"), ("c", "3,y,q")], "file string, line string")
    loads.load_roster_files(lines, f"{database}.roster")
    again = loads.load_roster_files(lines, f"{database}.roster").orderBy("file").collect()
    assert [tuple(r) for r in again] == [("a", 1, 0, 0, 0, 3), ("b", 2, 2, 1, 1, 5), ("c", 1, 1, 0, 1, 6)]
    assert spark.table(f"{database}.roster").count() == 6


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([("positive", "好看"), ("positive", "好"), ("negative", "差"), ("stop", "的")], "list_name string, word string")


@pytest.fixture(scope="module")
def films(spark):
    """Made-up reviews: 好看 'good to watch', 好 'good', 差 'bad'."""
    rows = [("1", "m", 5, "好看的, 好看!"), ("2", "m", 1, "差"), ("3", "m", None, "好"), ("4", "m", 3, "ok")]
    return spark.createDataFrame(rows, "review_id string, movie_id string, original_star int, review_text string")


def test_word_weights_by_hand(films, words):
    scores = {r.review_id: (r.sentiment_score, r.weighted_score) for r in reviews.run_word_weight_job(films, words).collect()}
    assert scores == {"1": (2, 4.0), "2": (-1, -2.0), "3": (1, 0.0), "4": (0, 0.0)}


def test_a_caller_gives_weights_and_segmenter(spark, films, words):
    own = spark.createDataFrame([("ok", 0.25), ("好", 2.0)], "word string, weight double")
    scores = {r.review_id: r.weighted_score for r in reviews.run_word_weight_job(films, words, weights=own, segment=str.split).collect()}
    assert scores == {"1": 0.0, "2": 0.0, "3": 2.0, "4": 0.25}


def test_hashed_segmenter_equals_the_pattern(spark, words, films):
    draw = np.random.default_rng(1)
    listed = [("other", "".join(draw.choice(list("天地人好看的"), draw.integers(1, 5)))) for _ in range(60)]
    all_words = words.unionByName(spark.createDataFrame(listed, "list_name string, word string")).distinct()
    lexicon = collect_lexicon(all_words)
    texts = ["".join(draw.choice(list("天地人好看的a "), 40)) for _ in range(100)]
    table = spark.createDataFrame([(str(i), "m", t) for i, t in enumerate(texts)], "review_id string, movie_id string, review_text string")
    segment = longest_match(lexicon.vocabulary, lexicon.stop)
    assert {r.review_id: r.tokens for r in segment_reviews(table, lexicon).collect()} == {str(i): segment(t) for i, t in enumerate(texts)}


def test_recommendations_by_hand(spark):
    rows = [("ann", "x", 5), ("ann", "y", 4), ("bob", "x", 5), ("bob", "y", 5), ("bob", "z", 4), ("cid", "x", 4), ("cid", "z", None), ("dee", "x", 1)]
    ratings = spark.createDataFrame(rows, "user string, item string, rating int")
    found = [tuple(r) for r in recommend(ratings).orderBy("user", "rank").collect()]
    # x is liked by 3 users, y by 2, z by 1; two like x and y, one likes z with each.
    assert found == [("ann", 1, "z", round(1 / 3**0.5 + 1 / 2**0.5, 6)), ("cid", 1, "y", round(2 / 6**0.5, 6))]


@pytest.mark.parametrize("items, rated", [(12, 6), (300, 4)])
def test_scores_are_summed_where_the_user_is(spark, monkeypatch, items, rated):
    for name, size in [("TASK_USERS", 20), ("TASK_PAIRS", 50), ("CHUNK", 100)]:
        monkeypatch.setattr(f"kiln.operators.recommend.{name}", size)
    draw = np.random.default_rng(3)
    stars = {(u, int(i)): int(draw.integers(2, 6)) for u in range(60) for i in draw.choice(items, rated, replace=False)}
    likes = np.zeros((60, items))
    for (u, i), star in stars.items():
        likes[u, i] = star >= 4
    both, n = likes.T @ likes, np.maximum(likes.sum(axis=0), 1)
    np.fill_diagonal(both, 0)
    scores = np.round(likes @ (both / np.sqrt(np.outer(n, n))), 6)
    expected = {}
    for u in range(60):
        new = sorted((-scores[u, i], f"{i:03}") for i in range(items) if scores[u, i] > 0 and (u, i) not in stars)
        expected |= {(f"u{u}", rank): (item, -score) for rank, (score, item) in enumerate(new[:5], 1)}
    found = recommend(spark.createDataFrame([(f"u{u}", f"{i:03}", star) for (u, i), star in stars.items()], "user string, item string, rating int"))
    assert {(r.user, r["rank"]): (r["item"], r.score) for r in found.collect()} == {k: (i, pytest.approx(s, abs=2e-6)) for k, (i, s) in expected.items()}
    # Only each user's best items move, not a sum for every user and item.
    assert "sum(similarity" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_many_favourites_are_paired_in_blocks(spark):
    liked = spark.range(40).select(F.lit("u").alias("user"), F.col("id").cast("string").alias("item"))
    pairs = similar_items(liked, block=8).collect()
    assert len(pairs) == len({(r.item, r.other) for r in pairs}) == 40 * 39 and {r.similarity for r in pairs} == {1.0}


def test_standing_needs_no_window_over_a_year(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 7.0), (1, 1.0), (2, 3.0)], "year int, spent double")
    found = share_below(rows, "year", "spent", "below")
    assert sorted((r.year, r.spent, r.below) for r in found.collect()) == [(1, 1.0, 0.0), (1, 5.0, 0.25), (1, 5.0, 0.25), (1, 7.0, 0.75), (2, 3.0, 0.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("windowspecdefinition(_part" in line for line in plan.splitlines() if "windowspecdefinition(_" in line) and "windowspecdefinition(year" not in plan


def test_yearly_review_by_hand(spark):
    day = dt.date
    orders = spark.createDataFrame([(1, 9, day(2025, 3, 1), 10.0), (2, 9, day(2025, 2, 1), 5.5), (3, 8, day(2025, 2, 1), 1.0), (4, None, day(2025, 2, 1), 1.0)],
                                   "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice double")
    lines = spark.createDataFrame([(1, 1, 2.0), (2, 2, 2.0), (2, 3, 1.0), (3, 9, 1.0), (3, 1, None)], "l_orderkey long, l_partkey long, l_quantity double")
    part = spark.createDataFrame([(1, "B"), (2, "A"), (3, "B")], "p_partkey long, p_type string")
    found = {r.customer: tuple(r)[1:] for r in yearly_reviews(orders, lines, part).collect()}
    assert found == {9: (2025, 2, 15.5, 10.0, 2, "B", 0.5), 8: (2025, 1, 1.0, 1.0, 2, None, 0.0)}


def test_yearly_review_of_ties_repeated_lines_and_nulls(spark):
    day = dt.date
    orders = spark.createDataFrame([
        (1, 9, day(2025, 7, 1), 4.0), (2, 9, day(2025, 3, 1), 1.0), (3, 9, day(2025, 7, 2), 2.0), (4, 9, day(2025, 3, 2), 3.0), (5, 9, day(2024, 5, 1), 7.0),
        (6, 8, day(2025, 1, 1), 10.0), (7, 8, None, 1.0), (8, 8, day(2025, 2, 1), None),
    ], "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice double")
    lines = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0), (2, 2, 3.0), (2, 4, 9.0), (3, 3, 1.0), (6, None, 5.0), (7, 1, 5.0)], "l_orderkey long, l_partkey long, l_quantity double")
    part = spark.createDataFrame([(1, "b"), (2, "B"), (3, "B"), (4, None)], "p_partkey long, p_type string")
    found = yearly_reviews(orders, lines, part)
    assert {tuple(r) for r in found.collect()} == {(9, 2025, 4, 10.0, 4.0, 3, "B", 0.0), (9, 2024, 1, 7.0, 7.0, 5, None, 0.0), (8, 2025, 1, 10.0, 10.0, 1, None, 0.0)}
    # Nothing is added up by part or month first, which would move nearly every row once more.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    groups = {tuple(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Aggregate \[(customer[^\]]*)\]", plan)}
    assert groups == {("customer", "year"), ("customer", "year", "p_type")}


def test_forecasts_follow_a_season_and_a_trend_and_ignore_chance():
    months = np.arange(72)
    season = 100 + 50 * np.sin(months * np.pi / 6)
    assert np.abs(forecast(season[:66], 6) - season[66:]).max() < 1
    assert np.abs(forecast(10.0 + months[:66], 6) - 10 - months[66:]).max() < 1
    noise = np.random.default_rng(1).normal(100, 10, 66)
    assert np.allclose(forecast(noise, 6), noise.mean()) and list(forecast(noise[:0], 2)) == [0, 0]


def test_forecasts_see_no_month_held_back(spark):
    rows = [("r", dt.date(2024 + i // 12, i % 12 + 1, 1), float(i < 8)) for i in range(15) if i != 3]
    found = forecast_and_check(spark.createDataFrame(rows, "region string, month date, value double"), "region").orderBy("month").collect()
    assert [r.month for r in found] == [dt.date(2024 + i // 12, i % 12 + 1, 1) for i in range(8, 15)]
    assert [r.actual for r in found] == [0.0] * 6 + [None] and [r.forecast for r in found[:6]] == [7 / 8] * 6 and found[6].forecast == 0.5


def test_sales_forecast_is_about_as_good_as_the_mean(spark, small):
    monthly = sales.monthly_revenue(spark, small).toPandas()
    last = monthly["month"].max()
    tested = sales.sales_forecast_job(spark, small).where("actual IS NOT NULL").toPandas()
    before = monthly[monthly["month"] < tested["month"].min()]
    months = len({(m.year, m.month) for m in monthly["month"] if m < tested["month"].min()})
    mean = before.groupby("region")["value"].sum().astype(float) / months
    assert tested["month"].max() < last
    assert (tested["forecast"] - tested["actual"]).abs().sum() <= 1.1 * (tested["region"].map(mean) - tested["actual"]).abs().sum()
