import glob
import json

import pytest
from pyspark.sql import functions as F

from kiln.operators import reviews as rv
from kiln.plans import reviews as plans
from kiln.sources.text import REVIEW_EXPORT_COLUMNS, clean_word_lists, scan_review_export
from tests.duckdb_compare import assert_matches_sql

WORDS = [("positive", "好看"), ("positive", " 精彩\t"), ("positive", "意外"), ("positive", "还行"), ("negative", "无聊"),
         ("negative", "意外"), ("stop", "的"), ("stop", "还行"), ("stop", "　"), ("positive", "好看")]


def raw_reviews(spark, rows):
    full = [(str(i), "1", "Movie", movie, "u", "2024-01-02", "4", comment, "3") for i, (movie, comment) in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in REVIEW_EXPORT_COLUMNS))


def test_dictionary_scoring_rules(spark):
    lex = rv.collect_lexicon(clean_word_lists(spark.createDataFrame(WORDS, "list_name string, line string")))
    assert lex.stop == ("的", "还行")
    comments = ["好看，好看！", "无聊的电影", "精彩但无聊", "意外", "还行", "好,看", "great!", "   ", None]
    scored = rv.score_reviews(rv.clean_reviews(raw_reviews(spark, [("电影", c) for c in comments])), lex)
    got = {r.review_text: (r.sentiment_score, r.sentiment_label) for r in scored.collect()}
    assert got == {
        "好看，好看！": (2, "positive"), "无聊的电影": (-1, "negative"), "精彩但无聊": (0, "neutral"),
        "意外": (1, "positive"), "还行": (0, "neutral"), "好,看": (1, "positive"), "great!": (0, "neutral"),
    }


def test_segmentation_longest_first(spark):
    lex = rv.Lexicon(positive=("好看", "好看极了"), negative=(), stop=("了",))
    df = spark.createDataFrame([("好看极了吗好看了",)], "t string")
    assert df.select(rv.segment(F.col("t"), lex).alias("x")).first().x == ["好看极了", "吗", "好看"]


def test_cleaning_casts(spark):
    rows = [("1", "m", "2019-3-14", " 4 ", "1,024", "a"), ("2", "m", "2019/3/14", "4.7", "12", "b"),
            ("3", "m", "未知", "x", "", "c"), ("4", " ", "2019-02-30", "5.0", "7", "d"), ("5", "m", None, None, None, "\t")]
    raw = spark.createDataFrame(
        [(i, "1", "E", m, "u", d, s, c, l) for i, m, d, s, l, c in rows],
        ", ".join(f"`{c}` string" for c in REVIEW_EXPORT_COLUMNS),
    )
    got = {r.review_id: (str(r.review_date), r.original_star, r.likes_count, r.review_text) for r in rv.clean_reviews(raw).collect()}
    assert got == {"1": ("2019-03-14", 4, None, "a"), "2": ("None", 4, 12, "b"), "3": ("None", None, None, "c"),
                   "5": ("None", None, None, "\t")}


def test_sentiment_job_outputs(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/review_rows.parquet")
    words = spark.read.parquet(f"{small}/word_lists.parquet")
    detail = plans.run_sentiment_job(spark, raw, words, "kiln_test_reviews", f"{scratch}/wh", f"{scratch}/out")
    n = detail.count()
    assert n == rv.clean_reviews(raw).count()
    summary = spark.table("kiln_test_reviews.movie_summary")
    assert summary.agg(F.sum("total_reviews")).first()[0] == n
    assert summary.where("positive_reviews + negative_reviews + neutral_reviews != total_reviews").count() == 0
    csv_files = glob.glob(f"{scratch}/out/movie_profile/*.csv")
    assert len(csv_files) == 1
    header = open(csv_files[0], encoding="utf-8").readline().strip().split(",")
    assert "last_updated" not in header and header[0] == "movie_id"
    top = [json.loads(x) for f in glob.glob(f"{scratch}/out/top_comments/*.json") for x in open(f, encoding="utf-8")]
    assert top and all(t["sentiment_label"] in ("positive", "negative") for t in top)
    # A rerun appends another copy of the detail rows.
    plans.run_sentiment_job(spark, raw, words, "kiln_test_reviews", f"{scratch}/wh", f"{scratch}/out")
    assert spark.table("kiln_test_reviews.review_detail").count() == 2 * n
    spark.sql("DROP DATABASE kiln_test_reviews CASCADE")


def test_csv_export_round_trip(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/review_rows.parquet")
    (raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/export"))
    back = scan_review_export(spark, f"{scratch}/export")
    norm = [F.coalesce(F.col(c), F.lit("")) for c in REVIEW_EXPORT_COLUMNS]
    assert back.select(*norm).exceptAll(raw.select(*norm)).count() == 0
    assert raw.select(*norm).exceptAll(back.select(*norm)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.word_list_clean, plans.WORD_LIST_CLEAN_SQL),
        (plans.review_clean, plans.REVIEW_CLEAN_SQL),
        (plans.review_segment, plans.REVIEW_SEGMENT_SQL),
        (plans.top_comments, plans.TOP_COMMENTS_SQL),
        (plans.sentiment_rating_regression, plans.SENTIMENT_RATING_REGRESSION_SQL),
        (plans.review_monthly_report, plans.REVIEW_MONTHLY_REPORT_SQL),
        (lambda s, f: plans.movie_summary(s, f).drop("last_updated"), plans.MOVIE_SUMMARY_COUNTS_SQL),
    ],
)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_sample_is_repeatable(spark, small):
    a = plans.review_sample(spark, small)
    b = plans.review_sample(spark, small)
    n = spark.read.parquet(f"{small}/review_rows.parquet").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert abs(a.count() - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_join_path_equals_inline_path(spark, odd):
    raw = spark.read.parquet(f"{odd}/review_rows.parquet")
    lists = clean_word_lists(spark.read.parquet(f"{odd}/word_lists.parquet"))
    reviews_ = rv.clean_reviews(raw)
    inline = rv.score_with_lists(reviews_, lists)
    joined = rv.score_with_lists(reviews_, lists, max_words=0)
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
    seg_inline = rv.segment_with_lists(reviews_, lists).select("review_id", "tokens")
    seg_joined = rv.segment_with_lists(reviews_, lists, max_words=0).select("review_id", "tokens")
    assert seg_inline.exceptAll(seg_joined).count() == 0 and seg_joined.exceptAll(seg_inline).count() == 0


def test_join_segmentation_longest_first(spark):
    from kiln.operators import lexicon_joins as lj

    vocab = spark.createDataFrame([("好看",), ("好看极了",), ("了",)], "word string")
    stop = spark.createDataFrame([("了",)], "word string")
    df = lj.with_review_ids(spark.createDataFrame([("好看极了吗好看了",), ("",), ("abc",)], "t string"))
    got = {r.t: r.tokens for r in lj.segment_by_join(df, "t", vocab, stop).collect()}
    assert got == {"好看极了吗好看了": ["好看极了", "吗", "好看"], "": [], "abc": []}


def test_sentiment_job_detail_matches_sql_scoring(spark, odd):
    detail = plans.sentiment_job(spark, odd)
    assert detail.select("processing_timestamp", "dt").distinct().count() == 1
    columns = rv.REVIEW_COLUMNS + ["sentiment_score", "sentiment_label"]
    sql = plans._REVIEW_SQL_BASE + "SELECT " + ", ".join(columns) + " FROM labelled"
    assert_matches_sql(detail.select(*columns), sql, odd)


def test_sample_rows_come_from_the_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/review_rows.parquet")
    assert plans.review_sample(spark, odd).exceptAll(raw).count() == 0


def test_polarity_features_same_on_both_paths(spark, odd):
    from kiln.operators.polarity import polarity_features_with_lists

    reviews_ = rv.clean_reviews(spark.read.parquet(f"{odd}/review_rows.parquet"))
    lists = clean_word_lists(spark.read.parquet(f"{odd}/word_lists.parquet"))
    cols = ["review_id", "review_text", "dict_tokens", "dict_score"]
    inline = polarity_features_with_lists(reviews_, lists).select(*cols)
    joined = polarity_features_with_lists(reviews_, lists, max_words=0).select(*cols)
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_regression_edge_rules(spark):
    schema = "avg_sentiment_score_calculated double, avg_original_star_rating double"

    def fit(points):
        return tuple(rv.rating_regression(spark.createDataFrame(points, schema)).first())

    assert fit([(1.0, 3.0), (2.0, 3.0)]) == (2, 0.0, 3.0, 1.0)
    assert fit([(1.0, 3.0), (1.0, 4.0)]) == (2, None, None, None)
    assert fit([(1.0, 3.0)]) == (1, None, None, None)
    assert fit([(1.0, None), (2.0, None)]) == (0, None, None, None)
    n, slope, intercept, r2 = fit([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)])
    assert (n, round(slope, 9), round(intercept, 9), round(r2, 9)) == (3, 2.0, 1.0, 1.0)


def test_sentiment_rerun_can_replace_its_day(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/review_rows.parquet")
    words = spark.read.parquet(f"{small}/word_lists.parquet")
    for _ in range(2):
        detail = plans.run_sentiment_job(spark, raw, words, "kiln_replace_test", f"{scratch}/wh", f"{scratch}/out",
                                         replace_partition=True)
    assert spark.table("kiln_replace_test.review_detail").count() == detail.count()
    spark.sql("DROP DATABASE kiln_replace_test CASCADE")
