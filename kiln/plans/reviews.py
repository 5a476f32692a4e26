"""Movie review sentiment: cleaning, segmentation, scoring and the reports built on them.

``review_rows`` is the review export as landed (every column text) and
``word_lists`` holds the positive, negative and stop dictionaries one raw
line per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import reviews as rv
from kiln.operators.analytics import bernoulli_sample
from kiln.operators.recommend import recommend
from kiln.operators.word_weights import Segmenter, learn_word_weights, longest_match, score_words, with_tokens
from kiln.operators.warehouse import create_database
from kiln.runtime import cut_lineage, run_dir, unique_name
from kiln.sinks.text import write_csv_single, write_json_lines
from kiln.sources.tables import read_table
from kiln.sources.text import clean_word_lists

# The review sample keeps each row with this probability, with a fixed seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20250601
# The segmenter's dictionary is held by every task, so its size has a limit (about 100 MB).
MAX_SEGMENTER_WORDS = 1_000_000


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def word_list_clean(spark: SparkSession, data_folder: str) -> DataFrame:
    """The three dictionaries, stripped of white space, without blanks or repeats."""
    return clean_word_lists(read_table(spark, data_folder, "word_lists"))


def review_clean(spark: SparkSession, data_folder: str) -> DataFrame:
    """Typed review columns; keeps rows with an id, a movie and a non-blank comment."""
    return rv.clean_reviews(read_table(spark, data_folder, "review_rows"))


def review_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Dictionary-segmented Chinese tokens of each cleaned review, stop words removed."""
    segmented = rv.segment_with_lists(review_clean(spark, data_folder), word_list_clean(spark, data_folder))
    return segmented.select("review_id", "movie_id", "tokens")


def scored_reviews(spark: SparkSession, data_folder: str) -> DataFrame:
    return rv.score_with_lists(review_clean(spark, data_folder), word_list_clean(spark, data_folder))


def run_sentiment_job(
    spark: SparkSession,
    raw_reviews: DataFrame,
    raw_word_lists: DataFrame,
    database: str,
    database_location: str,
    output_root: str,
    run_time: dt.datetime | None = None,
    replace_partition: bool = False,
) -> DataFrame:
    """Score reviews once and publish the four outputs of a run.

    * ``<database>.review_detail``: scored rows appended into partition dt
      (a rerun appends again);
    * ``<database>.movie_summary``: replaced by this run's per-movie summary;
    * ``<output_root>/movie_profile``: the summary without last_updated as
      one CSV file with a header;
    * ``<output_root>/top_comments``: top positive and negative reviews per
      movie as JSON lines.

    The reports read this run's rows back from the detail table, so the
    text is segmented and scored once however many outputs use it.  With
    ``replace_partition`` a rerun on the same day replaces that day's detail
    partition (dynamic partition overwrite) instead of appending to it.
    Returns this run's detail rows.
    """
    run_time = run_time or now()
    scored = rv.score_with_lists(rv.clean_reviews(raw_reviews), clean_word_lists(raw_word_lists))
    detail = rv.stamp_run(scored, run_time)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {database}.review_detail (
              review_id STRING, movie_id STRING, movie_name_en STRING, username STRING, review_date DATE,
              original_star INT, likes_count INT, review_text STRING, sentiment_score INT,
              sentiment_label STRING, processing_timestamp TIMESTAMP, dt STRING)
            USING parquet PARTITIONED BY (dt)"""
    )
    if replace_partition:
        detail.write.option("partitionOverwriteMode", "dynamic").insertInto(f"{database}.review_detail", overwrite=True)
    else:
        detail.write.insertInto(f"{database}.review_detail")
    stamp = F.lit(run_time).cast("timestamp")
    this_run = spark.table(f"{database}.review_detail").where(
        (F.col("dt") == F.date_format(stamp, "yyyy-MM-dd")) & (F.col("processing_timestamp") == stamp)
    )
    summary = rv.movie_summary(this_run, run_time)
    summary.write.mode("overwrite").saveAsTable(f"{database}.movie_summary")
    write_csv_single(spark.table(f"{database}.movie_summary").drop("last_updated"), f"{output_root}/movie_profile")
    write_json_lines(rv.top_comments(this_run), f"{output_root}/top_comments")
    return this_run


def sentiment_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the sentiment job over the landed review table into a fresh database and output folder."""
    root = run_dir(spark, "sentiment")
    return run_sentiment_job(
        spark,
        read_table(spark, data_folder, "review_rows"),
        read_table(spark, data_folder, "word_lists"),
        unique_name("reviews"),
        f"{root}/warehouse",
        f"{root}/published",
    )


def movie_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Per movie and English title: label counts, total, mean score, mean stars, total likes."""
    return rv.movie_summary(scored_reviews(spark, data_folder), now())


def top_comments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Three most-liked positive and three most-liked negative reviews per movie."""
    return rv.top_comments(scored_reviews(spark, data_folder))


def sentiment_rating_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Line of mean star rating on mean sentiment score across movies, with R squared."""
    return rv.rating_regression(rv.movie_summary(scored_reviews(spark, data_folder), now()))


def review_monthly_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Monthly review volume, positive reviews, mean stars and mean score per movie."""
    return rv.monthly_report(scored_reviews(spark, data_folder))


def review_polarity_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Learn per-word weights from star ratings and predict favourable (4-5 stars) vs unfavourable (1-2).

    Reviews whose id ends in 0 or 1 are held out for testing; the model is
    trained on the others.  Returns the held-out rows with their predicted
    probability of being favourable.
    """
    from kiln.operators.polarity import fit_polarity_model, polarity_features_with_lists, predict_polarity

    examples = review_clean(spark, data_folder).where(F.col("original_star").isin(1, 2, 4, 5))
    examples = examples.withColumn("label", (F.col("original_star") >= 4).cast("int"))
    # Both fitting stages and the prediction read the features: segment the texts once.
    featured = cut_lineage(polarity_features_with_lists(examples, word_list_clean(spark, data_folder)))
    held_out = F.col("review_id").rlike("[01]$")
    model = fit_polarity_model(featured.where(~held_out))
    return predict_polarity(model, featured.where(held_out)).select(
        "review_id", "label", F.col("probability_favourable").alias("probability")
    )


def run_word_weight_job(reviews: DataFrame, word_lists: DataFrame, table: str | None = None, weights: DataFrame | None = None, segment: Segmenter | None = None) -> DataFrame:
    """Score cleaned ``reviews`` with a weight for each sentiment word.

    ``weights`` (word, weight) replaces the weights learned from the star ratings;
    learned ones are saved as ``table`` (word, reviews, weight) if that is given.
    ``segment`` replaces the segmentation by the dictionaries: any function from a
    text to its words.  ``word_lists`` has the cleaned list_name and word.
    """
    if segment is None:
        lexicon = rv.collect_lexicon(word_lists, MAX_SEGMENTER_WORDS)
        segment = longest_match(lexicon.vocabulary, lexicon.stop)
    tokens = cut_lineage(with_tokens(reviews.select("review_id", "movie_id", "original_star", "review_text"), segment).drop("review_text"))
    listed = word_lists.where(F.col("list_name").isin("positive", "negative"))
    # A word in both lists counts as positive.
    polarity = listed.groupBy("word").agg(F.max(F.when(F.col("list_name") == "positive", 1).otherwise(-1)).alias("sentiment_score"))
    if weights is None:
        weights = learn_word_weights(tokens, listed)
        if table:
            weights.write.saveAsTable(table)
            weights = reviews.sparkSession.table(table)
    scores = polarity.join(weights.select("word", F.col("weight").alias("weighted_score")), "word", "full").na.fill(0)
    return score_words(tokens, scores, ["sentiment_score", "weighted_score"]).select(
        "review_id", "movie_id", "original_star", F.col("sentiment_score").cast("int").alias("sentiment_score"), F.round("weighted_score", 6).alias("weighted_score")
    )


def word_weight_sentiment_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Learn a weight for each sentiment word from star ratings, save the weights and score every review with them."""
    database = unique_name("word_weights")
    create_database(spark, database, f"{run_dir(spark, 'word_weights')}/db")
    return run_word_weight_job(review_clean(spark, data_folder), word_list_clean(spark, data_folder), f"{database}.word_weights")


def movie_recommend_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Up to five movies for each reviewer that they have not reviewed, from what others with the same favourites like."""
    named = review_clean(spark, data_folder).where("username IS NOT NULL")
    found = recommend(named.select(F.col("username").alias("user"), F.col("movie_id").alias("item"), F.col("original_star").alias("rating")))
    return found.select(F.col("user").alias("username"), "rank", F.col("item").alias("movie_id"), "score")


def review_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """A repeatable Bernoulli sample of about a tenth of the raw review rows."""
    raw = read_table(spark, data_folder, "review_rows")
    return bernoulli_sample(raw, SAMPLE_FRACTION, SAMPLE_SEED)


# DuckDB statement of the cleaning, segmentation and scoring rules, shared by the review queries.
_REVIEW_SQL_BASE = r"""
WITH lex AS (
  SELECT DISTINCT list_name,
         regexp_replace(line, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS word
  FROM word_lists
), lists AS (
  SELECT
    '(?s)(?:' || coalesce((SELECT string_agg(word, '|' ORDER BY length(word) DESC, word) || '|'
                           FROM (SELECT DISTINCT word FROM lex WHERE regexp_full_match(word, '[一-龥]+'))), '')
      || '.)' AS pattern,
    coalesce((SELECT list(DISTINCT word) FROM lex WHERE list_name = 'positive' AND word <> ''), []) AS pos,
    coalesce((SELECT list(DISTINCT word) FROM lex WHERE list_name = 'negative' AND word <> ''
              AND word NOT IN (SELECT word FROM lex WHERE list_name = 'positive')), []) AS neg,
    coalesce((SELECT list(DISTINCT word) FROM lex WHERE list_name = 'stop' AND word <> ''), []) AS stops
), clean AS (
  SELECT ID AS review_id, Movie_Name_CN AS movie_id, Movie_Name_EN AS movie_name_en, Username AS username,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS review_date,
         TRY_CAST(trunc(TRY_CAST(trim(Star, ' ') AS DECIMAL(38,18))) AS INTEGER) AS original_star,
         TRY_CAST(trunc(TRY_CAST(trim("Like", ' ') AS DECIMAL(38,18))) AS INTEGER) AS likes_count,
         CASE WHEN Comment IS NULL OR trim(Comment, ' ') = '' THEN '' ELSE Comment END AS review_text
  FROM review_rows
), valid AS (
  SELECT * FROM clean
  WHERE review_id IS NOT NULL AND trim(review_id, ' ') <> '' AND movie_id IS NOT NULL
    AND trim(movie_id, ' ') <> '' AND trim(review_text, ' ') <> ''
), segmented AS (
  SELECT v.*, list_filter(regexp_extract_all(regexp_replace(review_text, '[^一-龥]', '', 'g'), l.pattern),
                          lambda t: NOT list_contains(l.stops, t)) AS tokens,
         l.pos, l.neg
  FROM valid v, lists l
), scored AS (
  SELECT *, CAST(len(list_filter(tokens, lambda t: list_contains(pos, t)))
                 - len(list_filter(tokens, lambda t: list_contains(neg, t))) AS INTEGER) AS sentiment_score
  FROM segmented
), labelled AS (
  SELECT *, CASE WHEN sentiment_score > 0 THEN 'positive' WHEN sentiment_score < 0 THEN 'negative'
                 ELSE 'neutral' END AS sentiment_label
  FROM scored
)
"""

WORD_LIST_CLEAN_SQL = r"""
SELECT DISTINCT list_name, regexp_replace(line, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS word
FROM word_lists
WHERE regexp_replace(line, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') <> ''
"""

REVIEW_CLEAN_SQL = _REVIEW_SQL_BASE + "SELECT * FROM valid"

REVIEW_SEGMENT_SQL = _REVIEW_SQL_BASE + "SELECT review_id, movie_id, tokens FROM segmented"

MOVIE_SUMMARY_COUNTS_SQL = _REVIEW_SQL_BASE + """
SELECT movie_id, movie_name_en,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_reviews,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_reviews,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_reviews,
       count(*) AS total_reviews,
       avg(sentiment_score) AS avg_sentiment_score_calculated,
       avg(original_star) AS avg_original_star_rating,
       sum(likes_count)::BIGINT AS total_likes
FROM labelled GROUP BY movie_id, movie_name_en
"""

TOP_COMMENTS_SQL = _REVIEW_SQL_BASE + """
SELECT movie_id, sentiment_label, review_id, review_text, likes_count, original_star, sentiment_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, sentiment_label
            ORDER BY likes_count DESC NULLS LAST, review_date DESC NULLS LAST, review_id, review_text) AS rn
  FROM labelled WHERE sentiment_label IN ('positive', 'negative')
) WHERE rn <= 3
"""

SENTIMENT_RATING_REGRESSION_SQL = _REVIEW_SQL_BASE + """
, summary AS (
  SELECT avg(sentiment_score) AS x, avg(original_star) AS y FROM labelled GROUP BY movie_id, movie_name_en
)
SELECT count(*) AS n_points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM summary WHERE y IS NOT NULL
"""

REVIEW_MONTHLY_REPORT_SQL = _REVIEW_SQL_BASE + """
SELECT movie_id, date_trunc('month', review_date)::DATE AS month, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_reviews,
       avg(original_star) AS avg_star, avg(sentiment_score) AS avg_score
FROM labelled WHERE review_date IS NOT NULL GROUP BY movie_id, date_trunc('month', review_date)
"""

WORD_WEIGHT_SENTIMENT_SQL = _REVIEW_SQL_BASE + """
, numbered AS (SELECT *, row_number() OVER () AS n FROM scored),
words AS (SELECT DISTINCT word FROM lex WHERE list_name IN ('positive', 'negative') AND word <> ''),
used AS (SELECT DISTINCT n, original_star, unnest(tokens) AS word FROM numbered),
weights AS (
  SELECT word, coalesce(avg(original_star) - (SELECT avg(original_star) FROM numbered), 0) AS weight
  FROM words LEFT JOIN used USING (word) GROUP BY word
), sums AS (
  SELECT n, sum(weight) AS weighted FROM (SELECT n, unnest(tokens) AS word FROM numbered) JOIN weights USING (word) GROUP BY n
)
SELECT review_id, movie_id, original_star, sentiment_score, round(coalesce(weighted, 0), 6) AS weighted_score
FROM numbered LEFT JOIN sums USING (n)
"""

MOVIE_RECOMMEND_SQL = _REVIEW_SQL_BASE + """
, named AS (SELECT username, movie_id, original_star FROM valid WHERE username IS NOT NULL),
liked AS (SELECT username, movie_id FROM named GROUP BY ALL HAVING avg(original_star) >= 4),
n AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
similar_movies AS (
  SELECT a.movie_id AS one, b.movie_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
  FROM liked a JOIN liked b ON a.username = b.username AND a.movie_id <> b.movie_id
  JOIN n x ON x.movie_id = a.movie_id JOIN n y ON y.movie_id = b.movie_id GROUP BY a.movie_id, b.movie_id
), scores AS (
  SELECT username, other AS movie_id, round(sum(similarity), 6) AS score
  FROM liked JOIN similar_movies ON one = movie_id GROUP BY username, other
)
SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, score
FROM scores ANTI JOIN named USING (username, movie_id) WHERE score > 0
QUALIFY rank <= 5
"""
