"""Review cleaning, dictionary segmentation, sentiment scoring and the per-movie reports.

The three dictionaries are normally small lists.  Up to ``MAX_DICTIONARY_WORDS``
entries they are brought to the driver once and compiled into the plan as
literals: a longest-first trie pattern for segmentation and hashed ``IN``
sets for scoring, so scoring a review is a projection with no join or
shuffle.  Larger dictionaries take the join-based path of
``lexicon_joins`` with the same results (``segment_with_lists``,
``score_with_lists``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.casts import hyphen_date, truncated_int
from kiln.functions.text import HAN_CHARACTERS, keep_han

# Dictionaries above this many entries are joined rather than inlined into the plan.
MAX_DICTIONARY_WORDS = 20_000

REVIEW_COLUMNS = [
    "review_id", "movie_id", "movie_name_en", "username", "review_date", "original_star", "likes_count", "review_text",
]


def normalize_reviews(raw: DataFrame) -> DataFrame:
    """Pick, rename and type the export's columns.

    Bad dates, stars and like counts become null without dropping the row.
    """
    return raw.select(
        F.col("ID").alias("review_id"),
        F.col("Movie_Name_CN").alias("movie_id"),
        F.col("Movie_Name_EN").alias("movie_name_en"),
        F.col("Username").alias("username"),
        hyphen_date(F.col("Date")).alias("review_date"),
        truncated_int(F.col("Star")).alias("original_star"),
        truncated_int(F.col("Like")).alias("likes_count"),
        F.col("Comment").alias("review_text"),
    )


def keep_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose id, movie and text are non-blank after trimming spaces."""
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) > 0)

    return reviews.where(filled("review_id") & filled("movie_id") & filled("review_text"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    return keep_valid_reviews(normalize_reviews(raw))


@dataclass(frozen=True)
class Lexicon:
    """The cleaned dictionaries as plain word lists; ``other`` words only guide the segmentation."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    stop: tuple[str, ...]
    other: tuple[str, ...] = ()

    @property
    def vocabulary(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.positive) | set(self.negative) | set(self.stop) | set(self.other)))

    @property
    def negative_only(self) -> tuple[str, ...]:
        pos = set(self.positive)
        return tuple(w for w in self.negative if w not in pos)


class DictionaryTooLarge(ValueError):
    """The dictionaries exceed the size that is inlined into a plan."""


def collect_lexicon(word_lists: DataFrame, max_words: int = MAX_DICTIONARY_WORDS) -> Lexicon:
    """Bring cleaned (list_name, word) rows to the driver, refusing lists above ``max_words``."""
    rows = word_lists.select("list_name", "word").limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise DictionaryTooLarge(f"dictionaries hold more than {max_words} entries")
    by_list: dict[str, set[str]] = {"positive": set(), "negative": set(), "stop": set(), "other": set()}
    for r in rows:
        by_list[r.list_name if r.list_name in by_list else "other"].add(r.word)
    return Lexicon(**{name: tuple(sorted(words)) for name, words in by_list.items()})


def _quote(word: str) -> str:
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def segmentation_pattern(vocabulary: tuple[str, ...]) -> str:
    """A pattern whose successive matches are the longest dictionary word at each position, else one character.

    The words are laid out as a trie (``好(?:看(?:极了)?)?``): at each position
    the next character selects at most one branch, and greedy optional groups
    with backtracking take the longest word that matches.  The first characters
    are tried in turn, so matching slows down as the dictionary grows.  Words with characters
    outside the kept range can never match and are left out.
    """
    import re

    han_only = re.compile(f"[{HAN_CHARACTERS}]+")
    trie: dict = {}
    for word in {w for w in vocabulary if han_only.fullmatch(w)}:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def branches(node: dict) -> str:
        kids = sorted(k for k in node if k)
        if not kids:
            return ""
        group = "(?:" + "|".join(_quote(k) + branches(node[k]) for k in kids) + ")"
        return group + "?" if "" in node else group

    words = branches(trie)
    return "(?s)(?:" + (words + "|" if words else "") + ".)"


def _member(token: Column, words: tuple[str, ...]) -> Column:
    return token.isin(*words) if words else F.lit(False)


def segment(text: Column, lexicon: Lexicon) -> Column:
    """Dictionary tokens of the Chinese characters of ``text``, stop words removed, repeats kept."""
    pieces = F.regexp_extract_all(keep_han(text), F.lit(segmentation_pattern(lexicon.vocabulary)), 0)
    return F.filter(pieces, lambda t: ~_member(t, lexicon.stop))


def polarity_score(tokens: Column, lexicon: Lexicon) -> Column:
    """Positive tokens minus negative tokens; a word in both lists counts as positive."""
    # One pass: the tokens' expression is evaluated once.
    def add(total: Column, token: Column) -> Column:
        return total + F.when(_member(token, lexicon.positive), 1).when(_member(token, lexicon.negative_only), -1).otherwise(0)

    return F.aggregate(tokens, F.lit(0), add)


def polarity_label(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def segment_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    return reviews.select("review_id", "movie_id", segment(F.col("review_text"), lexicon).alias("tokens"))


def score_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each review with its sentiment_score and sentiment_label (one row per input row)."""
    tokens = segment(F.col("review_text"), lexicon)
    # Explode keeps later filters and labels above the score, so that no text is segmented again for them.
    scored = reviews.select(*REVIEW_COLUMNS, F.explode(F.array(polarity_score(tokens, lexicon))).alias("sentiment_score"))
    return scored.withColumn("sentiment_label", polarity_label(F.col("sentiment_score")))


def stamp_run(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Add the run's timestamp and its ``yyyy-MM-dd`` partition string."""
    ts = F.lit(run_time).cast("timestamp")
    return df.withColumns({"processing_timestamp": ts, "dt": F.date_format(ts, "yyyy-MM-dd")})


def movie_summary(scored: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per (movie_id, movie_name_en): label counts, total, mean score, mean stars, total likes."""
    label = F.col("sentiment_label")
    return scored.groupBy("movie_id", "movie_name_en").agg(
        F.count_if(label == "positive").alias("positive_reviews"),
        F.count_if(label == "negative").alias("negative_reviews"),
        F.count_if(label == "neutral").alias("neutral_reviews"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("sentiment_score").cast("double").alias("avg_sentiment_score_calculated"),
        F.avg("original_star").cast("double").alias("avg_original_star_rating"),
        F.sum("likes_count").cast("long").alias("total_likes"),
        F.lit(run_time).cast("timestamp").alias("last_updated"),
    )


def top_comments(scored: DataFrame, n: int = 3) -> DataFrame:
    """The n most-liked positive and negative reviews per movie.

    ``row_number() <= n`` lets Spark keep only the top n per group before
    and after the shuffle, so a movie with a third of all reviews still
    sends only a few rows per task across the network.
    """
    order = Window.partitionBy("movie_id", "sentiment_label").orderBy(
        F.desc_nulls_last("likes_count"), F.desc_nulls_last("review_date"), F.asc("review_id"), F.asc("review_text")
    )
    return (
        scored.where(F.col("sentiment_label").isin("positive", "negative"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .select("movie_id", "sentiment_label", "review_id", "review_text", "likes_count", "original_star", "sentiment_score")
    )


def rating_regression(summary: DataFrame) -> DataFrame:
    """Least-squares line of mean stars on mean score across movies, and R squared."""
    pts = summary.where(F.col("avg_original_star_rating").isNotNull())
    y, x = F.col("avg_original_star_rating"), F.col("avg_sentiment_score_calculated")
    return pts.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).cast("double").alias("slope"),
        F.regr_intercept(y, x).cast("double").alias("intercept"),
        F.regr_r2(y, x).cast("double").alias("r2"),
    )


def monthly_report(scored: DataFrame) -> DataFrame:
    """Per movie and month of review date: volume, positive reviews, mean stars, mean score."""
    return (
        scored.where(F.col("review_date").isNotNull())
        .groupBy("movie_id", F.trunc("review_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("sentiment_label") == "positive").alias("positive_reviews"),
            F.avg("original_star").cast("double").alias("avg_star"),
            F.avg("sentiment_score").cast("double").alias("avg_score"),
        )
    )


def segment_with_lists(reviews: DataFrame, word_lists: DataFrame, max_words: int = MAX_DICTIONARY_WORDS) -> DataFrame:
    """``reviews`` plus ``tokens``; inline dictionaries when small, joins beyond ``max_words``."""
    from kiln.operators import lexicon_joins as lj

    try:
        lexicon = collect_lexicon(word_lists, max_words)
    except DictionaryTooLarge:
        stop = word_lists.where(F.col("list_name") == "stop")
        return lj.segment_by_join(lj.with_review_ids(reviews), "review_text", word_lists, stop).drop("_rid")
    return reviews.withColumn("tokens", segment(F.col("review_text"), lexicon))


def score_with_lists(reviews: DataFrame, word_lists: DataFrame, max_words: int = MAX_DICTIONARY_WORDS) -> DataFrame:
    """Scored reviews as ``score_reviews``; inline dictionaries when small, joins beyond ``max_words``."""
    from kiln.operators import lexicon_joins as lj

    try:
        lexicon = collect_lexicon(word_lists, max_words)
    except DictionaryTooLarge:
        def only(name: str) -> DataFrame:
            return word_lists.where(F.col("list_name") == name)

        segmented = lj.segment_by_join(lj.with_review_ids(reviews), "review_text", word_lists, only("stop"))
        scored = lj.score_by_join(segmented, only("positive"), only("negative"))
        return scored.select(*REVIEW_COLUMNS, "sentiment_score").withColumn(
            "sentiment_label", polarity_label(F.col("sentiment_score"))
        )
    return score_reviews(reviews, lexicon)
