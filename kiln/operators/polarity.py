"""A learned review polarity model: per-word weights over the dictionary tokens of a review.

The fixed dictionary gives every positive word +1 and every negative word
-1.  The model learns a weight per dictionary word (plus one for the fixed
score) with a regularised logistic regression in Spark ML, trained where
the data lies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.reviews import (
    MAX_DICTIONARY_WORDS,
    DictionaryTooLarge,
    Lexicon,
    collect_lexicon,
    polarity_score,
    segment,
)

# Regularisation strength; chosen so that learned weights do not chase rare words.
REGULARISATION = 0.1


def polarity_features(reviews: DataFrame, lexicon: Lexicon, text: str = "review_text") -> DataFrame:
    """Add the dictionary tokens of each review and its fixed dictionary score."""
    tokens = segment(F.col(text), lexicon)
    sentiment_words = lexicon.positive + lexicon.negative
    return reviews.withColumns(
        {
            "dict_tokens": F.filter(tokens, lambda t: t.isin(*sentiment_words) if sentiment_words else F.lit(False)),
            "dict_score": polarity_score(tokens, lexicon).cast("double"),
        }
    )


def polarity_features_with_lists(reviews: DataFrame, word_lists: DataFrame, max_words: int = MAX_DICTIONARY_WORDS):
    """``polarity_features`` from the word-list table; joins replace inlining beyond ``max_words``."""
    from kiln.operators import lexicon_joins as lj

    try:
        return polarity_features(reviews, collect_lexicon(word_lists, max_words))
    except DictionaryTooLarge:
        pass

    def only(name: str) -> DataFrame:
        return word_lists.where(F.col("list_name") == name)

    segmented = lj.segment_by_join(lj.with_review_ids(reviews), "review_text", word_lists, only("stop"))
    scored = lj.score_by_join(segmented, only("positive"), only("negative"))
    sentiment_words = only("positive").unionByName(only("negative")).select("word").distinct()
    kept = (
        scored.select("_rid", F.posexplode("tokens").alias("_pos", "word"))
        .join(sentiment_words, "word", "left_semi")
        .groupBy("_rid")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_kept"))
    )
    return (
        scored.join(kept, "_rid", "left")
        .withColumns(
            {
                "dict_tokens": F.coalesce(F.transform("_kept", lambda x: x["word"]), F.array().cast("array<string>")),
                "dict_score": F.col("sentiment_score").cast("double"),
            }
        )
        .drop("_rid", "_kept", "tokens", "sentiment_score")
    )


def fit_polarity_model(examples: DataFrame, label: str = "label") -> PipelineModel:
    """Fit a weight for every word of the featurised examples (``polarity_features`` output with a 0/1 label)."""
    words = examples.select(F.explode("dict_tokens").alias("word")).agg(F.count_distinct("word")).first()[0]
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="dict_tokens", outputCol="_counts", vocabSize=max(words, 1)),
            VectorAssembler(inputCols=["_counts", "dict_score"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=label, regParam=REGULARISATION, maxIter=200),
        ]
    )
    return pipeline.fit(examples)


def predict_polarity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability_favourable``, the predicted chance of label 1."""
    scored = model.transform(rows)
    return scored.withColumn("probability_favourable", vector_to_array(F.col("probability"))[1]).drop(
        "_counts", "_features", "rawPrediction", "probability", "prediction"
    )
