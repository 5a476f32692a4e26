import os
import uuid

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kiln.operators import udfs
from kiln.plans import caller, reviews, streams

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_map_reduce_equals_builtin_count(spark, odd):
    got = {(r.word, r["count"]) for r in caller.caller_map_reduce(spark, odd).collect()}
    from kiln.plans.wordcount import corpus_word_counts

    want = {(r.word, r["count"]) for r in corpus_word_counts(spark, odd).collect()}
    assert got == want


def test_scalar_function_with_broadcast_matches_expression(spark, odd):
    got = caller.caller_function_apply(spark, odd)
    vocab = sorted({r.word for r in reviews.word_list_clean(spark, odd).collect()})
    expected = F.array_sort(F.filter(F.array(*[F.lit(w) for w in vocab]), lambda w: F.instr(F.col("Comment"), w) > 0))
    want = got.withColumn("want", F.when(F.col("Comment").isNull(), F.array().cast("array<string>")).otherwise(expected))
    assert want.where(~F.expr("hits <=> want")).count() == 0


def test_table_function_and_group_aggregate(spark):
    df = spark.createDataFrame([(1, "ab"), (2, ""), (3, "c")], "id long, s string")
    rows = udfs.apply_table(df, lambda r: [(ch, i) for i, ch in enumerate(r["s"])], "ch string, pos long", keep=("id",))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a", 0), (1, "b", 1), (3, "c", 0)]
    agg = udfs.aggregate_groups(rows, ["id"], "pos", lambda s: float(s.max()), "double", "top")
    assert sorted(tuple(r) for r in agg.collect()) == [(1, 1.0), (3, 0.0)]


def test_file_inventory_lists_every_file(spark, small):
    got = {os.path.basename(r.path): (r.size_bytes, r.blocks) for r in caller.file_inventory(spark, small).collect()}
    want = {n: (os.path.getsize(f"{small}/{n}"), 1) for n in os.listdir(small) if os.path.getsize(f"{small}/{n}") > 0}
    assert got == want


def test_counts_in_database_equal_batch_counts(spark, small):
    from kiln.plans.logs import daily_action_report

    got = {tuple(r) for r in streams.log_counts_to_database(spark, small).collect()}
    want = {(r.day, r.action, r.events) for r in daily_action_report(spark, small).collect()}
    assert got == want


def test_polarity_model_beats_threshold(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pred = reviews.review_polarity_model(spark, folder)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(pred)
    scored = reviews.scored_reviews(spark, folder).select("review_id", F.col("sentiment_score").cast("double").alias("s"))
    test_rows = pred.join(scored.dropDuplicates(["review_id"]), "review_id")
    dict_auc = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label").evaluate(test_rows)
    assert auc >= 0.80 and auc >= dict_auc - 0.02, (auc, dict_auc)
    assert pred.where("probability < 0 OR probability > 1").count() == 0


def test_caller_function_apply_against_sql(spark, odd):
    from tests.duckdb_compare import assert_matches_sql

    assert_matches_sql(caller.caller_function_apply(spark, odd), caller.CALLER_FUNCTION_APPLY_SQL, odd)


def test_counts_in_database_against_sql(spark, odd):
    from tests.duckdb_compare import assert_matches_sql

    assert_matches_sql(streams.log_counts_to_database(spark, odd), streams.LOG_COUNTS_TO_DATABASE_SQL, odd)
