import glob
import os

import pytest
from pyspark.sql import functions as F

from kiln.operators.words import keywords, line_byte_offsets, tokenize_words, with_letter_shard, word_count
from kiln.plans import wordcount as wc
from tests.duckdb_compare import assert_matches_sql


def test_three_lines_count_and_shard(spark):
    lines = spark.createDataFrame([("Hello Hadoop",), ("I am a big data learner",), ("this is so amazing",)], "line string")
    got = {(r.shard, r.word, r["count"]) for r in with_letter_shard(word_count(tokenize_words(lines, "line"))).collect()}
    assert len(got) == 12
    assert (0, "amazing", 1) in got and (7, "hello", 1) in got and (19, "this", 1) in got and (11, "learner", 1) in got


def test_token_rules(spark):
    lines = spark.createDataFrame(
        [("Don't café 42 zoo ZOO",), (None,), ("",), ("?!--",), ("Kelvin İs",)], "line string"
    )
    got = {(r.word, r["count"], r.shard) for r in with_letter_shard(word_count(tokenize_words(lines, "line"))).collect()}
    assert got == {("don", 1, 3), ("t", 1, 19), ("caf", 1, 2), ("42", 1, 25), ("zoo", 2, 25), ("elvin", 1, 4), ("s", 1, 18)}


def test_line_offsets_count_bytes(spark):
    lines = spark.createDataFrame(
        [("a", 1, "Hello Hadoop"), ("a", 2, "I am a big data learner"), ("a", 3, "this is so amazing"), ("b", 1, "é"), ("b", 2, "x")],
        "path string, line_no long, line string",
    )
    got = {(r.path, r.line_no, r.offset, r.line_bytes) for r in line_byte_offsets(lines, block_lines=2).collect()}
    assert got == {("a", 1, 0, 12), ("a", 2, 13, 23), ("a", 3, 37, 18), ("b", 1, 0, 2), ("b", 2, 3, 1)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (wc.word_count_job, wc.WORD_COUNT_SQL),
        (wc.word_count_ranked_job, wc.WORD_COUNT_RANKED_SQL),
        (wc.word_count_by_length, wc.WORD_COUNT_BY_LENGTH_SQL),
        (wc.inverted_index, wc.INVERTED_INDEX_SQL),
        (wc.line_byte_offsets, wc.LINE_BYTE_OFFSETS_SQL),
    ],
)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_shards_are_sorted_files(spark, small):
    df = wc.word_count_job(spark, small)
    files = df.select(F.input_file_name().alias("f")).distinct().collect()
    assert files
    for folder in {os.path.dirname(r.f.replace("file:", "")) for r in files}:
        words = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            words += [line.split("\t")[0] for line in open(part, encoding="utf-8").read().splitlines()]
        assert words == sorted(words, key=lambda w: w.encode())


def test_ranked_lines_are_in_rank_order_across_files(spark, small, scratch):
    # Keep several sorted partitions (and so several files) at this small size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = wc.publish_ranked_counts(wc.corpus_word_counts(spark, small), f"{scratch}/ranked")
        want = [f"('{r.word}', {r['count']})" for r in ranked.orderBy("rank").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{scratch}/ranked/part-*"))
    got = [line for part in parts for line in open(part, encoding="utf-8").read().splitlines()]
    assert len(parts) > 1 and got == want


def test_counts_sum_to_tokens_and_ignore_partitioning(spark, odd):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet").select("line")
    counts = word_count(tokenize_words(lines, "line"))
    tokens = tokenize_words(lines, "line").count()
    assert counts.agg(F.sum("count")).first()[0] == tokens
    shuffled = word_count(tokenize_words(lines.repartition(7), "line"))
    assert counts.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(counts).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_file_keywords_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(wc.file_keywords_job(spark, folder), wc.FILE_KEYWORDS_SQL, folder)


def test_file_keywords_by_hand(spark):
    lines = [("a", "The cat, the Cat"), ("a", "dog"), ("b", "the dog"), ("b", None), ("c", "the"), ("d", "...")]
    got = keywords(spark.createDataFrame(lines, "path string, line string"), "path", "line").orderBy("path", "rank").collect()
    # Three files have words: ln(3/1) = 1.098612 and ln(3/2) = 0.405465.
    assert [tuple(r) for r in got] == [("a", 1, "cat", 2, 2.197225), ("a", 2, "dog", 1, 0.405465), ("b", 1, "dog", 1, 0.405465)]
