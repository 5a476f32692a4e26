import glob

from pyspark.sql import functions as F

from kiln.functions.text import clean_text
from kiln.operators import analytics as an
from kiln.operators import warehouse as wh
from kiln.sinks.text import write_kv_text
from kiln.sources.text import scan_key_value_text, scan_text_lines, scan_word_list


def test_text_line_readers_and_kv_writer(spark, scratch):
    with open(f"{scratch}/kv.txt", "w", encoding="utf-8") as f:
        f.write("a\tb\tc\nno-tab\n\tlead\n")
    assert scan_text_lines(spark, f"{scratch}/kv.txt").count() == 3
    got = sorted(tuple(r) for r in scan_key_value_text(spark, f"{scratch}/kv.txt").collect())
    assert got == [("", "lead"), ("a", "b\tc"), ("no-tab", "")]
    counts = spark.createDataFrame([("x", 2), ("y", 10)], "word string, count long")
    write_kv_text(counts, "word", "count", f"{scratch}/out")
    lines = sorted(x for f in glob.glob(f"{scratch}/out/part-*") for x in open(f, encoding="utf-8").read().splitlines())
    assert lines == ["x\t2", "y\t10"]


def test_word_list_file(spark, scratch):
    with open(f"{scratch}/pos.txt", "w", encoding="utf-8") as f:
        f.write(" 好看\n\n精彩\t\n　好看\n  \n")
    got = sorted(r.word for r in scan_word_list(spark, f"{scratch}/pos.txt", "positive").collect())
    assert got == ["好看", "精彩"]


def test_clean_text_rule(spark):
    df = spark.createDataFrame([("  Don't--STOP  café 42 ",), ("K",)], "t string")
    assert [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()] == ["don t stop caf 42", ""]


def test_sorting_grouping_and_table_helpers(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("b", 1), ("10", 0), ("2", 0)], "k string, v long")
    assert [r.k for r in an.sort_by_key(df, "k").collect()] == ["10", "2", "a", "b", "b"]
    assert {r.k: r["values"] for r in an.group_values(df, "k", "v").collect()}["b"] == [1, 2]
    wh.register_temporary(df, "kiln_tmp_view")
    assert spark.sql("SELECT count(*) FROM kiln_tmp_view").first()[0] == 5
    wh.create_database(spark, "kiln_overwrite_test", f"{scratch}/db")
    wh.overwrite_table(df, "kiln_overwrite_test.t")
    wh.overwrite_table(df.where("v > 1"), "kiln_overwrite_test.t")
    assert spark.table("kiln_overwrite_test.t").count() == 2
    spark.sql("DROP DATABASE kiln_overwrite_test CASCADE")


def test_broadcast_only_below_the_bound(spark):
    from kiln.operators.joins import broadcast_if_small

    small = spark.range(10)
    big = spark.range(100)

    def plan(df):
        return spark.range(1000).join(df, "id")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(broadcast_if_small(small, 50)).lower()
    assert "broadcast" not in plan(broadcast_if_small(big, 50)).lower()


def test_rerun_replaces_published_folders(spark, scratch):
    from kiln.sinks.text import read_letter_shards, write_delimited, write_letter_shards

    first = spark.createDataFrame([(0, "apple", 3), (1, "bee", 1)], "shard int, word string, count long")
    second = spark.createDataFrame([(25, "zoo", 2)], "shard int, word string, count long")
    write_letter_shards(first, f"{scratch}/shards")
    write_letter_shards(second, f"{scratch}/shards")
    assert [tuple(r) for r in read_letter_shards(spark, f"{scratch}/shards").collect()] == [(25, "zoo", 2)]
    rows = spark.createDataFrame([(1, None, 20)], "id long, name string, age int")
    write_delimited(rows, f"{scratch}/export")
    write_delimited(rows.withColumn("id", F.lit(2).cast("long")), f"{scratch}/export")
    lines = [x for f in glob.glob(f"{scratch}/export/part-*") for x in open(f, encoding="utf-8").read().splitlines()]
    assert lines == ["2-\\N-20"]


def test_table_streams_from_a_file_or_a_directory(spark, scratch, small):
    from kiln.streaming.sinks import append_files, finish
    from kiln.streaming.sources import stream_table

    spark.read.parquet(f"{small}/province_areas.parquet").repartition(3).write.parquet(f"{scratch}/data/province_areas.parquet")
    for folder in (small, f"{scratch}/data"):
        out = f"{scratch}/out-{abs(hash(folder))}"
        finish(append_files(stream_table(spark, folder, "province_areas"), out, f"{out}-ckpt"))
        assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/province_areas.parquet").count()


def test_package_is_shipped_once(spark):
    from kiln.runtime import ship_package

    ship_package(spark)
    ship_package(spark)
    shipped = [f for f in spark.sparkContext.getConf().get("spark.submit.pyFiles", "").split(",") if "kiln-" in f]
    assert spark.sparkContext._kiln_package_shipped and len(shipped) <= 1
    df = spark.createDataFrame([("a b",)], "line string")
    from kiln.operators.udfs import map_reduce
    from kiln.plans.caller import add, words_with_one

    assert {tuple(r) for r in map_reduce(df, words_with_one, add, "line").collect()} == {("a", 1), ("b", 1)}
