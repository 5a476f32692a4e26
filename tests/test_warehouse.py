import glob
import os

import pytest
from pyspark.sql import functions as F

from kiln.operators import warehouse as wh
from kiln.plans import warehouse as plans
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.roster_partition_load, plans.ROSTER_PARTITION_LOAD_SQL),
        (plans.roster_partition_scan, plans.ROSTER_PARTITION_SCAN_SQL),
        (plans.roster_bucketed_table, plans.ROSTER_BUCKETED_TABLE_SQL),
        (plans.roster_bucket_sample, plans.ROSTER_BUCKET_SAMPLE_SQL),
        (plans.roster_export_delimited, plans.ROSTER_EXPORT_DELIMITED_SQL),
        (plans.roster_table_describe, plans.ROSTER_TABLE_DESCRIBE_SQL),
        (plans.roster_insert_values, plans.ROSTER_INSERT_VALUES_SQL),
    ],
)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_partition_scan_prunes(spark, small):
    df = plans.roster_partition_scan(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2025-06-03" in plan
    files = {r.f for r in df.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("dt=2025-06-03" in f for f in files)


def test_bucket_files(spark, small):
    df = plans.roster_bucketed_table(spark, small)
    folders = {os.path.dirname(r.f.replace("file:", "")) for r in df.select(F.input_file_name().alias("f")).distinct().collect()}
    for folder in folders:
        assert len(glob.glob(f"{folder}/part-*")) <= 4


def test_external_table_keeps_files_and_refreshes(spark, scratch):
    landing = f"{scratch}/incoming"
    for dt, lines in {"2025-05-29": ["1,zhangsan,21", "2,lisi,25", "3,wangwu,33"],
                      "2025-05-30": ["4,zhaoliu,38", "5,laoyan,36", "6,xiaoqian,12"]}.items():
        os.makedirs(f"{landing}/dt={dt}")
        with open(f"{landing}/dt={dt}/a.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    df = plans.read_external_roster(spark, landing, "kiln_test_external")
    assert df.count() == 6 and df.columns[-1] == "dt"
    with open(f"{landing}/dt=2025-05-30/b.csv", "w", encoding="utf-8") as f:
        f.write("7,laowang,40\n")
    wh.refresh(spark, "kiln_test_external")
    assert plans.parse_roster_lines(spark.table("kiln_test_external")).count() == 7
    spark.sql("DROP TABLE kiln_test_external")
    assert os.path.exists(f"{landing}/dt=2025-05-29/a.csv")


def test_managed_drop_deletes_data(spark, scratch):
    wh.create_database(spark, "kiln_test_db", f"{scratch}/db")
    wh.create_partitioned_table(spark, "kiln_test_db.students", "id INT, name STRING, dt STRING", "dt")
    wh.insert_values(spark, "kiln_test_db.students", [(1, "小明")], ("dt", "2025-05-29"))
    assert spark.table("kiln_test_db.students").count() == 1
    spark.sql("DROP DATABASE kiln_test_db CASCADE")
    assert not glob.glob(f"{scratch}/db/students/dt=*/*.parquet")


def test_sixteen_students_make_four_bucket_files(spark, scratch):
    from kiln.sources.text import scan_delimited

    with open(f"{scratch}/students.txt", "w", encoding="utf-8") as f:
        f.write("".join(f"{1000 + i} ss{i}\n" for i in range(1, 17)))
    students = scan_delimited(spark, f"{scratch}/students.txt", "id INT, name STRING", sep=" ")
    wh.create_database(spark, "kiln_bucket_test", f"{scratch}/db")
    wh.write_bucketed(students, "kiln_bucket_test.students", "id", 4)
    table = spark.table("kiln_bucket_test.students")
    assert table.count() == 16
    files = {r.f for r in table.select(F.input_file_name().alias("f")).distinct().collect()}
    assert len(files) == 4
    spark.sql("DROP DATABASE kiln_bucket_test CASCADE")
