import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kiln.operators import cells as ops
from kiln.plans import cells as plans
from tests.duckdb_compare import assert_matches_sql

FAMILIES = [("StudentInfo", 1), ("ScoreInfo", 3)]
SCHEMA = "seq long, op string, row_key string, family string, qualifier string, ts timestamp, value string"
T0 = dt.datetime(2025, 6, 1)


def fold(changes, limits):
    """Straightforward per-cell stack fold, the definition the window plan must equal."""
    last_delete = {}
    for seq, op, row, *_ in changes:
        if op == "delete_row":
            last_delete[row] = max(seq, last_delete.get(row, -1))
    stacks = {}
    for seq, op, row, fam, qual, ts, value in sorted(changes):
        if op not in ("put", "delete_cell") or fam not in limits or seq < last_delete.get(row, -1):
            continue
        stack = stacks.setdefault((row, fam, qual), [])
        if op == "put":
            stack.append((ts, value, seq))
            del stack[: max(0, len(stack) - limits[fam])]
        elif stack:
            stack.pop()
    return {(r, f, q, len(s) - i, *v) for (r, f, q), s in stacks.items() for i, v in enumerate(s)}


def test_course_example(spark):
    ch = [
        (1, "put", "1", "StudentInfo", "name", T0, "张三"), (2, "put", "1", "StudentInfo", "stu_id", T0, "221"),
        (3, "put", "1", "ScoreInfo", "Chinese", T0, "90"), (4, "put", "1", "ScoreInfo", "math", T0, "100"),
        (5, "put", "2", "StudentInfo", "name", T0, "李四"), (6, "put", "2", "StudentInfo", "stu_id", T0, "222"),
        (7, "put", "2", "ScoreInfo", "Chinese", T0, "88"), (8, "put", "2", "ScoreInfo", "math", T0, "70"),
        (9, "put", "1", "ScoreInfo", "math", T0, "95"), (10, "delete_cell", "2", "ScoreInfo", "Chinese", T0, None),
        (11, "delete_row", "2", None, None, T0, None),
    ]
    snap = ops.resolve_versions(spark.createDataFrame(ch, SCHEMA), spark.createDataFrame(FAMILIES, "family string, max_versions int"))
    current = {(r.row_key, r.qualifier, r.value) for r in ops.current(snap).collect()}
    assert current == {("1", "name", "张三"), ("1", "stu_id", "221"), ("1", "Chinese", "90"), ("1", "math", "95")}


def test_version_retention_and_cell_delete(spark):
    fams = spark.createDataFrame([("stuinfo", 1)], "family string, max_versions int")
    ch = [(1, "put", "1", "stuinfo", "name", T0, "laowang"), (2, "put", "1", "stuinfo", "name", T0, "daming")]
    assert [r.value for r in ops.resolve_versions(spark.createDataFrame(ch, SCHEMA), fams).collect()] == ["daming"]
    fams3 = spark.createDataFrame([("stuinfo", 3)], "family string, max_versions int")
    ch3 = [(3, "put", "1", "stuinfo", "name", T0, "damw")]
    # Retention is final: after a limit of one, only the surviving version is carried into a snapshot.
    first = ops.resolve_versions(spark.createDataFrame(ch, SCHEMA), fams)
    second = ops.resolve_versions(ops.snapshot_as_changes(first).unionByName(spark.createDataFrame(ch3, SCHEMA)), fams3)
    assert [r.value for r in second.orderBy("version").collect()] == ["damw", "daming"]
    dels = [(4, "delete_cell", "1", "stuinfo", "name", T0, None)]
    third = ops.resolve_versions(ops.snapshot_as_changes(second).unionByName(spark.createDataFrame(dels, SCHEMA)), fams3)
    assert [(r.version, r.value) for r in third.collect()] == [(1, "daming")]


@pytest.mark.parametrize("block_size", [1 << 20, 7, 1])
def test_window_plan_equals_fold(spark, block_size):
    rng = random.Random(7)
    limits = {"a": 1, "b": 3, "c": 5}
    ch = []
    for seq in range(1, 1500):
        op = rng.choices(["put", "delete_cell", "delete_row", "merge"], [70, 22, 3, 1])[0]
        row = "1" if rng.random() < 0.3 else str(rng.randint(1, 12))  # row 1 is a hot key
        fam = rng.choice(["a", "b", "c", "A", None]) if op != "delete_row" else None
        ch.append((seq, op, row, fam, rng.choice(["x", "y", None]) if fam else None, T0 + dt.timedelta(seconds=rng.randint(0, 99)),
                   rng.choice(["v1", "v2", None])))
    fams = spark.createDataFrame(list(limits.items()), "family string, max_versions int")
    got = {tuple(r) for r in ops.resolve_versions(spark.createDataFrame(ch, SCHEMA), fams, block_size).collect()}
    assert got == fold(ch, limits)


def test_two_batches_equal_one(spark, small, scratch):
    changes = spark.read.parquet(f"{small}/cell_changes.parquet")
    fams = spark.read.parquet(f"{small}/cell_families.parquet")
    cut = changes.approxQuantile("seq", [0.5], 0.0)[0]
    plans.apply_changes(spark, changes.where(F.col("seq") <= cut), fams, f"{scratch}/s1")
    two = plans.apply_changes(spark, changes.where(F.col("seq") > cut), fams, f"{scratch}/s2", f"{scratch}/s1")
    one = plans.apply_changes(spark, changes, fams, f"{scratch}/all")
    assert two.exceptAll(one).count() == 0 and one.exceptAll(two).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.cells_apply_changes, plans.CELLS_APPLY_CHANGES_SQL),
        (plans.cells_invalid_changes, plans.CELLS_INVALID_CHANGES_SQL),
        (plans.cells_latest, plans.CELLS_LATEST_SQL),
        (plans.cells_retain, plans.CELLS_RETAIN_SQL),
        (plans.cells_versions, plans.CELLS_VERSIONS_SQL),
        (plans.cells_get_rows, plans.CELLS_GET_ROWS_SQL),
        (plans.cells_scan_family, plans.CELLS_SCAN_FAMILY_SQL),
        (plans.cells_scan_limit, plans.CELLS_SCAN_LIMIT_SQL),
        (plans.cells_to_wide, plans.CELLS_TO_WIDE_SQL),
        (plans.cells_put_rows, plans.CELLS_PUT_ROWS_SQL),
    ],
)
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_cell_table_lists_every_family_and_create_repeats(spark, small, scratch):
    fams = spark.read.parquet(f"{small}/cell_families.parquet")
    changes = spark.read.parquet(f"{small}/cell_changes.parquet").where("family = 'info' OR op = 'delete_row'")
    plans.apply_changes(spark, changes, fams, f"{scratch}/snap")
    for _ in range(2):
        plans.create_cell_table(spark, "kiln_cells_test", f"{scratch}/snap", fams)
    parts = {r.partition for r in spark.sql("SHOW PARTITIONS kiln_cells_test").collect()}
    assert parts == {f"family={r.family}" for r in fams.collect()}
    assert spark.table("kiln_cells_test").count() == spark.read.parquet(f"{scratch}/snap").count()
    spark.sql("DROP TABLE kiln_cells_test")


def test_resolution_ignores_partitioning(spark, odd):
    changes = spark.read.parquet(f"{odd}/cell_changes.parquet")
    fams = spark.read.parquet(f"{odd}/cell_families.parquet")
    a = ops.resolve_versions(changes, fams)
    b = ops.resolve_versions(changes.repartition(11, "seq").sortWithinPartitions(F.desc("seq")), fams)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
