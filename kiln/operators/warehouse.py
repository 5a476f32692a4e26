"""Warehouse tables on Spark's own catalog: managed, external, partitioned and bucketed.

All statements are plain Spark SQL data-source DDL, so they run with or
without Hive support.  Table names may be qualified with a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def create_partitioned_table(
    spark: SparkSession, table: str, columns: str, partition: str, fmt: str = "parquet", location: str | None = None
) -> None:
    """Create ``table`` (``columns`` as DDL, ``partition`` among them) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {fmt} PARTITIONED BY ({partition}){where}")


def load_partitions(df: DataFrame, table: str) -> None:
    """Append rows to ``table`` by column position; each row lands in the partition its values name."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table)


def scan_partition(spark: SparkSession, table: str, column: str, value: str) -> DataFrame:
    """Rows of one partition; the equality on the partition column prunes the other folders."""
    return spark.table(table).where(F.col(column) == F.lit(value))


def partition_values(spark: SparkSession, table: str) -> list[str]:
    """The values of the one partition column of ``table`` in order, from the catalog: no file is opened."""
    return sorted(r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def write_bucketed(df: DataFrame, table: str, column: str, buckets: int, partition: str | None = None) -> None:
    """Save ``df`` as ``table`` hashed into ``buckets`` files on ``column`` (per partition, if any).

    Repartitioning with the same hash as the bucketing first gives each task
    exactly one bucket, so every written partition gets at most ``buckets`` files.
    """
    writer = df.repartition(buckets, column).write.mode("overwrite").format("parquet").bucketBy(buckets, column)
    if partition:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(table)


def bucket_sample(df: DataFrame, column: str, bucket: int, buckets: int) -> DataFrame:
    """Rows whose non-null ``column`` is in ``bucket`` under ``column mod buckets`` taken non-negative.

    Plain modulo, unlike Spark's internal bucket hash, gives the same sample on any engine.
    """
    return df.where(F.col(column).isNotNull() & (F.pmod(F.col(column), F.lit(buckets)) == bucket))


def create_external_text_table(spark: SparkSession, table: str, location: str, partition: str) -> None:
    """A table over text files already in ``location/<partition>=<value>/``; dropping it keeps them.

    Only ``\\n`` ends a line, so a carriage return stays part of its line.
    """
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (line STRING, {partition} STRING)
            USING text OPTIONS (lineSep '\\n') PARTITIONED BY ({partition}) LOCATION '{location}'"""
    )
    spark.catalog.recoverPartitions(table)


def refresh(spark: SparkSession, table: str) -> None:
    """See files added to existing partitions or new partition folders since the last read."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of ``table`` in order: position, name, lower-case SQL type, whether it partitions."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType.lower(), bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING, is_partition BOOLEAN")


def insert_values(spark: SparkSession, table: str, rows: list[tuple], partition: tuple[str, str]) -> None:
    """Append literal rows into one partition (created if missing); repeated rows are kept."""
    def literal(v) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return str(v)

    values = ", ".join("(" + ", ".join(literal(v) for v in r) + ")" for r in rows)
    col, val = partition
    spark.sql(f"INSERT INTO {table} PARTITION ({col} = {literal(val)}) VALUES {values}")


def load_files(spark: SparkSession, table: str, path: str, sep: str = ",") -> None:
    """Append delimited files to ``table`` with its own column types; the source files stay in place."""
    from kiln.sources.text import scan_delimited

    schema = spark.table(table).schema
    load_partitions(scan_delimited(spark, path, schema, sep), table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` (definition and data) with ``df``."""
    df.write.mode("overwrite").saveAsTable(table)


def register_temporary(df: DataFrame, name: str) -> None:
    """A session-scoped name for an intermediate result; nothing is written."""
    df.createOrReplaceTempView(name)
