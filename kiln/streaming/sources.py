"""Streaming sources: tables and folders of landed files, Kafka topics, and a rolling file collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table, stream_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` of ``folder`` as a stream of its files (schema taken from the table)."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, name))


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``; new or rotated files are picked up on each trigger."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", max_per_trigger: int | None = None
) -> DataFrame:
    """String messages of a Kafka topic as (log_partition, log_offset, arrival, topic, value).

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.load().select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrival"),
        "topic",
        F.col("value").cast("string").alias("value"),
    )


def roll_into_files(messages: DataFrame, path: str, records_per_file: int, order: list[str], lanes: int | None = None) -> None:
    """Land messages as files of at most ``records_per_file`` rows, in ``order``, like a collector rolling by count.

    Read back with ``maxFilesPerTrigger=1``, each trigger then takes at most
    ``records_per_file`` messages.  With ``lanes``, ranges of messages are dealt to
    folders ``lane=0``, ``lane=1`` and so on, which can be read side by side.
    """
    ranges = messages.repartitionByRange(*order)
    if lanes is None:
        ranges.sortWithinPartitions(*order).write.option("maxRecordsPerFile", records_per_file).parquet(path)
    else:
        dealt = ranges.withColumn("lane", F.spark_partition_id() % lanes).sortWithinPartitions("lane", *order)
        dealt.write.option("maxRecordsPerFile", records_per_file).partitionBy("lane").parquet(path)
