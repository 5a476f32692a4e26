"""Streaming sinks with exactly-once results across restarts.

* ``append_files``: Spark's file sink; its metadata log commits each batch once.
* ``changelog``: for aggregations in update or complete mode.  Each batch's
  rows are written to ``<path>/batch=<id>``, replacing that folder, so a
  replayed batch overwrites itself.  ``read_latest`` keeps, per key, the row
  of the latest batch, which is the current value of an update-mode
  aggregate (or, without keys, the whole latest batch of a complete-mode one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def finish(query: StreamingQuery, timeout: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input and raise its error, if any.

    Only with ``timeout``, in seconds, is a query stopped that takes longer.
    """
    done = query.awaitTermination(timeout) if timeout else query.awaitTermination() is None
    if not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout}s")
    if query.exception() is not None:
        raise query.exception()


def append_files(
    df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (), available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Persist a stream as Parquet files (append mode), optionally partitioned."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def changelog(
    df: DataFrame, path: str, checkpoint: str, output_mode: str = "update", available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Write each batch of an aggregate's changed rows to its own replaceable folder."""
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, path: str, keys: list[str] | None) -> DataFrame:
    """Current rows of a changelog: per key the latest batch's row, or the whole latest batch without keys."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c != "batch"]
    if not keys:
        last = rows.agg(F.max("batch").alias("_last"))
        # ``last`` is a one-row aggregate.
        return rows.join(F.broadcast(last), rows["batch"] == last["_last"]).select(*values)
    newest = F.max_by(F.struct(*[c for c in values if c not in keys]), "batch")
    others = [c for c in values if c not in keys]
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def foreach_rows(df: DataFrame, writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand every row to a caller's writer object with ``open(partition_id, epoch_id)``, ``process(row)`` and ``close(error)``.

    ``open`` returning False skips a partition of an epoch already written,
    which is how a writer makes replays harmless.
    """
    query = df.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def to_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish the ``value`` column (and ``key`` if present) to a Kafka topic; needs the Kafka connector."""
    cols = [c for c in ("key", "value") if c in df.columns]
    return (
        df.select(*[F.col(c).cast("string") for c in cols])
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def show_on_console(df: DataFrame, rows: int = 20) -> StreamingQuery:
    """Print arriving rows, for debugging."""
    return df.writeStream.format("console").option("numRows", rows).option("truncate", False).start()
