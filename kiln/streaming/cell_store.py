"""A cell store that a stream adds to in batches and that merges turn into snapshots.

Every batch and every snapshot is a folder of its own, written once and never
changed.  Its name holds the number of the last batch in it, and Spark's success
mark, written last, makes it count.  The store is the newest snapshot and the
batches after it, so a reader that lists the folders once sees either the batches
or the snapshot that replaced them.  A write or merge that is stopped leaves a folder
that nobody reads, and its repetition makes a new one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DONE = "_SUCCESS"


class CellStore:
    """Cells in ``path``, one row per ``key``, of which the one written last counts.  ``schema`` is that of the batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "row_key"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = f"{schema}, batch LONG"
        self._made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._to_path = jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self) -> tuple[int, list[str]]:
        """The last batch of the newest snapshot (-1 without one), and the folders that make up the store."""
        if not self._files.exists(self._to_path(self.path)):
            return -1, []
        names = sorted(s.getPath().getName() for s in self._files.listStatus(self._to_path(self.path)))

        def finished(name: str) -> bool:
            return self._files.exists(self._to_path(f"{self.path}/{name}/{_DONE}"))

        snapshot = next((n for n in reversed(names) if n.startswith("snapshot") and finished(n)), None)
        last = int(snapshot.split("-")[1]) if snapshot else -1
        # A batch that was written twice, after a restart, holds the same cells twice; one is enough.
        batches = {int(n.split("-")[1]): n for n in names if n.startswith("batch") and int(n.split("-")[1]) > last and finished(n)}
        return last, [snapshot] * bool(snapshot) + [batches[b] for b in sorted(batches)]

    def _write(self, cells: DataFrame, kind: str, last: int) -> None:
        name = f"{kind}-{last:012d}-{uuid.uuid4().hex[:12]}"
        cells.write.parquet(f"{self.path}/{name}")
        self._made.add(name)

    def add(self, cells: DataFrame, batch: int) -> None:
        """Store the cells of one batch of a stream; for ``foreachBatch``."""
        self._write(cells.withColumn("batch", F.lit(batch).cast("long")), "batch", batch)

    def _read(self, folders: list[str]) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.path}/{f}") for f in folders]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        others = [c for c in parts[0].columns if c not in (self.key, "batch")]
        newest = F.max(F.struct("batch", *others)).alias("_cell")
        return reduce(DataFrame.unionByName, parts).groupBy(self.key).agg(newest).select(self.key, "_cell.*")

    def read(self) -> DataFrame:
        """The cells at the time of the call, one row per key."""
        return self._read(self._folders()[1]).drop("batch")

    def merge(self) -> bool:
        """Turn all batches so far into one snapshot; without new ones nothing changes.

        Batches that arrive meanwhile are added to the new snapshot.  One merge may
        run at a time.
        """
        _, folders = self._folders()
        batches = [f for f in folders if f.startswith("batch")]
        if not batches:
            return False
        self._write(self._read(folders), "snapshot", int(batches[-1].split("-")[1]))
        return True

    def remove_replaced(self, before: int | None = None) -> int:
        """Delete the folders made by this object that end before batch ``before`` and are no longer part of the store.

        Call it with the last batch of a snapshot whose earlier readers have all
        finished; without it, the newest snapshot is taken.  Folders of other runs stay.
        """
        last, current = self._folders()
        limit = last if before is None else min(before, last)
        old = [n for n in self._made if n not in current and int(n.split("-")[1]) <= limit]
        for name in old:
            self._files.delete(self._to_path(f"{self.path}/{name}"), True)
            self._made.remove(name)
        return len(old)
