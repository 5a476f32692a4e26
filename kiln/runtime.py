"""Where jobs put their scratch and output data.

Everything a job writes goes below the folder the session names in
``spark.checkpoint.dir``; on a cluster that is a shared file system, so
written tables and checkpoints survive the loss of any executor.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job outputs."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="kiln-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of the job ``name``."""
    return f"{work_dir(spark)}/kiln-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Used where a result is read more than once and must be identical each
    time (for example a range-partitioned sort whose bounds are sampled).
    """
    sc = df.sparkSession.sparkContext
    folder = work_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Functions run in workers (pandas UDFs, map functions, state functions)
    refer to kiln modules by name.  When the work folder is a local path,
    the package is zipped there and handed to ``addPyFile``; on a cluster
    the package is expected to be installed or given with ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_kiln_package_shipped", False):
        return
    folder = work_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        return
    package_root = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(f"{local}/kiln-package", exist_ok=True)
    target = f"{local}/kiln-package/kiln-{uuid.uuid4().hex[:12]}.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for base, _, files in os.walk(package_root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_root)))
    sc.addPyFile(target)
    sc._kiln_package_shipped = True
