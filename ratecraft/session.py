"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables, models or streaming checkpoints put them under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
must be shared storage.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "ratecraft", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured for the rating jobs (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    A local session with neither gets a new temporary folder; a cluster
    session with neither is refused, since task-local folders are not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecraft-"))
        current = sc.getCheckpointDir()
    return current


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of job ``name``."""
    return os.path.join(work_dir(spark), "ratecraft", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df, name: str, path: str | None = None):
    """Write ``df`` once to ``path`` (default: a new run folder) and read it back.

    For an intermediate result that a job reads several times, such as the
    kept similarity graph: later reads scan a compact table instead of
    recomputing it, and lineage is cut there.
    """
    spark = df.sparkSession
    path = path or run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
