"""Session helpers: the shared work folder and sensible local defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory).  On a cluster an unset value is an error: a machine-local
    folder is invisible to the other executors and lost with them.  A local
    session (``local[...]`` master, one machine) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and all executors")
        root = tempfile.mkdtemp(prefix="lexiflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lexiflow/{job}-{uuid.uuid4().hex[:12]}"


def stable_run_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder under the shared root that is the same for every run with ``key``.

    Used by resumable jobs so that a restarted run finds its earlier progress.
    """
    return f"{checkpoint_root(spark)}/lexiflow/{job}-{key}"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the production defaults (AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("lexiflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df, job: str):
    """Write ``df`` under the shared root and read it back: a lineage cut.

    Later plans start from the written table instead of re-analysing (and,
    after a lost executor, re-running) everything that produced it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
