"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "churnlake") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster profile.

    AQE is on so that join strategies, partition coalescing and skew-join
    splitting are decided from runtime sizes; the session time zone is UTC
    so that dates and timestamps never shift.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CHURNLAKE_DRIVER_MEMORY", "16g"))
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and intermediate tables.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
    when it is unset and the session runs in local mode is a private folder
    created (as in tests); on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="churnlake-work-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.removeprefix("file:")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, for tables a job writes itself."""
    return os.path.join(work_dir(spark), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster reads (Hadoop API)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
