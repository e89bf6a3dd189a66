"""Session settings the jobs rely on, and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct and scalable results. Times are stored and reported
# in UTC; adaptive execution re-plans joins and splits skewed shuffle partitions at runtime.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make sure adaptive execution is on."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints go below it so that any executor can read
    them back after a failure. Only a local-mode session without that setting gets a
    private folder of its own (tests and one-machine runs).
    """
    directory = _configured_checkpoint_dir(spark)
    if directory:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(directory)
        return directory.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    directory = tempfile.mkdtemp(prefix="bucketscope-")
    spark.sparkContext.setCheckpointDir(directory)
    return directory


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
