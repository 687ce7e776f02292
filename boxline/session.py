"""Session helpers: a configured SparkSession and the job workspace."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "boxline", driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    UTC session time (dates and load timestamps are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow for
    pandas exchange and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, or the checkpoint directory.

    On a cluster this must be configured (a shared file system).  Only a
    local-mode session without one gets a fresh folder of its own, which is
    also registered as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxline-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("no shared folder configured: set spark.checkpoint.dir on the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        base = shared_dir(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir("/".join([base.rstrip("/"), "checkpoints"]))


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs, models, stores and stream checkpoints under the shared folder.

    Nothing is placed in a machine-local temporary folder on a cluster.
    """
    return "/".join([shared_dir(spark).rstrip("/"), "boxline", *parts])
