"""Session helpers: building a session for scripts and tests, and locating the
shared folder that iterative jobs cut their lineage into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "graphloom",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    ``checkpoint_dir`` is applied only when the cluster names none in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and shared_checkpoint_dir(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Iterative operators need it to cut lineage reliably, so by
    default a missing setting is an error rather than a silent fallback to a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder "
            "to checkpoint into (set it on the cluster or the session)")
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder, for
    jobs that must write intermediate or output tables."""
    root = shared_checkpoint_dir(spark).rstrip("/")
    return f"{root}/graphloom-work/{name}-{uuid.uuid4().hex[:12]}"
