"""Session helpers: a configured SparkSession and the job's working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "clickwise",
                  advisory_partition_bytes: str = "128m") -> SparkSession:
    """A session with the settings every job here relies on.

    Times are compared in UTC, AQE re-plans joins and skewed shuffles at run
    time, and the UI server stays off.  On a cluster, start with many shuffle
    partitions (for 100 TB of input, tens of thousands) and let AQE coalesce
    them towards ``advisory_partition_bytes`` and split skewed ones, so each
    task's shuffle block fits executor memory without spilling.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach).  Only a local-mode session without the setting gets a fresh
    temporary folder, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickwise jobs")
        root = tempfile.mkdtemp(prefix="clickwise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession) -> str:
    """A folder owned by this application run, under the checkpoint root.

    Jobs write their tables, models and exports below it, so a run never
    touches files it did not create.
    """
    key = spark.sparkContext.applicationId
    if key not in _RUN_DIRS:
        _RUN_DIRS[key] = f"{checkpoint_root(spark).rstrip('/')}/clickwise-run-{uuid.uuid4().hex[:12]}"
    return _RUN_DIRS[key]


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`run_dir`."""
    return "/".join([run_dir(spark), *parts])
