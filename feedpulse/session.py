"""Spark session settings and the shared working folder used by jobs."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days, adaptive execution with skew handling,
# stream state kept in RocksDB (off-heap, spills to local disk) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedpulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts under it, so on a
    cluster it must be a shared file system and the session must name it.  Only a
    local-mode session (one machine) without a setting gets a fresh scratch folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under :func:`shared_dir`; returns that folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once under ``folder`` and read back: cuts its lineage, survives lost
    executors, and gives Spark the true size for choosing joins."""
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str | None):
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def small_tasks(spark: SparkSession):
    """Let the jobs run in this block read and shuffle at most about 16 MB per task.

    For grouping by nearly unique keys: a task then holds most of its rows in memory, where
    they take up to thirty times the room that they take in compressed files.
    """
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"):
            yield


def state_partitions(spark: SparkSession, requested: int | None = None) -> str:
    """Shuffle partitions for a new stream's state: ``requested`` or the cluster's cores.

    Spark fixes a stream's state partitions when it first starts (they are stored in the
    checkpoint), so this only matters for the first run.
    """
    return str(requested or max(2, spark.sparkContext.defaultParallelism))
