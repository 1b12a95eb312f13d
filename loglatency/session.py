"""Session settings the jobs rely on, and where they keep their work files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs:
# * UTC, so that "the second" and "the day" of a timestamp are UTC ones;
# * repeated JSON keys are accepted and the last one wins;
# * adaptive execution re-plans shuffles (partition coalescing, skew splits);
# * stream state lives in RocksDB (off-heap), so window and per-record state
#   can grow past executor memory, each micro-batch checkpoints only the
#   changes to it (changelog checkpointing), and updates skip the extra read
#   that keeping a total row count would cost.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to ``spark``.

    Listing many files at once (a folder micro-batch, a wide glob) runs as a
    Spark job with one task per file by default; it is capped at the
    cluster's core count so thousands of small files do not become thousands
    of tiny tasks.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(spark.sparkContext.defaultParallelism))
    return spark


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming jobs started without an explicit location keep their checkpoint
    and output under this folder.  It comes from ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``), else from the session's default
    streaming checkpoint location; a machine-local temporary folder is never
    used, since executors on other machines could not see it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{shared_work_root(spark)}/{name}-{uuid.uuid4().hex}"
