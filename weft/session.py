"""Session construction and the shared output folder of a job run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Conf key naming the shared folder (reachable from every executor) under
# which jobs write their outputs and streaming checkpoints.
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "weft",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured the way the jobs expect.

    Adaptive execution stays on so that joins switch to broadcast at run time
    when a side turns out small, skewed shuffle partitions are split, and
    small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpointed intermediate rows are deleted by Spark once nothing
        # refers to them, so long sessions do not accumulate them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (seen ids, running totals) grows with the keys;
        # RocksDB keeps it on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs and checkpoints, read from the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).
    Only a local-mode session without the setting gets a fresh private
    folder, which is then recorded as its checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="weft-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
