"""Running streaming queries and writing their batches idempotently."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.totals import write_slot
from ..session import run_dir

BATCH = "batch_id"
# The interval between micro-batches of the long-running jobs.
DEFAULT_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class Locations:
    """Where a streaming job keeps its output and its checkpoint."""

    out: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Locations:
        """New output and checkpoint folders for one run of ``job``."""
        base = run_dir(spark, job)
        return cls(os.path.join(base, "out"), os.path.join(base, "checkpoint"))

    def path(self, name: str) -> str:
        """Path of the output named ``name``."""
        return os.path.join(self.out, name)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``,
    replacing whatever an earlier attempt of the same batch wrote."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the complete state after a micro-batch. Two places take turns, so
    the state before a batch that is replayed is still there."""
    write_slot(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path, batch_id % 2)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` (empty when nothing was written).

    Spark looks the folder up, so any file system that it can write to works.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start(writer, checkpoint: str, once: bool, interval: str = DEFAULT_INTERVAL,
          name: str | None = None) -> StreamingQuery:
    """Start a query: ``once`` processes what is available now and stops,
    otherwise a micro-batch runs every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has worked through its backlog,
    however long that takes; its error is raised here."""
    query.awaitTermination()


def unique_by(stream: DataFrame, keys: list[str], event_time: str | None = None,
              horizon: str | None = None) -> DataFrame:
    """Drop rows whose ``keys`` were seen before, across batches.

    Without ``horizon`` every key ever seen is kept in the state store
    (exact; RocksDB keeps it on disk). With ``horizon`` (e.g. "2 days") a key
    is remembered only until the event-time watermark on ``event_time``
    passes it by that much, which bounds the state when re-sends are known
    to arrive within the horizon.
    """
    if horizon is None:
        return stream.dropDuplicates(keys)
    if event_time is None:
        raise ValueError("a horizon needs an event-time column")
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(keys)
