"""Kafka sources and sinks (the Spark Kafka connector must be on the classpath).

``read_records`` yields Kafka's columns (topic, partition, offset, timestamp,
timestamp_type, key, value), the same shape the streaming jobs accept from any
other source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_records(spark: SparkSession, servers: str, topics: list[str],
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to ``topics``. ``starting_offsets`` is "latest" (a new
    group sees only new records), "earliest", or the JSON of
    ``offsets_json``; after the first run the checkpoint decides. The query
    fails rather than skip records the brokers no longer hold, unless
    ``fail_on_data_loss`` is False."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def offsets_json(starts: DataFrame, partitions: DataFrame, default: int = -2) -> str:
    """``startingOffsets`` JSON for every (topic, partition) in
    ``partitions``: its row of ``starts`` (topic, partition, start), else
    ``default`` (-2 earliest, -1 latest). Both tables have one row per
    partition, so the collected result is as small as the partition list."""
    rows = (partitions.select("topic", "partition").distinct()
            .join(starts.select("topic", "partition", "start"), ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce(F.col("start"), F.lit(default)).alias("start"))
            .collect())
    spec: dict[str, dict[str, int]] = {}
    for row in rows:
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start"])
    return json.dumps(spec)


def as_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """Unkeyed messages: key NULL, value the UTF-8 bytes of the line."""
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(column), "UTF-8").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) rows to ``topic``; each task produces its rows."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
