"""Batch analyses of recorded Kafka records and consumer positions.

Records carry Kafka's columns: topic, partition, offset, timestamp,
timestamp_type, key, value. A redelivered record repeats a (topic, partition,
offset) with identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.ordering import running_max, spread_in_order
from ..sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]
# Offsets are unique within a partition, so a block of 2**14 offsets holds at
# most 16,384 records and a super-block at most 16,384 blocks. The running
# maximum is carried through both levels, so no window ever sees more than
# 16,384 rows, apart from the one row per 2**28 offsets of the top level.
BLOCK_BITS = 14
SUPER_BITS = 14


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once. Copies are identical, so this is
    a whole-row distinct over the selected columns."""
    return records.distinct()


def _earlier(partition: list[str], order: str) -> Window:
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def late_records(records: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than the latest timestamp of a
    smaller offset in the same partition, with the gap in microseconds.

    The maximum over all smaller offsets combines three bounded windows:
    earlier rows of the record's block, earlier blocks of its super-block,
    and earlier super-blocks of its partition.
    """
    part = ["topic", "partition"]
    # Copies cannot change a maximum, so only the records compared with it are made distinct.
    recs = (records.select(*RECORD_KEY, "timestamp")
            .withColumn("block", F.shiftright("offset", BLOCK_BITS))
            .withColumn("super", F.shiftright("offset", BLOCK_BITS + SUPER_BITS)))
    per_block = recs.groupBy(*part, "super", "block").agg(F.max("timestamp").alias("block_max"))
    per_super = per_block.groupBy(*part, "super").agg(F.max("block_max").alias("super_max"))
    carried_super = per_super.select(
        *part, "super", F.max("super_max").over(_earlier(part, "super")).alias("from_supers"))
    carried_block = per_block.select(
        *part, "super", "block",
        F.max("block_max").over(_earlier([*part, "super"], "block")).alias("from_blocks"))
    carried = (carried_block.join(carried_super, [*part, "super"])
               .select(*part, "block", F.greatest("from_supers", "from_blocks").alias("carried_max")))
    within = distinct_records(recs).withColumn(
        "within_max", F.max("timestamp").over(_earlier([*part, "block"], "offset")))
    joined = within.join(carried, [*part, "block"])
    prev_max = F.greatest("within_max", "carried_max")
    return (joined.withColumn("prev_max", prev_max)
            .where(F.col("timestamp") < F.col("prev_max"))
            .select(*RECORD_KEY, "timestamp",
                    (F.unix_micros("prev_max") - F.unix_micros("timestamp")).alias("lateness_us")))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Current position per (group_id, topic, partition): the until_offset of
    the latest commit (ties: the larger offset), even if it moved backwards."""
    latest = F.max(F.struct("committed_at", "until_offset"))
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(latest["until_offset"].alias("committed")))


def partition_ends(records: DataFrame) -> DataFrame:
    """Next offset after the last record of each (topic, partition)."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))


def lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per consumer position: committed offset, partition end and the lag between them."""
    positions = committed_positions(commits)
    joined = positions.join(partition_ends(records), ["topic", "partition"], "left")
    return joined.select("group_id", "topic", "partition", "committed", "end_offset",
                         (F.col("end_offset") - F.col("committed")).alias("lag"))


def start_positions(commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, start) where the group resumes; partitions the
    group never committed are absent and start at their earliest record."""
    return (committed_positions(commits.where(F.col("group_id") == group))
            .select("topic", "partition", F.col("committed").alias("start")))


def audit_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per saved position, the records finished since the position before it, and
    those that a step backwards makes the group read again.

    The positions saved for a partition cut its offsets into stretches. Records
    are counted per stretch, and sums over the stretches then give the number
    of records below any position.
    """
    part = ["topic", "partition"]
    saved = commits.select("group_id", *part, "committed_at", "until_offset").distinct()
    cuts = saved.groupBy(*part).agg(F.sort_array(F.collect_set("until_offset")).alias("cuts"))
    stretch = F.size(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    # Every array holds the positions saved for one partition, and records of other partitions play no part.
    counts = (distinct_records(records.select(*RECORD_KEY)).join(bounded_broadcast(cuts), part)
              .groupBy(*part, stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n")))
    below = (cuts.select(*part, F.posexplode("cuts").alias("stretch", "until_offset"))
             .join(counts, [*part, "stretch"], "left")
             .select(*part, "until_offset", F.coalesce(F.sum("n").over(
                 Window.partitionBy(*part).orderBy("until_offset")), F.lit(0)).alias("below")))
    order = Window.partitionBy("group_id", *part).orderBy("committed_at", "until_offset")
    moved = saved.join(below, [*part, "until_offset"]).select(
        "group_id", *part, "committed_at", "until_offset", F.lag("until_offset").over(order).alias("from_offset"),
        (F.col("below") - F.coalesce(F.lag("below").over(order), F.lit(0))).alias("moved"))
    return moved.select("group_id", *part, "committed_at", "until_offset", "from_offset",
                        F.greatest("moved", F.lit(0)).alias("finished"), F.greatest(-F.col("moved"), F.lit(0)).alias("replayed"))


def trace_retries(records: DataFrame, topic: str, retry_topic: str) -> DataFrame:
    """Each keyed record of ``retry_topic`` with the latest record of ``topic``
    that has its key and is not later; ties go to the greatest partition, then
    offset. The origin's columns are NULL where there is none.

    The latest record before is a running maximum in order of time, so even one
    key that most records share is spread over many tasks.
    """
    keyed = distinct_records(records.where(F.col("key").isNotNull() & F.col("topic").isin(topic, retry_topic))
                             .select(*RECORD_KEY, "timestamp", "key")).withColumn("retry", F.col("topic") == retry_topic)
    order = [F.col(c).asc() for c in ("timestamp", "retry", "partition", "offset")]
    origin = F.when(~F.col("retry"), F.struct("timestamp", "partition", "offset"))
    traced = running_max(spread_in_order(keyed, order, ["key"]), origin, order, ["key"], "origin", own=False)
    return traced.where("retry").select(
        "partition", "offset", F.col("origin.partition").alias("origin_partition"), F.col("origin.offset").alias("origin_offset"),
        (F.unix_micros("timestamp") - F.unix_micros("origin.timestamp")).alias("delay_us"))


# ------------------------------------------------------------------- jobs

def kafka_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records earlier in time than some smaller offset of their partition."""
    return late_records(read_table(spark, root, "kafka_messages"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every consumer group position against the recorded partitions."""
    return lag(read_table(spark, root, "consumer_offsets"),
               read_table(spark, root, "kafka_messages"))


def consumer_commit_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """What each saved consumer position finished, and what a reset repeats."""
    return audit_commits(read_table(spark, root, "consumer_offsets"), read_table(spark, root, "kafka_messages"))


def kafka_retry_trace_job(spark: SparkSession, root: str, topic: str = "wordlines",
                          retry_topic: str = "wordlines-retry") -> DataFrame:
    """Where the keyed records of the retry topic came from, and how much later they were tried again."""
    return trace_retries(read_table(spark, root, "kafka_messages"), topic, retry_topic)
