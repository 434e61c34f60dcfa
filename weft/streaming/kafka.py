"""Kafka record streams: resumable ingest, offset ledger and de-duplication.

On a cluster the records come from ``weft.sources.kafka.read_records``; any
stream with Kafka's columns works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import utf8_text
from ..operators.joins import bounded_broadcast
from ..operators.totals import read_latest, write_latest
from ..plans.kafka import RECORD_KEY, start_positions
from .common import BATCH, finish, read_batches, start, write_batch


LEDGER_SCHEMA = ("topic string, partition int, from_offset bigint, until_offset bigint, "
                 "batch_id bigint")
VALUES_SCHEMA = "topic string, partition int, offset bigint, value string, batch_id bigint"
COMMITS_SCHEMA = ("group_id string, topic string, partition int, until_offset bigint, "
                  "committed_at timestamp, batch_id bigint")


def decoded_values(records: DataFrame) -> DataFrame:
    """Each record's position and its value decoded as UTF-8 (invalid
    sequences replaced; NULL stays NULL), ready to hand on to any sink."""
    value = F.when(F.col("value").isNotNull(), utf8_text(F.col("value")))
    return records.select(*RECORD_KEY, value.alias("value"))


# Offsets of a partition whose seen ranges are kept in one row of the state.
SEEN_BLOCK = 1 << 20
SEEN_KEY = ["topic", "partition", "block"]
PARTITION_KEY = ["topic", "partition"]


def merged_ranges(pieces: DataFrame) -> DataFrame:
    """The half-open offset ranges of ``pieces`` (SEEN_KEY, from_offset, until_offset) with those that touch or
    overlap made one, as an ordered array ``ranges`` for each key.

    A key's pieces lie in one block of offsets, which bounds the window.
    """
    ordered = Window.partitionBy(*SEEN_KEY).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("from_offset") > reached, F.lit(True)).cast("int")
    return (pieces.withColumn("_weft_begins", begins)
            .withColumn("_weft_range", F.sum("_weft_begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SEEN_KEY, "_weft_range").agg(
                F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
            .groupBy(*SEEN_KEY).agg(F.sort_array(F.collect_list(F.struct("from_offset", "until_offset"))).alias("ranges")))


def write_unseen(records: DataFrame, table: str, seen: str, batch_id: int) -> None:
    """Write the records of a batch whose offsets no earlier batch had to ``table``, each offset once.

    ``seen`` holds the offsets met so far as ranges, a few for a partition
    without gaps however many records it had. Offsets may come in any order.
    """
    spark = records.sparkSession
    keyed = records.dropDuplicates(RECORD_KEY).withColumn("block", F.floor(F.col("offset") / SEEN_BLOCK))
    known = read_latest(spark, seen, SEEN_KEY, ["ranges"], before=batch_id)
    if known is None:
        fresh, pieces = keyed, None
    else:
        pieces = known.join(keyed.select(*SEEN_KEY).distinct(), SEEN_KEY, "left_semi").select(*SEEN_KEY, F.inline("ranges"))
        # Each record meets the last range that begins at or before its offset.
        before = Window.partitionBy(*SEEN_KEY).orderBy("offset", F.col("_weft_until").isNull()).rowsBetween(
            Window.unboundedPreceding, 0)
        marks = pieces.select(*SEEN_KEY, F.col("from_offset").alias("offset"), F.col("until_offset").alias("_weft_until"))
        fresh = (keyed.withColumn("_weft_record", F.lit(True)).unionByName(marks, allowMissingColumns=True)
                 .withColumn("_weft_reached", F.last("_weft_until", ignorenulls=True).over(before))
                 .where(F.col("_weft_record") & F.coalesce(F.col("offset") >= F.col("_weft_reached"), F.lit(True)))
                 .select(*keyed.columns))
    write_batch(fresh.drop("block"), table, batch_id)
    written = read_batches(spark, f"{table}/{BATCH}={batch_id}", "topic string, partition int, offset bigint")
    added = written.select("topic", "partition", F.floor(F.col("offset") / SEEN_BLOCK).alias("block"),
                           F.col("offset").alias("from_offset"), (F.col("offset") + 1).alias("until_offset"))
    write_latest(merged_ranges(added if pieces is None else added.unionByName(pieces)), seen, batch_id, SEEN_KEY)


def dedup_stream(records: DataFrame, table: str, checkpoint: str, once: bool = False,
                 interval: str = "5 seconds") -> StreamingQuery:
    """Each (topic, partition, offset) once in ``table``, even when a copy
    arrives in a later batch; the offsets seen are kept in ``<checkpoint>-seen``."""
    def each(batch, batch_id):
        batch.persist()
        try:
            write_unseen(batch, table, f"{checkpoint}-seen", batch_id)
        finally:
            batch.unpersist()

    return start(records.writeStream.foreachBatch(each), checkpoint, once, interval)


def positions_before(spark: SparkSession, positions: str, batch_id: int) -> DataFrame:
    """Per (topic, partition) the next offset to read when batch ``batch_id`` begins."""
    known = read_latest(spark, positions, PARTITION_KEY, ["position"], before=batch_id)
    return known if known is not None else spark.createDataFrame([], "topic string, partition int, position bigint")


def write_beyond_positions(decoded: DataFrame, values: str, positions: str, batch_id: int) -> DataFrame:
    """Write a batch's records from each partition's position on to ``values`` and move the positions.

    A partition delivers its offsets in order, so whatever lies below its
    position is a copy. ``positions`` keeps one row for each partition. Returns the
    partitions that moved, with the position before (null at the first records),
    the smallest offset read and the position now.
    """
    spark = decoded.sparkSession
    before = positions_before(spark, positions, batch_id)
    fresh = decoded.join(bounded_broadcast(before), PARTITION_KEY, "left").where(
        F.col("position").isNull() | (F.col("offset") >= F.col("position"))).dropDuplicates(RECORD_KEY)
    write_batch(fresh.drop("position"), values, batch_id)
    written = read_batches(spark, f"{values}/{BATCH}={batch_id}", "topic string, partition int, offset bigint")
    moved = written.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("until_offset"))
    write_latest(moved.select(*PARTITION_KEY, F.col("until_offset").alias("position")), positions, batch_id,
                 PARTITION_KEY)
    return moved.join(before, PARTITION_KEY, "left")


def offset_ledger(records: DataFrame, ledger: str, values: str, checkpoint: str, once: bool = False,
                  interval: str = "5 seconds") -> StreamingQuery:
    """Decoded values to ``values`` and, with each batch of them, the offset
    range consumed per (topic, partition) to ``ledger``. ``until_offset`` is one past the last offset received;
    ``from_offset`` is where the partition's previous range ended (its first
    offset received when it has none), so ranges are contiguous and an
    offset gap at a batch boundary stays inside a range, as with Kafka's own
    consumer positions. A replayed batch writes the same rows.
    """
    def each(batch, batch_id):
        moved = write_beyond_positions(batch, values, f"{checkpoint}-positions", batch_id)
        write_batch(moved.select(*PARTITION_KEY, F.coalesce("position", "first_offset").alias("from_offset"), "until_offset"),
                    ledger, batch_id)

    return start(decoded_values(records).writeStream.foreachBatch(each), checkpoint, once, interval)


def resumable_ingest(records: DataFrame, starts: DataFrame, group: str, values: str,
                     commits: str, checkpoint: str, once: bool = False,
                     interval: str = "5 seconds") -> StreamingQuery:
    """Hand on decoded values from each partition's saved position.

    ``starts`` holds (topic, partition, start); partitions without a row are
    read from their first record. After a batch's values are written, the
    next offset of every partition it touched is written to ``commits`` for
    ``group``, in the form that ``start_positions`` reads. Replaying a batch
    rewrites the same rows.
    """
    saved = bounded_broadcast(starts.select(
        F.col("topic").alias("_weft_t"), F.col("partition").alias("_weft_p"), "start"))
    joined = records.join(saved, (F.col("topic") == F.col("_weft_t"))
                          & (F.col("partition") == F.col("_weft_p")), "left")
    wanted = joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))

    def each(batch, batch_id):
        moved = write_beyond_positions(batch, values, f"{checkpoint}-positions", batch_id)
        write_batch(moved.select(F.lit(group).alias("group_id"), *PARTITION_KEY, "until_offset",
                                 F.current_timestamp().alias("committed_at")), commits, batch_id)

    return start(decoded_values(wanted).writeStream.foreachBatch(each), checkpoint, once, interval)


def ingest_run(records: DataFrame, folder: str, run: int, group: str) -> None:
    """Append what ``records`` holds beyond the positions saved in ``folder``.

    Each run has its own checkpoint and its own partition of the values, so
    the saved positions are all that it knows of the runs before.
    """
    saved = start_positions(read_batches(records.sparkSession, f"{folder}/commits", COMMITS_SCHEMA), group)
    finish(resumable_ingest(records, saved.checkpoint(), group, f"{folder}/values/run={run}", f"{folder}/commits/run={run}",
                            f"{folder}/checkpoints/{run}", once=True))


def ingested_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and (topic, partition) with new records: where the run started,
    where it ended and the rows it added."""
    values = read_batches(spark, f"{folder}/values", f"run int, {VALUES_SCHEMA}")
    added = values.groupBy("run", "topic", "partition").agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("messages"))
    saved = F.lag("until_offset").over(Window.partitionBy("topic", "partition").orderBy("run"))
    return added.select("run", "topic", "partition", F.coalesce(saved, "first").alias("from_offset"),
                        "until_offset", "messages")
