"""Streaming jobs over the stored tables.

Each job reads its table as a file stream, processes everything available
(``availableNow``) and returns the final content of its output. In
production the same functions in this package run on Kafka or socket
sources with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.totals import read_latest, read_totals, write_latest
from ..plans.iplocation import valid_rules
from ..plans.kafka import partition_ends, start_positions
from ..sources import kafka as kafka_source
from ..sources.kafka import as_messages
from ..sources.tables import read_table, stream_table
from . import access, kafka, visits, words
from .common import Locations, finish, read_batches, start
from .state import count_step, emit_total, fold_by_key, merge_counts

DEFAULT_GROUP = "ingest-a"
DEFAULT_TOPICS = ("wordlines", "wordlines-retry")
# Conf key with the Kafka servers to publish to; without it nothing is sent.
KAFKA_SERVERS_CONF = "weft.kafka.bootstrap.servers"


def _latest_batch(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("batch_id").alias("_weft_last"))
    return df.join(last, F.col("batch_id") == F.col("_weft_last")).drop("_weft_last")


def stream_visit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed visits appended by the streaming ingest (malformed lines quarantined)."""
    loc = Locations.fresh(spark, "visit-ingest")
    finish(visits.ingest(stream_table(spark, root, "visit_log"), loc.path("visits"),
                         loc.path("quarantine"), loc.checkpoint, once=True))
    return read_batches(spark, loc.path("visits"),
                        "visit_id bigint, logged_at timestamp, subject string, teacher string, "
                        "batch_id bigint").select("visit_id", "logged_at", "subject", "teacher")


def stream_teacher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final running (subject, teacher) counts of the visit stream."""
    loc = Locations.fresh(spark, "teacher-counts")
    finish(visits.running_pair_counts(stream_table(spark, root, "visit_log"),
                                      loc.path("totals"), loc.checkpoint, once=True))
    return read_latest(spark, loc.path("totals"), ["subject", "teacher"], ["counts"])


def stream_subject_top_teachers(spark: SparkSession, root: str) -> DataFrame:
    """The report emitted after the last batch of the visit stream."""
    loc = Locations.fresh(spark, "live-report")
    finish(visits.live_report(stream_table(spark, root, "visit_log"), loc.path("reports"),
                              loc.checkpoint, once=True))
    reports = read_batches(spark, loc.path("reports"), visits.REPORT_SCHEMA)
    return _latest_batch(reports).select("subject", "teacher", "counts", "sub_rk", "g_rk")


def stream_access_locate(spark: SparkSession, root: str) -> DataFrame:
    """Located access lines appended by the stream (malformed lines quarantined)."""
    loc = Locations.fresh(spark, "access-locate")
    rules = valid_rules(read_table(spark, root, "ip_rules"))
    finish(access.locate_stream(stream_table(spark, root, "access_log"), rules,
                                loc.path("located"), loc.path("quarantine"), loc.checkpoint,
                                once=True))
    return read_batches(spark, loc.path("located"),
                        "ip string, ip_num bigint, province string, batch_id bigint").select(
        "ip", "ip_num", "province")


def stream_province_hits(spark: SparkSession, root: str) -> DataFrame:
    """Final running hits per province of the access-log stream."""
    loc = Locations.fresh(spark, "province-hits")
    rules = valid_rules(read_table(spark, root, "ip_rules"))
    finish(access.running_province_hits(stream_table(spark, root, "access_log"), rules,
                                        loc.path("totals"), loc.checkpoint, once=True))
    return read_latest(spark, loc.path("totals"), ["province"], ["counts"])


def stream_busy_visitors_job(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """Windows of an hour in which an address sent at least ``limit`` requests."""
    loc = Locations.fresh(spark, "busy-visitors")
    finish(access.busy_visitors(stream_table(spark, root, "access_log"), loc.path("busy"), loc.checkpoint, limit, once=True))
    return read_latest(spark, loc.path("busy"), ["window_start", "ip_num"], ["hits"])


def _records(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "kafka_messages")


def stream_word_totals_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Word totals after upserting every batch's changed words."""
    loc = Locations.fresh(spark, "word-upsert")
    finish(words.changed_totals(words.record_lines(_records(spark, root)),
                                loc.path("totals"), loc.checkpoint, once=True))
    return read_latest(spark, loc.path("totals"), ["word"], ["counts"])


def kafka_running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals re-emitted in full after the last batch."""
    loc = Locations.fresh(spark, "word-running")
    finish(words.running_counts(words.record_lines(_records(spark, root)),
                                loc.path("totals"), loc.checkpoint, once=True))
    snapshots = read_batches(spark, loc.path("totals"), "word string, counts bigint, batch_id bigint")
    return _latest_batch(snapshots).select("word", "counts")


def kafka_word_count_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each micro-batch on its own."""
    loc = Locations.fresh(spark, "word-per-batch")
    finish(words.per_batch_counts(words.record_lines(_records(spark, root)),
                                  loc.path("counts"), loc.checkpoint, once=True))
    return read_batches(spark, loc.path("counts"),
                        "word string, counts bigint, batch_id bigint").select(
        "batch_id", "word", "counts")


def socket_word_count_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch word counts of a line stream. A socket source
    (``weft.sources.socket.read_lines``) feeds the same function; here the
    stored corpus lines arrive as a file stream."""
    loc = Locations.fresh(spark, "socket-words")
    lines = stream_table(spark, root, "corpus_lines").select("value")
    finish(words.per_batch_counts(lines, loc.path("counts"), loc.checkpoint, once=True))
    return read_batches(spark, loc.path("counts"),
                        "word string, counts bigint, batch_id bigint").select(
        "batch_id", "word", "counts")


def word_count_from_latest(records: DataFrame, present: DataFrame) -> DataFrame:
    """Per-batch counts for a new consumer group that starts at the latest
    offsets: of the stream ``records``, those already ``present`` when the
    query starts are skipped, later ones are counted batch by batch."""
    spark = records.sparkSession
    loc = Locations.fresh(spark, "words-from-latest")
    ends = partition_ends(present).select(
        "topic", "partition", F.col("end_offset").alias("start"))
    records = records.join(bounded_broadcast(ends), ["topic", "partition"], "left")
    fresh = records.where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    finish(words.per_batch_counts(words.record_lines(fresh), loc.path("counts"),
                                  loc.checkpoint, once=True, show_rows=None))
    return read_batches(spark, loc.path("counts"),
                        "word string, counts bigint, batch_id bigint").select(
        "batch_id", "word", "counts")


def kafka_word_count_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second window of record time, late records included."""
    loc = Locations.fresh(spark, "word-windows")
    finish(words.windowed_counts(_records(spark, root), loc.path("windows"),
                                 loc.checkpoint, once=True))
    return read_totals(spark, loc.path("windows"), ["window_start", "window_end", "word"]).select(
        "window_start", "window_end", "word", "counts")


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, whichever batch its copies arrived in."""
    loc = Locations.fresh(spark, "dedup")
    finish(kafka.dedup_stream(_records(spark, root), loc.path("records"), loc.checkpoint,
                              once=True))
    return read_batches(spark, loc.path("records"),
                        "topic string, partition int, offset bigint, timestamp timestamp, "
                        "timestamp_type int, key binary, value binary, batch_id bigint").drop("batch_id")


def kafka_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The offset range each micro-batch consumed from each partition."""
    loc = Locations.fresh(spark, "ledger")
    finish(kafka.offset_ledger(_records(spark, root), loc.path("ledger"), loc.path("values"),
                               loc.checkpoint, once=True))
    return read_batches(spark, loc.path("ledger"), kafka.LEDGER_SCHEMA).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset")


def kafka_resumable_ingest(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                           topics: tuple[str, ...] = DEFAULT_TOPICS) -> DataFrame:
    """Decoded values read from each partition's saved position for ``group``."""
    loc = Locations.fresh(spark, "resumable-ingest")
    starts = start_positions(read_table(spark, root, "consumer_offsets"), group)
    records = _records(spark, root).where(F.col("topic").isin(list(topics)))
    finish(kafka.resumable_ingest(records, starts, group, loc.path("values"),
                                  loc.path("commits"), loc.checkpoint, once=True))
    return read_batches(spark, loc.path("values"), kafka.VALUES_SCHEMA).select("topic", "partition", "offset", "value")


def kafka_publish_lines(spark: SparkSession, root: str, topic: str = "wordlines") -> DataFrame:
    """Every corpus line as an unkeyed UTF-8 message. The messages are sent
    when ``weft.kafka.bootstrap.servers`` is configured."""
    messages = as_messages(read_table(spark, root, "corpus_lines"))
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        kafka_source.publish(messages, servers, topic)
    return messages


def stream_word_totals_fold(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals kept by a user fold over per-word streaming state;
    each batch upserts the words it changed."""
    loc = Locations.fresh(spark, "word-fold")
    tokens = words.line_words(words.record_lines(_records(spark, root)))
    folded = fold_by_key(tokens, ["word"], count_step, merge_counts, emit_total,
                         "word string, counts bigint", "total bigint")
    table = loc.path("totals")

    def each(batch, batch_id):
        write_latest(batch, table, batch_id, ["word"])

    finish(start(folded.writeStream.outputMode("update").foreachBatch(each), loc.checkpoint, True))
    return read_latest(spark, table, ["word"], ["counts"])
