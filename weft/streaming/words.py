"""Word counts over streams of lines or Kafka records.

Three kinds of count:
* per batch: each micro-batch is counted on its own, nothing carries over;
* running: the totals of every word seen so far, kept in the query's state;
* per event-time window: counts per 5-second window of record time, added up
  batch by batch so that a late record still lands in its own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import tokens, utf8_text
from ..operators.totals import add_counts, write_latest
from .common import start, write_batch, write_snapshot


def record_lines(records: DataFrame) -> DataFrame:
    """Kafka records as text lines (column ``value``): UTF-8 decoded with
    invalid sequences replaced; NULL values (tombstones) give no line."""
    return records.where(F.col("value").isNotNull()).select(
        "timestamp", utf8_text(F.col("value")).alias("value"))


def line_words(lines: DataFrame, column: str = "value") -> DataFrame:
    return lines.select(F.explode(tokens(F.col(column))).alias("word"))


def per_batch_counts(lines: DataFrame, path: str, checkpoint: str, once: bool = False,
                     show_rows: int | None = 10, interval: str = "5 seconds") -> StreamingQuery:
    """Counts per (batch_id, word) of each micro-batch on its own, written
    to ``path``; the first ``show_rows`` rows of each batch are printed."""
    words = line_words(lines)

    def each(batch, batch_id):
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
        write_batch(counts, path, batch_id)
        if show_rows:
            spark = batch.sparkSession
            written = spark.read.parquet(path).where(F.col("batch_id") == batch_id)
            written.select("batch_id", "word", "counts").show(show_rows, truncate=False)

    return start(words.writeStream.foreachBatch(each), checkpoint, once, interval)


def running_counts(lines: DataFrame, path: str, checkpoint: str, once: bool = False,
                   interval: str = "5 seconds") -> StreamingQuery:
    """Cumulative counts of every word seen so far, re-emitted in full after
    each batch (complete mode) to ``path``, which keeps the last two batches'
    totals. The totals live in the checkpointed state, so a restart resumes them."""
    counts = line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    def each(batch, batch_id):
        write_snapshot(batch, path, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each)
    return start(writer, checkpoint, once, interval)


def changed_totals(lines: DataFrame, table: str, checkpoint: str, once: bool = False,
                   interval: str = "5 seconds") -> StreamingQuery:
    """Running totals where each batch emits only the words it changed
    (update mode); the rows are upserted by word into ``table``, read back
    with ``weft.operators.totals.read_latest``."""
    counts = line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    def each(batch, batch_id):
        write_latest(batch, table, batch_id, ["word"])

    writer = counts.writeStream.outputMode("update").foreachBatch(each)
    return start(writer, checkpoint, once, interval)


def windowed_counts(records: DataFrame, table: str, checkpoint: str, once: bool = False,
                    window: str = "5 seconds", interval: str = "5 seconds") -> StreamingQuery:
    """Counts per (event-time window, word). Each batch adds its own counts
    to the stored totals, so no window is ever closed and a late record is
    counted in its window whenever it arrives (read with
    ``weft.operators.totals.read_totals``)."""
    lines = record_lines(records)
    words = lines.select(F.window("timestamp", window).alias("w"),
                         F.explode(tokens(F.col("value"))).alias("word"))

    def each(batch, batch_id):
        counts = batch.groupBy(F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), "word").agg(
            F.count(F.lit(1)).alias("counts"))
        add_counts(counts, table, batch_id)

    return start(words.writeStream.foreachBatch(each), checkpoint, once, interval)
