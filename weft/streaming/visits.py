"""Visit-log streams: typed ingest, running pair counts and a live report.

A visit_id re-sent in a later batch is recognised through the query's
de-duplication state, so it is neither written nor counted twice, also
across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ranking import top_n_per_group
from ..operators.totals import write_latest
from ..plans.visits import by_count, pair_counts, ranking_report, tag_visits, visit_rows
from ..session import shared_root
from .common import BATCH, finish, read_batches, start, unique_by, write_batch


def ingest(log: DataFrame, table: str, quarantine: str, checkpoint: str,
           once: bool = False, interval: str = "5 seconds",
           horizon: str | None = None) -> StreamingQuery:
    """Append typed visits to ``table`` and malformed lines to ``quarantine``;
    each visit_id is written once (see ``unique_by`` for ``horizon``)."""
    tagged = unique_by(tag_visits(log), ["visit_id"], "logged_at", horizon)

    def each(batch, batch_id):
        batch.persist()
        try:
            write_batch(batch.where(F.col("status") == "ok")
                        .select("visit_id", "logged_at", "subject", "teacher"), table, batch_id)
            write_batch(batch.where(F.col("status") == "quarantine")
                        .select("visit_id", "logged_at", "line"), quarantine, batch_id)
        finally:
            batch.unpersist()

    return start(tagged.writeStream.foreachBatch(each), checkpoint, once, interval)


def _unique_visits(log: DataFrame, horizon: str | None = None) -> DataFrame:
    ok = (tag_visits(log).where(F.col("status") == "ok")
          .select("visit_id", "logged_at", "subject", "teacher"))
    return unique_by(ok, ["visit_id"], "logged_at", horizon).drop("logged_at")


def running_pair_counts(log: DataFrame, table: str, checkpoint: str, once: bool = False,
                        interval: str = "5 seconds", horizon: str | None = None) -> StreamingQuery:
    """Visits per (subject, teacher) so far; each batch upserts the pairs it
    changed into ``table`` (read with ``read_latest``)."""
    counts = pair_counts(_unique_visits(log, horizon))

    def each(batch, batch_id):
        write_latest(batch, table, batch_id, ["subject", "teacher"])

    writer = counts.writeStream.outputMode("update").foreachBatch(each)
    return start(writer, checkpoint, once, interval)


PAIR_SCHEMA = "subject string, teacher string, counts bigint"
REPORT_SCHEMA = f"{PAIR_SCHEMA}, sub_rk int, g_rk int, batch_id bigint"


def live_report(log: DataFrame, reports: str, checkpoint: str, n: int = 10,
                once: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """After every batch, the complete top-``n`` report over all visits so
    far, written as that batch's partition of ``reports``.

    Counts only grow, so a pair that enters a subject's top ``n`` is one of the
    ``n`` best that the batch changed. Only those pairs and the last report are
    ranked; of a pair in both, the larger count is the current one.
    """
    counts = pair_counts(_unique_visits(log))

    def each(batch, batch_id):
        spark = batch.sparkSession
        last = read_batches(spark, f"{reports}/{BATCH}={batch_id - 1}", PAIR_SCHEMA).select("subject", "teacher", "counts")
        changed = top_n_per_group(batch, ["subject"], by_count(), n).select("subject", "teacher", "counts")
        best = changed.unionByName(last).groupBy("subject", "teacher").agg(F.max("counts").alias("counts"))
        # The report reads its input twice. Spark would not find a cached batch the
        # second time, but go through the streaming state again.
        shared_root(spark)
        write_batch(ranking_report(best.checkpoint(eager=True), n), reports, batch_id)

    return start(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, once, interval)


def land(spark: SparkSession, landing: str, table: str, checkpoint: str, run: int) -> None:
    """Add the visits in files that are new in the folder ``landing`` to a table kept by day.

    The checkpoint remembers which files were read. A visit_id that the table
    holds already is left out; as its copies share their time, only the days
    that the new files touch are looked at, and no other day is written.
    """
    schema = "visit_id bigint, logged_at timestamp, line string"
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    keys = ["day", "run", BATCH]

    def each(batch, batch_id):
        found = visit_rows(batch).withColumn("day", day).persist()
        try:
            # As constants, the few days keep the files of all other days closed; a join on them would not.
            days = [r[0] for r in found.select(F.unix_date("day")).distinct().collect()]
            known = read_batches(spark, table, LANDED_SCHEMA).where((F.col(BATCH) != batch_id) & F.unix_date("day").isin(days))
            fresh = found.join(known.select("visit_id"), "visit_id", "left_anti")
            (fresh.withColumn("run", F.lit(run)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table))
        finally:
            found.unpersist()

    finish(start(spark.readStream.schema(schema).parquet(landing).writeStream.foreachBatch(each), checkpoint, once=True))


LANDED_SCHEMA = ("visit_id bigint, logged_at timestamp, subject string, teacher string, day date, run int, "
                 "batch_id bigint")


def landed_days(spark: SparkSession, table: str) -> DataFrame:
    """Per run and day the visits that the run added, and the day's visits after it."""
    added = read_batches(spark, table, LANDED_SCHEMA).groupBy("run", "day").agg(F.count(F.lit(1)).alias("added"))
    return added.withColumn("total", F.sum("added").over(Window.partitionBy("day").orderBy("run")))
