"""Access-log streams located against a static rule table.

The rule table is turned into disjoint winning intervals and keyed by bucket
once, before the query starts; each batch is probed against that index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ranges import BucketIndex, bucket_index, probe
from ..operators.totals import VERSION, add_counts, read_totals, write_latest
from ..plans.accesslog import timed_requests
from ..plans.iplocation import UNKNOWN, access_ips, tag_access, winning_intervals
from .common import start, write_batch


def _rule_index(rules: DataFrame) -> BucketIndex:
    """The rules' winning intervals keyed for lookups, built once per query."""
    return bucket_index(winning_intervals(rules), ["province"])


def _located(points: DataFrame, index: BucketIndex) -> DataFrame:
    located = probe(points, "ip_num", index)
    return located.withColumn("province", F.coalesce(F.col("province"), F.lit(UNKNOWN)))


def locate_stream(lines: DataFrame, rules: DataFrame, table: str, quarantine: str,
                  checkpoint: str, once: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Append (ip, ip_num, province) of every well-formed line to ``table``
    and malformed lines to ``quarantine``."""
    index = _rule_index(rules)

    def each(batch, batch_id):
        batch.persist()
        try:
            ok = batch.where(F.col("status") == "ok").select("ip", "ip_num")
            write_batch(_located(ok, index), table, batch_id)
            write_batch(batch.where(F.col("status") == "quarantine").select("line"),
                        quarantine, batch_id)
        finally:
            batch.unpersist()

    return start(tag_access(lines).writeStream.foreachBatch(each), checkpoint, once, interval)


def running_province_hits(lines: DataFrame, rules: DataFrame, table: str, checkpoint: str,
                          once: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Hits per province so far; each batch upserts the provinces it changed
    into ``table`` (read with ``read_latest``)."""
    located = _located(access_ips(lines), _rule_index(rules))
    counts = located.groupBy("province").agg(F.count(F.lit(1)).alias("counts"))

    def each(batch, batch_id):
        write_latest(batch, table, batch_id, ["province"])

    writer = counts.writeStream.outputMode("update").foreachBatch(each)
    return start(writer, checkpoint, once, interval)


SLOT_SECONDS, WINDOW_SLOTS = 300, 12  # windows of one hour, one beginning every 5 minutes


def busy_visitors(lines: DataFrame, table: str, checkpoint: str, limit: int = 3, once: bool = False,
                  interval: str = "5 seconds") -> StreamingQuery:
    """Addresses with at least ``limit`` requests in an hour; each batch upserts
    the windows that it made busy or busier into ``table``.

    Requests are kept as counts per address and 5 minutes, and the 12 windows
    of a request are summed up from these. No window is ever closed, so late
    lines count in theirs.
    """
    requests = timed_requests(lines).select(
        "ip_num", F.floor(F.unix_seconds("logged_at") / SLOT_SECONDS).alias("slot"))
    counts = f"{table}-slots"
    window = F.explode(F.sequence(F.col("slot") - (WINDOW_SLOTS - 1), F.col("slot"))).alias("window")
    # All slots that share a window with a slot.
    beside = Window.partitionBy("ip_num").orderBy("slot").rangeBetween(1 - WINDOW_SLOTS, WINDOW_SLOTS - 1)

    def each(batch, batch_id):
        add_counts(batch.groupBy("ip_num", "slot").agg(F.count(F.lit(1)).alias("counts")), counts, batch_id)
        # A slot matters if this batch added to one beside it and they hold enough requests together.
        held = read_totals(batch.sparkSession, counts, ["ip_num", "slot"], with_version=True)
        near = held.select("*", F.max(VERSION).over(beside).alias("last"), F.sum("counts").over(beside).alias("most")).where(
            (F.col("last") == batch_id) & (F.col("most") >= limit))
        # The slots are dealt out by address already, so their windows are summed up without another shuffle.
        busy = near.select("ip_num", "counts", VERSION, window).groupBy("ip_num", "window").agg(
            F.sum("counts").alias("hits"), F.max(VERSION).alias("last")).where((F.col("hits") >= limit) & (F.col("last") == batch_id))
        write_latest(busy.select(F.timestamp_seconds(F.col("window") * SLOT_SECONDS).alias("window_start"), "ip_num", "hits"),
                     table, batch_id, ["window_start", "ip_num"])

    return start(requests.writeStream.foreachBatch(each), checkpoint, once, interval)
