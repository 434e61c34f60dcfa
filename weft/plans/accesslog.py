"""The access log as a typed table, and the visits of each client address.

A line holds fields separated by '|': time, client address, host, path, user
agent and referer, then fields of no interest here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ipv4
from ..functions.times import utc_time
from ..operators.parsing import load_delimited
from ..sources.files import materialize, read_text
from ..sources.tables import read_table
from .iplocation import locate, valid_rules

TEXT_FIELDS = ("ip", "host", "path", "user_agent", "referer")


def tag_requests(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed fields of every line and status 'ok', or the line itself and
    'quarantine' when it has fewer than six fields or no valid time."""
    fields = [("time", 0, "string"), *[(name, i, "string") for i, name in enumerate(TEXT_FIELDS, 1)]]
    parsed = load_delimited(lines, "|", fields, column, on_error="null").withColumn("logged_at", utc_time(F.col("time")))
    ok = F.col("logged_at").isNotNull() & F.col("referer").isNotNull()
    return parsed.select(*[F.when(ok, F.col(c)).alias(c) for c in ("logged_at", *TEXT_FIELDS)],
                         F.when(~ok, F.col(column)).alias("line"),
                         F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"))


def load_access_log(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the text files at ``path`` as a typed table, with the malformed
    lines in a partition of their own; return the typed rows."""
    written = materialize(tag_requests(read_text(spark, path)), os.path.join(out, "requests"), partition_by=["status"])
    return written.where(F.col("status") == "ok").select("logged_at", *TEXT_FIELDS)


def sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Requests (ip_num, logged_at) of one address belong to one session while
    each follows the one before within the pause.

    Requests in a slot of time as long as the pause always belong together, so
    they are first combined per slot, in every task. The ordered window then
    sees at most one row per slot of an address, however busy that is.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("logged_at")
    slots = requests.groupBy("ip_num", (at - F.pmod(at, F.lit(pause))).alias("slot")).agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last"), F.count(F.lit(1)).alias("hits"))
    order = Window.partitionBy("ip_num").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = (slots.withColumn("opens", F.coalesce((silence > pause).cast("int"), F.lit(1)))
                .withColumn("session", F.sum("opens").over(order)))
    return numbered.groupBy("ip_num", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("hits").alias("hits")).drop("session")


def page_moves(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """How often ``to_path`` directly followed ``from_path`` within a session, in
    requests (ip_num, logged_at, path). NULL comes before a session's first path
    and after its last. Requests of one time follow each other by path.

    An address's requests are put in order minute by minute, and the edges of
    the minutes are then joined up, so a crawler's requests stay spread.
    """
    silence = lambda before, after: F.unix_micros(after) - F.unix_micros(before) > pause_minutes * 60_000_000
    request = F.struct("logged_at", "path")
    timed = requests.select("ip_num", F.floor(F.unix_seconds("logged_at") / 60).alias("minute"), request.alias("request"))
    order = Window.partitionBy("ip_num", "minute").orderBy("request")
    inside = timed.select(F.lag("request").over(order).alias("before"), F.col("request").alias("after")).where("before IS NOT NULL")
    edges = timed.groupBy("ip_num", "minute").agg(F.min("request").alias("first"), F.max("request").alias("last"))
    between = edges.select(F.lag("last").over(Window.partitionBy("ip_num").orderBy("minute")).alias("before"),
                           F.col("first").alias("after"))
    ends = edges.groupBy("ip_num").agg(F.max("last").alias("before")).select("before", F.lit(None).cast(
        timed.schema["request"].dataType).alias("after"))
    from_path, to_path = F.col("before")["path"], F.col("after")["path"]
    move = lambda left, right: F.struct(left.alias("from_path"), right.alias("to_path"))
    none = F.lit(None).cast("string")
    moves = F.when(silence(F.col("before")["logged_at"], F.col("after")["logged_at"]),
                   F.array(move(from_path, none), move(none, to_path))).otherwise(F.array(move(from_path, to_path)))
    return inside.unionByName(between).unionByName(ends).select(F.inline(moves)).groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("moves"))


def traffic_rollup(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Hits and distinct addresses of requests (day, host, ip_num) for every
    day, province and host, and with any of the three left out (NULL).

    Repeated requests of an address are combined first. Each subtotal is then
    grouped with the address, which makes distinct addresses a plain count.
    """
    visitors = requests.groupBy("day", "host", "ip_num").agg(F.count(F.lit(1)).alias("hits"))
    located = locate(visitors, rules)
    levels = ["day", "province", "host"]
    per_address = located.groupingSets(
        [[*[F.col(c) for n, c in enumerate(levels) if chosen >> n & 1], F.col("ip_num")] for chosen in range(8)],
        *levels, "ip_num").agg(F.sum("hits").alias("hits"))
    return per_address.groupBy(*levels).agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("ips"))


# ------------------------------------------------------------------- jobs

def timed_requests(lines: DataFrame, least_fields: int = 2) -> DataFrame:
    """(ip_num, logged_at, host, path) of the lines with an existing time, an
    address and at least ``least_fields`` fields."""
    fields = ipv4.fields(F.col("line"))
    return (lines.where(F.size(fields) >= least_fields)
            .select(utc_time(F.get(fields, 0)).alias("logged_at"), F.get(fields, 1).alias("ip"),
                    F.get(fields, 2).alias("host"), F.get(fields, 3).alias("path"))
            .where(F.col("logged_at").isNotNull() & ipv4.is_address(F.col("ip")))
            .select(ipv4.address_number(F.col("ip")).alias("ip_num"), "logged_at", "host", "path"))


def page_flow_job(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """How visitors move from page to page, and where their sessions begin and end."""
    return page_moves(timed_requests(read_table(spark, root, "access_log"), 4).drop("host"), pause_minutes)


def traffic_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct visitors by day, province and site, with every subtotal and the grand total."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    requests = timed_requests(read_table(spark, root, "access_log"), 3).select(day.alias("day"), "host", "ip_num")
    return traffic_rollup(requests, valid_rules(read_table(spark, root, "ip_rules")))


def visitor_sessions_job(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """Sessions of every client address in the access log."""
    return sessions(timed_requests(read_table(spark, root, "access_log")).select("ip_num", "logged_at"), pause_minutes)
