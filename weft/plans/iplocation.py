"""Locating access-log addresses in a table of IPv4 ranges.

Rule lines are pipe-separated; fields 2 and 3 (zero-based) are the inclusive
numeric bounds and field 6 the province. Access lines are pipe-separated with
the client address in field 1. When several rules cover an address, the one
with the greatest start wins, then the smallest end, then the smallest
province. Addresses that no rule covers are counted under ``UNKNOWN``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ipv4
from ..operators.ranges import (
    HIGH_OFFSET, HIGH_SHIFT, LOW_LIMIT, LOW_SHIFT, SUB_HIGH_OFFSET, SUB_HIGH_SHIFT, SUB_LOW_SHIFT, SUB_OFFSET, RangeSet,
    bucket_index, enclosing_blocks, lookup, merged_runs)
from ..operators.ranking import top_k
from ..session import run_dir, shared_root
from ..sources import jdbc
from ..sources.files import materialize
from ..sources.tables import read_table

# Label of addresses covered by no rule: "unknown".
UNKNOWN = "未知"
MAX_ADDRESS = (1 << 32) - 1

# ``bucket_of`` and ``sub_bucket_of`` of ip_num as SQL text.
BUCKET_SQL = (f"CASE WHEN ip_num >= {LOW_LIMIT} THEN shiftright(ip_num, {HIGH_SHIFT}) + {HIGH_OFFSET} "
              f"WHEN ip_num >= 0 THEN shiftright(ip_num, {LOW_SHIFT}) END")
SUB_BUCKET_SQL = (f"CASE WHEN ip_num >= {LOW_LIMIT} THEN shiftright(ip_num, {SUB_HIGH_SHIFT}) + {SUB_HIGH_OFFSET} "
                  f"WHEN ip_num >= 0 THEN shiftright(ip_num, {SUB_LOW_SHIFT}) + {SUB_OFFSET} END")

# ---------------------------------------------------------------- parsing

def tag_rules(lines: DataFrame) -> DataFrame:
    """Rule lines with start_num, end_num, province (NULL unless valid) and
    ``status`` 'ok' or 'quarantine'."""
    f = ipv4.fields(F.col("line"))
    lo, hi = F.get(f, 2), F.get(f, 3)
    ok = F.coalesce(
        (F.size(f) >= 7) & ipv4.is_digits(lo) & ipv4.is_digits(hi)
        & (lo.cast("bigint") <= hi.cast("bigint")), F.lit(False))
    return lines.select(
        F.when(ok, lo.cast("bigint")).alias("start_num"),
        F.when(ok, hi.cast("bigint")).alias("end_num"),
        F.when(ok, F.get(f, 6)).alias("province"),
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"))


def valid_rules(lines: DataFrame) -> DataFrame:
    """(start_num, end_num, province) of every valid rule line, repeats kept."""
    return (tag_rules(lines).where(F.col("status") == "ok")
            .select("start_num", "end_num", "province"))


def tag_access(lines: DataFrame) -> DataFrame:
    """Access lines with ip, ip_num (NULL unless well-formed) and status."""
    f = ipv4.fields(F.col("line"))
    ip = F.get(f, 1)
    ok = F.coalesce((F.size(f) >= 2) & ipv4.is_address(ip), F.lit(False))
    return lines.select(
        F.when(ok, ip).alias("ip"),
        F.when(ok, ipv4.address_number(ip)).alias("ip_num"),
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"))


def access_ips(lines: DataFrame) -> DataFrame:
    """(ip, ip_num) of every well-formed access line, repeats kept."""
    f = ipv4.fields(F.col("line"))
    ip = F.get(f, 1)
    return (lines.where((F.size(f) >= 2) & ipv4.is_address(ip))
            .select(ip.alias("ip"), ipv4.address_number(ip).alias("ip_num")))


# ---------------------------------------------------------------- lookup

def winning_intervals(rules: DataFrame) -> DataFrame:
    """Disjoint (lo, hi, province) intervals, each labelled with the rule that
    wins there (greatest start, then smallest end, then smallest province).

    There are at most two intervals per distinct rule.
    """
    distinct_rules = rules.select("start_num", "end_num", "province").distinct()
    ranges = RangeSet(distinct_rules)
    won = ranges.winners(
        [-F.col("start_num"), F.col("end_num"), F.col("province")], ["province"])
    return won.select("lo", "hi", "province")


def locate(points: DataFrame, rules: DataFrame, value: str = "ip_num",
           unknown: str | None = UNKNOWN) -> DataFrame:
    """Add ``province`` to every point: the winning rule's, or ``unknown``
    (NULL when ``unknown`` is None) where no rule covers it."""
    located = lookup(points, value, winning_intervals(rules), ["province"])
    if unknown is None:
        return located
    return located.withColumn("province", F.coalesce(F.col("province"), F.lit(unknown)))


def province_hits(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Points per province by the winning rule, uncovered ones under ``UNKNOWN``."""
    return (locate(points, rules).groupBy("province")
            .agg(F.count(F.lit(1)).alias("counts")))


def range_join_hits(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Hits per province of the inner join points x rules on
    start <= ip_num <= end, repeats on both sides included.

    Points are counted per elementary interval and then per block of
    intervals, rule lines per (block, province); the two small tables are
    multiplied, so the point-rule pairs are never materialized and nested
    rules cost a few rows each.
    """
    ranges = RangeSet(rules.groupBy("start_num", "end_num", "province")
                      .agg(F.count(F.lit(1)).alias("lines")))
    lines = ranges.blocks().groupBy("block", "province").agg(F.sum("lines").alias("lines"))
    per_interval = (lookup(points, "ip_num", ranges.elementary(), ["i"], how="inner")
                    .groupBy("i").agg(F.count(F.lit(1)).alias("hits")))
    per_block = (per_interval.select("hits", F.explode(enclosing_blocks(F.col("i"), ranges.levels)).alias("block"))
                 .groupBy("block").agg(F.sum("hits").alias("hits")))
    return (per_block.join(lines, "block")
            .groupBy("province").agg(F.sum(F.col("hits") * F.col("lines")).alias("counts")))


def gap_hits(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every maximal run of IPv4 numbers that no rule covers, with the points
    in it and their distinct numbers (0 for a gap without points).

    A background range over all addresses wins only where no rule does, and
    every edge between two such places belongs to a rule.
    """
    shared_root(rules.sparkSession)
    covered = rules.select("start_num", "end_num", F.lit(False).alias("gap")).distinct()
    everything = rules.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("start_num"), F.lit(MAX_ADDRESS).alias("end_num"), F.lit(True).alias("gap"))
    gaps = (RangeSet(covered.unionByName(everything)).winners([F.col("gap")], ["gap"])
            .where("gap").select("lo", "hi").checkpoint())
    per_address = (lookup(points, "ip_num", gaps, ["lo"], how="inner")
                   .groupBy("lo", "ip_num").agg(F.count(F.lit(1)).alias("hits")))
    found = per_address.groupBy("lo").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("ips"))
    return gaps.join(found, "lo", "left").select(
        F.col("lo").alias("gap_start"), F.col("hi").alias("gap_end"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("hits", "ips")])


def rule_overlaps(rules: DataFrame) -> DataFrame:
    """Every unordered pair of distinct rules whose ranges overlap, the first
    in (start, end, province) order on the left.

    For a rule a, the rules b starting inside [a.start, a.end] are those whose
    start boundary index lies in a's index range, so each rule is expanded
    only over the boundaries inside it and joined on that index.
    """
    distinct_rules = rules.select("start_num", "end_num", "province").distinct()
    indexed = RangeSet(distinct_rules).indexed_ranges().checkpoint(eager=True)
    a = indexed.select(F.col("start_num").alias("start_a"), F.col("end_num").alias("end_a"),
                       F.col("province").alias("province_a"),
                       F.explode(F.sequence("i0", "i1")).alias("k"))
    b = indexed.select(F.col("start_num").alias("start_b"), F.col("end_num").alias("end_b"),
                       F.col("province").alias("province_b"), F.col("i0").alias("k"))
    a_first = F.struct("start_a", "end_a", "province_a") < F.struct("start_b", "end_b", "province_b")
    return (a.join(b, "k").where(a_first)
            .select("start_a", "end_a", "province_a", "start_b", "end_b", "province_b"))


def coalesce_ranges(rules: DataFrame) -> DataFrame:
    """Per province, the maximal runs of integers covered by its rules, with
    the number of distinct (start, end) rules inside each run."""
    distinct_rules = rules.select("start_num", "end_num", "province").distinct()
    return merged_runs(distinct_rules, "start_num", "end_num", ["province"], "rules").select(
        "province", "start_num", "end_num", "rules")


def published_ranges(rules: DataFrame) -> DataFrame:
    """Maximal runs (start_num, end_num, province) of numbers that belong to one
    province by their winning rules; they never overlap."""
    return merged_runs(winning_intervals(rules), "lo", "hi", ["province"], "intervals").select(
        F.col("lo").alias("start_num"), F.col("hi").alias("end_num"), "province")


def province_function(spark: SparkSession, rules: DataFrame, name: str = "ip_province") -> None:
    """Register ``name(ip_num BIGINT) -> STRING`` for use in SQL text.

    The function's body looks the number's bucket up in the view
    ``<name>_rules`` of winning intervals, which Spark plans as an equi-join: the
    rules stay a distributed table of any size. A bucket holds few intervals
    (see ``bucket_index``), so the interval is then picked from a short array.
    """
    index = bucket_index(winning_intervals(rules), ["province"])
    held = F.collect_list(F.struct(F.col("_weft_lo").alias("lo"), F.col("_weft_hi").alias("hi"),
                                   F.col("_weft_p_province").alias("province")))
    buckets = index.side.groupBy(F.col("_weft_bucket").alias("bucket")).agg(held.alias("held"))
    materialize(buckets, os.path.join(run_dir(spark, "rule-buckets"), "rows")).createOrReplaceTempView(f"{name}_rules")
    in_bucket = f"(SELECT first(held) FROM {name}_rules WHERE bucket = %s)"
    # The interval is picked by a function of its own, because a subquery may not stand inside ``filter``.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(
            held ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, province: STRING>>, ip_num BIGINT) RETURNS STRING
        RETURN get(filter(held, r -> r.lo <= ip_num AND ip_num <= r.hi), 0).province""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip_num BIGINT) RETURNS STRING RETURN coalesce(
            {name}_among(coalesce({in_bucket % SUB_BUCKET_SQL}, {in_bucket % BUCKET_SQL}), ip_num), '{UNKNOWN}')""")


# ------------------------------------------------------------------- jobs

def _rules(spark: SparkSession, root: str) -> DataFrame:
    return valid_rules(read_table(spark, root, "ip_rules"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return access_ips(read_table(spark, root, "access_log"))


def parse_ip_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed rule table and the quarantined lines in one pass."""
    out = out or run_dir(spark, "ip-rules")
    written = materialize(tag_rules(read_table(spark, root, "ip_rules")),
                          os.path.join(out, "tagged"), partition_by=["status"])
    return written.where(F.col("status") == "ok").select("start_num", "end_num", "province")


def parse_access_ips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write (ip, ip_num) of well-formed lines and quarantine the rest."""
    out = out or run_dir(spark, "access-ips")
    written = materialize(tag_access(read_table(spark, root, "access_log")),
                          os.path.join(out, "tagged"), partition_by=["status"])
    return written.where(F.col("status") == "ok").select("ip", "ip_num")


def locate_access_ips(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed access line with its address, number and province."""
    return locate(_points(spark, root), _rules(spark, root))


def province_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Access-log hits per province, uncovered addresses under ``UNKNOWN``."""
    return province_hits(_points(spark, root), _rules(spark, root))


def province_hits_sql_function_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits per province grouped in SQL by a registered lookup function."""
    province_function(spark, _rules(spark, root), "ip_province")
    _points(spark, root).createOrReplaceTempView("access_ips")
    return spark.sql("SELECT ip_province(ip_num) AS province, count(*) AS counts "
                     "FROM access_ips GROUP BY ip_province(ip_num)")


def province_hits_range_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits per province of the inner range join of access lines and
    rule lines: misses vanish, overlapping and repeated rules each count."""
    return range_join_hits(_points(spark, root), _rules(spark, root))


def ip_gap_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """The address ranges missing from the rule table and the hits lost in them."""
    return gap_hits(_points(spark, root), _rules(spark, root))


def ip_rule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of distinct valid rules whose ranges overlap."""
    return rule_overlaps(_rules(spark, root))


def coalesced_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each province's rules merged into maximal runs of covered numbers."""
    return coalesce_ranges(_rules(spark, root))


def unknown_ip_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` addresses with most hits among lines no rule covers."""
    located = locate(_points(spark, root), _rules(spark, root), unknown=None)
    misses = (located.where(F.col("province").isNull())
              .groupBy("ip_num").agg(F.count(F.lit(1)).alias("hits")))
    top = top_k(misses, [F.col("hits").desc(), F.col("ip_num").asc()], k, "pos")
    return top.select(F.col("pos").cast("int"), "ip_num", "hits")


def province_distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses and hits per province.

    A COUNT(DISTINCT) grouped by province would shuffle every distinct
    address of a province to one task. Counting per (province, ip_num) first
    spreads that shuffle over both columns (a hot address is collapsed
    map-side), and the per-province totals then combine partial sums.
    """
    located = locate(_points(spark, root), _rules(spark, root))
    per_address = located.groupBy("province", "ip_num").agg(F.count(F.lit(1)).alias("n"))
    return per_address.groupBy("province").agg(
        F.count(F.lit(1)).alias("ips"), F.sum("n").alias("hits"))


def approx_province_distinct_ips(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per province."""
    located = locate(_points(spark, root), _rules(spark, root))
    return located.groupBy("province").agg(
        F.approx_count_distinct("ip_num", rsd).cast("double").alias("ips_est"))


def province_hits_jdbc_job(spark: SparkSession, root: str, url: str | None = None,
                           table: str = "PROVINCE_HITS") -> DataFrame:
    """Append this run's hits per province to a database table.

    The rows are written once to the shared folder and appended from there,
    one connection and batched inserts per partition. A repeated task adds
    nothing; running the job twice leaves every province in the table twice.
    Returns the appended rows.
    """
    hits = materialize(province_hits_job(spark, root), os.path.join(run_dir(spark, "hits"), "rows"))
    jdbc.append_once(hits, url or jdbc.default_url(spark), table, run_id=uuid.uuid4().int >> 65)
    return hits


def range_join_rows(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (access line, covering rule line) pair: ip, ip_num, start_num,
    end_num, province. Overlapping and repeated rules each give a row."""
    ranges = RangeSet(rules.select("start_num", "end_num", "province"))
    return ranges.join_points(points, "ip_num", ["start_num", "end_num", "province"])


def ip_rules_publish_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rule table as ranges that never overlap, in ascending order, for programs that search by halves."""
    path = os.path.join(out or run_dir(spark, "published-rules"), "ranges")
    return materialize(published_ranges(_rules(spark, root)).orderBy("start_num"), path)


def ip_range_join_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every (access line, covering rule line) pair of the range join."""
    return range_join_rows(_points(spark, root), _rules(spark, root))
