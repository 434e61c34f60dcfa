"""Point-in-range lookups and joins over a table of closed integer ranges.

A bare ``start <= x AND x <= end`` join is planned as a nested loop over
points x ranges. Here the ranges are first cut at every range boundary into
*elementary intervals*, which are disjoint and are numbered in order with a
distributed index. Everything else is an equi-join:

* a range covers a contiguous run of elementary intervals. To find the best
  range of every interval, or to add ranges up, the run is cut into aligned
  power-of-two blocks, so nested ranges cost a few rows each; where every
  covering range is returned, the index range is exploded and the rows are the
  true overlap depth;
* a point is matched to the single disjoint interval holding it through a
  bucket key: values below 2**32 use ``x >> 16``, larger values ``x >> 47``.
  A set of disjoint intervals therefore explodes into at most
  ``2 * intervals + 2 * 65536`` bucket rows, a bound that does not grow with
  the points, so that side can be broadcast. Buckets crowded with small
  intervals are split 256 ways further (see ``lookup``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .joins import bounded_broadcast
from .ordering import ordered_index, running_max, spread_in_order

LOW_LIMIT = 1 << 32          # values below use the fine bucket
LOW_SHIFT = 16               # 65,536 fine buckets cover [0, 2**32)
HIGH_SHIFT = 47              # 65,536 coarse buckets cover [2**32, 2**63)
HIGH_OFFSET = 1 << 16        # coarse bucket ids follow the fine ones
# Buckets touched by more than DENSE_BUCKET intervals are cut 256 ways more
# finely (x >> 8 below 2**32, x >> 39 above), so a point is compared with
# few intervals even where many small ranges share a bucket.
DENSE_BUCKET = 16
SUB_LOW_SHIFT = 8
SUB_HIGH_SHIFT = 39
SUB_OFFSET = 1 << 17         # refined ids follow all bucket ids
SUB_HIGH_OFFSET = SUB_OFFSET + (1 << 24)


def bucket_of(x: Column) -> Column:
    """Bucket id of a value; NULL for negative values, which no range holds."""
    return (F.when((x >= 0) & (x < LOW_LIMIT), F.shiftright(x, LOW_SHIFT))
            .when(x >= LOW_LIMIT, F.shiftright(x, HIGH_SHIFT) + HIGH_OFFSET))


def sub_bucket_of(x: Column) -> Column:
    """Refined bucket id of a value (256 per bucket); NULL for negatives."""
    return (F.when((x >= 0) & (x < LOW_LIMIT), F.shiftright(x, SUB_LOW_SHIFT) + SUB_OFFSET)
            .when(x >= LOW_LIMIT, F.shiftright(x, SUB_HIGH_SHIFT) + SUB_HIGH_OFFSET))


def explode_buckets(intervals: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per (interval, bucket it touches), bucket id in ``bucket``.

    For disjoint intervals the row count is at most 2 * intervals + 131072.
    """
    lo_c, hi_c = F.col(lo), F.col(hi)
    none = F.array().cast("array<bigint>")
    low = F.when(lo_c < LOW_LIMIT, F.sequence(
        F.shiftright(lo_c, LOW_SHIFT), F.shiftright(F.least(hi_c, F.lit(LOW_LIMIT - 1)), LOW_SHIFT))).otherwise(none)
    high = F.when(hi_c >= LOW_LIMIT, F.sequence(
        F.shiftright(F.greatest(lo_c, F.lit(LOW_LIMIT)), HIGH_SHIFT) + HIGH_OFFSET,
        F.shiftright(hi_c, HIGH_SHIFT) + HIGH_OFFSET)).otherwise(none)
    return intervals.withColumn("bucket", F.explode(F.concat(low, high)))


def _refined(lo: str, hi: str) -> Column:
    """The refined buckets, at most 256, that an interval touches within its ``bucket``."""
    b = F.col("bucket")
    is_low = b < HIGH_OFFSET
    base = F.when(is_low, F.shiftleft(b, LOW_SHIFT)).otherwise(
        F.greatest(F.shiftleft(b - HIGH_OFFSET, HIGH_SHIFT), F.lit(LOW_LIMIT)))
    top = F.when(is_low, F.shiftleft(b, LOW_SHIFT) + ((1 << LOW_SHIFT) - 1)).otherwise(
        F.shiftleft(b - HIGH_OFFSET, HIGH_SHIFT) + ((1 << HIGH_SHIFT) - 1))
    return F.sequence(sub_bucket_of(F.greatest(F.col(lo), base)), sub_bucket_of(F.least(F.col(hi), top)))


@dataclass(frozen=True)
class BucketIndex:
    """Disjoint intervals keyed for point lookups (see ``bucket_index``)."""

    side: DataFrame               # (bucket, lo, hi, payload...), broadcast when small
    dense: DataFrame              # ids of the buckets that are refined
    payload: tuple[str, ...]


def bucket_index(intervals: DataFrame, payload: Sequence[str]) -> BucketIndex:
    """Key disjoint (``lo``, ``hi``, payload...) intervals by bucket, once.

    Dense buckets are refined, adding at most 256 rows per dense bucket (at
    most 17 * intervals in total). Both broadcast tables therefore have
    bounds independent of the points, and the interval side is still counted
    before it is broadcast. The table is checkpointed, so building the index
    once serves any number of lookups, such as every batch of a stream.
    """
    shared_root(intervals.sparkSession)
    crowded = F.count(F.lit(1)).over(Window.partitionBy("bucket")) > DENSE_BUCKET  # at most 65,536 intervals each
    keys = F.when(F.col("_weft_crowded"), _refined("lo", "hi")).otherwise(F.array("bucket"))
    rows = explode_buckets(intervals).withColumn("_weft_crowded", crowded).select(
        F.explode(keys).alias("_weft_bucket"), F.col("lo").alias("_weft_lo"), F.col("hi").alias("_weft_hi"),
        *[F.col(p).alias(f"_weft_p_{p}") for p in payload],
        F.when(F.col("_weft_crowded"), F.col("bucket")).alias("_weft_dense")).checkpoint(eager=True)
    dense = rows.where(F.col("_weft_dense").isNotNull()).select("_weft_dense").distinct()
    return BucketIndex(bounded_broadcast(rows.drop("_weft_dense")), dense, tuple(payload))


def probe(points: DataFrame, value: str, index: BucketIndex, how: str = "left") -> DataFrame:
    """Attach the payload of the indexed interval holding each point's
    ``value``; with ``how="left"`` points outside every interval keep NULL
    payload. Each point yields at most one row."""
    x = F.col(value)
    # at most one row per bucket id: 131,072 rows
    keyed_points = points.join(F.broadcast(index.dense), bucket_of(x) == F.col("_weft_dense"), "left")
    key = F.when(F.col("_weft_dense").isNotNull(), sub_bucket_of(x)).otherwise(bucket_of(x))
    cond = (key == F.col("_weft_bucket")) & (x >= F.col("_weft_lo")) & (x <= F.col("_weft_hi"))
    joined = keyed_points.join(index.side, cond, how)
    return joined.select(*points.columns,
                         *[F.col(f"_weft_p_{p}").alias(p) for p in index.payload])


def lookup(points: DataFrame, value: str, intervals: DataFrame,
           payload: Sequence[str], how: str = "left") -> DataFrame:
    """Attach the payload of the disjoint interval (``lo``, ``hi``) holding
    each point's ``value`` (``bucket_index`` followed by ``probe``)."""
    return probe(points, value, bucket_index(intervals, payload), how)


def aligned_blocks(first: Column, last: Column, levels: int) -> Column:
    """The fewest aligned power-of-two blocks that make up the cells ``first``
    to ``last``: at most two of each size, as (level, number)."""
    def of(level: Column) -> Column:
        left = -F.call_function("shiftright", -first, level)
        right = F.call_function("shiftright", last + 1, level)
        return F.array(F.when((left < right) & (left % 2 == 1), _block(level, left)),
                       F.when((left < right) & (right % 2 == 1), _block(level, right - 1)))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of)))


def enclosing_blocks(cell: Column, levels: int) -> Column:
    """The block of every size that holds a cell."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: _block(
        level, F.call_function("shiftright", cell, level)))


def _block(level: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), number.alias("number"))


def merged_runs(ranges: DataFrame, start: str, end: str, group: Sequence[str], count: str) -> DataFrame:
    """Per group, the maximal runs of integers that its closed ranges cover, and
    in ``count`` the number of rows in each run.

    In order of their starts, a range opens a run when it begins more than one
    past everything reached before. Both the reach and the last opening are
    running maxima, so nested ranges cost no extra rows.
    """
    order = [F.col(start).asc(), F.col(end).asc()]
    spread = spread_in_order(ranges, order, group)
    reached = running_max(spread, F.col(end), order, group, "_weft_reached", own=False)
    opening = F.when(F.coalesce(F.col(start) > F.col("_weft_reached") + 1, F.lit(True)), F.col(start))
    runs = running_max(reached.withColumn("_weft_opening", opening), F.col("_weft_opening"), order, group, "_weft_run", own=True)
    return runs.groupBy(*group, F.col("_weft_run").alias("_weft_start")).agg(
        F.max(end).alias(end), F.count(F.lit(1)).alias(count)).withColumnRenamed("_weft_start", start)


class RangeSet:
    """Elementary-interval view of a table of closed ranges.

    ``ranges`` holds ``start`` and ``end`` (inclusive, 0 <= start <= end <
    2**63 - 1, since ``end + 1`` is a boundary) and any other columns;
    repeated rows are kept. Parsed IP rules (at most 18 digits) always fit.
    """

    def __init__(self, ranges: DataFrame, start: str = "start_num", end: str = "end_num"):
        self.ranges = ranges
        self.start, self.end = start, end
        s, e = F.col(start), F.col(end)
        bounds = ranges.select(F.explode(F.array(s, e + 1)).alias("b")).distinct()
        # (b, i): boundaries numbered 1.. in ascending order.
        self.boundaries = ordered_index(bounds, [F.col("b").asc()], name="i")

    def elementary(self) -> DataFrame:
        """Disjoint intervals (i, lo, hi) between consecutive boundaries."""
        nxt = self.boundaries.select((F.col("i") - 1).alias("i"), (F.col("b") - 1).alias("hi"))
        return self.boundaries.join(nxt, "i").select("i", F.col("b").alias("lo"), "hi")

    def indexed_ranges(self) -> DataFrame:
        """The ranges with ``i0``/``i1``: the first and last elementary
        interval each covers."""
        first = self.boundaries.select(F.col("b").alias("_weft_s"), F.col("i").alias("i0"))
        after = self.boundaries.select(F.col("b").alias("_weft_e"), (F.col("i") - 1).alias("i1"))
        r = self.ranges
        return (r.join(first, F.col(self.start) == F.col("_weft_s"))
                .join(after, F.col(self.end) + 1 == F.col("_weft_e"))
                .drop("_weft_s", "_weft_e"))

    def coverage(self) -> DataFrame:
        """One row per (elementary interval ``i``, covering range row)."""
        return self.indexed_ranges().withColumn(
            "i", F.explode(F.sequence("i0", "i1"))).drop("i0", "i1")

    @cached_property
    def levels(self) -> int:
        """Sizes of block that the elementary intervals need."""
        return self.boundaries.count().bit_length()

    def blocks(self) -> DataFrame:
        """The ranges, one row per ``block`` of elementary intervals that a
        range is made of: about two for every doubling of their number."""
        return self.indexed_ranges().withColumn(
            "block", F.explode(aligned_blocks(F.col("i0"), F.col("i1"), self.levels))).drop("i0", "i1")

    def winners(self, priority: Sequence[Column], payload: Sequence[str]) -> DataFrame:
        """Disjoint (lo, hi, payload...) intervals labelled by the covering
        range that is smallest in ``priority``; uncovered space is absent.

        ``priority`` items are ascending sort keys over range columns; the
        choice is made with ``min`` over a struct, which combines map-side.
        """
        keys = [p.alias(f"_weft_k{n}") for n, p in enumerate(priority)]
        by_block = (self.blocks()
                    .select(F.col("block").alias("_weft_block"),
                            F.struct(*keys, *[F.col(p) for p in payload]).alias("_weft_best"))
                    .groupBy("_weft_block").agg(F.min("_weft_best").alias("_weft_best")))
        cells = self.elementary()
        best = (cells.select("i", F.explode(enclosing_blocks(F.col("i"), self.levels)).alias("_weft_block"))
                .join(by_block, "_weft_block")
                .groupBy("i").agg(F.min("_weft_best").alias("_weft_best")))
        return (best.join(cells, "i")
                .select("i", "lo", "hi", *[F.col("_weft_best")[p].alias(p) for p in payload]))

    def join_points(self, points: DataFrame, value: str, columns: Sequence[str]) -> DataFrame:
        """Inner range join: one row per (point, range row) with
        start <= value <= end, repeats on both sides kept; points outside
        every range vanish. Points are placed in their elementary interval
        by the bucket lookup and then joined to the ranges covering it, so
        the cost follows the output, not points x ranges."""
        covered = self.coverage().select("i", *[F.col(c).alias(f"_weft_r_{c}") for c in columns])
        cells = self.elementary().join(covered.select("i").distinct(), "i")
        placed = lookup(points, value, cells, ["i"], how="inner")
        joined = placed.join(covered, "i").drop("i")
        return joined.select(*points.columns, *[F.col(f"_weft_r_{c}").alias(c) for c in columns])
