"""Positions of rows in a total order, computed without a single-task window.

``Window.orderBy(...)`` without a partition key moves every row into one task,
and ``Window.partitionBy(g)`` moves a whole group into one task, which breaks
down when one group holds a large share of the rows. ``ordered_index``
instead range-partitions the rows on the full sort key (so a hot group is
spread over many tasks), numbers the rows inside each partition, and adds the
number of rows of the same group that landed in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root, shuffle_partitions
from .joins import bounded_broadcast

_MID, _PID, _LOCAL = "_weft_mid", "_weft_pid", "_weft_local"
_FIRST, _N, _BEFORE = "_weft_first", "_weft_n", "_weft_before"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def ordered_index(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                  name: str = "idx", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order`` must make the order total within a group (end it with unique
    columns); ties would otherwise be numbered arbitrarily.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_MID, F.monotonically_increasing_id())
              .withColumn(_PID, F.shiftright(F.col(_MID), _LOCAL_BITS))
              .withColumn(_LOCAL, F.col(_MID).bitwiseAND((1 << _LOCAL_BITS) - 1))
              .drop(_MID))
    # The range bounds come from a sample seeded by the plan's identity, so
    # two evaluations could split the rows differently. Freeze the numbered
    # rows once (a reliable checkpoint also survives lost executors); the
    # offsets and the final join then read the same partitions.
    shared_root(spark)
    tagged = tagged.checkpoint(eager=True)
    stats = tagged.groupBy(_PID, *groups).agg(
        F.min(_LOCAL).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = [F.col(g).alias(f"_weft_g{i}") for i, g in enumerate(groups)]
    offsets = stats.select(
        F.col(_PID).alias("_weft_opid"), *renamed, F.col(_FIRST),
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_BEFORE))
    # Without groups the table has at most one row per partition.
    offsets = bounded_broadcast(offsets) if groups else F.broadcast(offsets)
    cond = F.col(_PID) == F.col("_weft_opid")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_weft_g{i}"))
    joined = tagged.join(offsets, cond)
    position = F.col(_LOCAL) - F.col(_FIRST) + F.col(_BEFORE) + 1
    return joined.select(*df.columns, position.alias(name))


def spread_in_order(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """The rows dealt to partitions by group and ``order``, with the number of
    their partition in ``_weft_pid``; ready for ``running_max``."""
    keys = [F.col(g).asc_nulls_first() for g in partition_by] + list(order)
    shared_root(df.sparkSession)
    # Frozen, as two evaluations could split the rows differently.
    return df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys).withColumn(
        _PID, F.spark_partition_id()).checkpoint(eager=True)


def running_max(spread: DataFrame, value: Column, order: Sequence[Column], partition_by: Sequence[str],
                name: str, own: bool) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows before each row of its
    group in ``order``, itself included if ``own``; NULL where there is none.

    ``spread`` comes from ``spread_in_order``. Each partition is worked through
    on its own, and its largest value of a group is carried on to the next
    partitions, so a group of any size stays spread.
    """
    groups = list(partition_by)
    inside = Window.partitionBy(_PID, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    carried = (spread.groupBy(F.col(_PID).alias("_weft_opid"), *[F.col(g).alias(f"_weft_g{i}") for i, g in enumerate(groups)])
               .agg(F.max(value).alias("_weft_top")))
    named = Window.partitionBy(*[f"_weft_g{i}" for i in range(len(groups))]) if groups else Window
    before = named.orderBy("_weft_opid").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.withColumn("_weft_top", F.max("_weft_top").over(before)).where(F.col("_weft_top").isNotNull())
    same = F.col(_PID) == F.col("_weft_opid")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_weft_g{i}"))
    return spread.withColumn("_weft_inside", F.max(value).over(inside)).join(carried, same, "left").select(
        *spread.columns, F.greatest("_weft_inside", "_weft_top").alias(name))


def dense_rank_by_value(df: DataFrame, value: str, name: str = "rank",
                        descending: bool = True) -> DataFrame:
    """Dense rank of a count column over all rows (ties share, no gaps).

    Only the distinct values are ranked. Distinct positive counts that add
    up to at most T number at most sqrt(2 * T) (1.4 million for 10**12
    visits), so ranking them in one ordered window and broadcasting the
    result is bounded whatever the number of rows.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = df.select(value).distinct().withColumn(
        name, F.row_number().over(Window.orderBy(order)))
    return df.join(F.broadcast(ranked), value)


def rank_by_value(df: DataFrame, value: str, name: str = "rank",
                  descending: bool = True) -> DataFrame:
    """Rank of a count column with gaps: 1 + the number of rows with a
    strictly better value.

    Rows are counted per distinct value and the counts accumulated over the
    distinct values in order; as in ``dense_rank_by_value`` that table has at
    most sqrt(2 * T) rows.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_weft_cnt"))
    ranked = per_value.select(
        value, (F.coalesce(F.sum("_weft_cnt").over(before), F.lit(0)) + 1).alias(name))
    return df.join(F.broadcast(ranked), value)
