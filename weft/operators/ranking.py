"""Rankings within groups and top-N cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import ordered_index


# Spark cuts a group before the shuffle only up to this many rows
# (spark.sql.optimizer.windowGroupLimitThreshold).
EARLY_CUT = 1000


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  name: str = "sub_rk") -> DataFrame:
    """Number every row of each group 1, 2, ... in ``order`` (a total order).

    Works for groups of any size: a hot group is spread over many tasks.
    """
    ranked = ordered_index(df, order, partition_by=group, name=name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, name: str = "sub_rk") -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered 1..n.

    ``row_number() <= n`` is planned as a partial per-group limit before the
    shuffle and a final one after it, so at most n rows per group leave each
    map task, however large the group. For a larger ``n`` the group is ranked
    over many tasks and cut afterwards.
    """
    if n < 1:
        raise ValueError("n must be positive")
    if n > EARLY_CUT:
        return rank_in_group(df, group, order, name).where(F.col(name) <= n)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge of
    at most k rows per task; only the k survivors are numbered.
    """
    if k < 1:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def nest_ranked(df: DataFrame, group: Sequence[str], fields: Sequence[str],
                rank: str, name: str) -> DataFrame:
    """One row per group holding its rows as an array ordered by ``rank``."""
    items = F.struct(*[F.col(f) for f in fields])
    gathered = df.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("_weft_k"), items.alias("v"))))
        .alias("_weft_items"))
    return gathered.select(*group, F.transform("_weft_items", lambda e: e["v"]).alias(name))
