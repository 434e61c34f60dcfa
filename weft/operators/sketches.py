"""Approximate aggregates with bounded memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
sketches merge map-side, and so do its frequent-items sketches, which find heavy
hitters. Misra-Gries summaries give lower bounds instead: each task keeps at
most ``k`` counters while it reads its rows, the per-task summaries are added
up, and an estimate falls short by at most ``total / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Misra-Gries estimates: ``column``, ``counts_est`` (lower bounds, each
    at most ``n / (counters + 1)`` below the true count)."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch[column].value_counts(), fill_value=0)
            if len(held) > counters:
                # Merge rule of mergeable summaries: subtract the largest counter
                # beyond those that stay from all, and keep the positive ones.
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held[held > cut] - cut
        yield pd.DataFrame({column: held.index.astype(object), "counts_est": held.to_numpy(dtype="int64")})

    per_task = df.select(column).mapInPandas(summarize, f"`{column}` string, counts_est bigint")
    return per_task.groupBy(column).agg(F.sum("counts_est").alias("counts_est"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.001,
                  tolerance: float = 0.0005) -> DataFrame:
    """Items whose share of rows is at least ``support``, with estimates.

    Items with a share of at least ``support`` are always reported; items
    below ``support - tolerance / 2`` never are; each estimate is at most
    ``tolerance / 2`` of the row count above the true one. The input is read
    once, by Spark's frequent-items sketch.
    """
    # The sketch errs by at most 3.5 / size of the row count, with three quarters of its size in use.
    size = 1 << math.ceil(math.log2(7 / tolerance))
    tracked = size * 3 // 4
    most = math.ceil(1 / (support - tolerance / 2))  # more items cannot reach the share
    found = df.agg(F.count(F.lit(1)).alias("_weft_rows"),
                   F.expr(f"approx_top_k(`{column}`, {min(most, tracked)}, {tracked})").alias("_weft_top"))
    return found.select("_weft_rows", F.inline("_weft_top")).where(
        F.col("item").isNotNull() & (F.col("count") >= support * F.col("_weft_rows"))).select(
        F.col("item").alias(column), F.col("count").alias("counts_est"))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One-row HyperLogLog++ estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))
