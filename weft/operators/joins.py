"""Joins whose strategy is chosen from a checked size, not from a guess."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

# Largest number of rows a side may have to be broadcast by bounded_broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past it."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Beyond the bound the side is left unmarked and Spark plans a shuffle join
    (sort-merge, with adaptive skew splitting), which is slower but has no
    memory ceiling.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def sort_merge_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join of two large tables: both sides are shuffled on the key and
    merged; neither side is broadcast, whatever its estimated size."""
    return left.join(right.hint("merge"), on, how)


def store_by_key(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in ``buckets`` buckets of ``key``, sorted inside, and read it back.

    Tables stored by the same key in as many buckets are joined on it without
    a shuffle, each time anew. That pays for large tables joined repeatedly.
    The table is registered under a fresh name in the session's catalog.
    """
    path = run_dir(df.sparkSession, "by-key")
    name = "weft_" + os.path.basename(path).replace("-", "_")
    df.write.option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)
