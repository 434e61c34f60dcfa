"""File sinks and sources: Parquet, text lines, JSON Lines and CSV.

Jobs write their result once and hand back a read of what they wrote. The
lineage is cut at the written table, later actions do not recompute the job,
and a lost executor only costs the unfinished write tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return a read
    of it with the same schema, which an empty table or a folder name would
    not tell. An existing folder is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tuple_text(*cols: str):
    """Column rendering a row as ``(a,b)``, the text form of a pair."""
    return F.format_string("(" + ",".join(["%s"] * len(cols)) + ")", *[F.col(c) for c in cols])


def write_text_lines(df: DataFrame, path: str, line, mode: str = "errorifexists") -> None:
    """Write one text line per row; the row order of ``df`` is kept across
    the part files, which are numbered in that order."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str, schema: str = "value string") -> DataFrame:
    """One row per line of a text file or folder (column ``value``). Only a
    line feed ends a line. ``schema`` may add columns that folder names hold,
    as in ``file_name=a.txt``."""
    return spark.read.schema(schema).option("lineSep", "\n").text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV without a header row."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_by_group(df: DataFrame, path: str, group: str, order: Sequence[str],
                   num_partitions: int | None = None) -> None:
    """One folder per value of ``group``; inside it the rows follow ``order``.

    Rows are range-partitioned on (group, order), so a large group is split
    over several tasks; each task writes a sorted, contiguous slice, and the
    part files of a folder, named by task number, follow the order.
    """
    keys = [group, *order]
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    (ranged.sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(group).parquet(path))
