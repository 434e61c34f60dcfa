"""Stored tables with one row per key that take numbered changes.

Each change is a partition of a Parquet folder. A replayed change overwrites
its own partition, so applying it again makes no difference. After every
``FOLD_EVERY`` changes all rows are folded into a snapshot with one row per
key. Two snapshots take turns: the older one stays valid until the newer one is
complete, and the partitions of changes that both hold are used again. A table
thus keeps at most two snapshots and ``2 * FOLD_EVERY`` changes, however long a
job runs. One writer at a time is assumed, and no number may be left out; a
change without rows counts too.

Values either replace those of the key (``write_latest``, ``read_latest``) or
are added to them (``add_counts``, ``merge_counts``, ``read_totals``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, UPTO, SLOT = "version", "_weft_upto", "_weft_slot"
FOLD_EVERY = 16
SLICES_SCHEMA = "slice_id string, number bigint"


def stored_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The rows of a Parquet folder, or None where nothing was written yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_slot(rows: DataFrame, path: str, slot: int) -> None:
    """Replace partition ``slot`` of the folder ``path``."""
    (rows.withColumn(SLOT, F.lit(slot)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(SLOT).parquet(path))


def _snapshots(table_path: str) -> str:
    return f"{table_path}-folded"


def _rows_before(spark: SparkSession, table_path: str, version: int | None) -> DataFrame | None:
    """The last complete snapshot older than ``version`` and the changes since then, each row with its version."""
    changes = stored_rows(spark, table_path)
    if changes is None:
        return None
    if version is not None:  # the partition that the change itself will overwrite is not even listed
        changes = changes.where((F.col(SLOT) != version % (2 * FOLD_EVERY)) & (F.col(VERSION) < version))
    changes = changes.drop(SLOT)
    folded = stored_rows(spark, _snapshots(table_path))
    if folded is None:
        return changes
    if version is not None:
        folded = folded.where(F.col(UPTO) < version)
    last = folded.agg(F.max(UPTO)).first()[0]
    if last is None:
        return changes
    slot = last // FOLD_EVERY % 2
    return folded.where((F.col(SLOT) == slot) & (F.col(UPTO) == last)).drop(UPTO, SLOT).unionByName(
        changes.where(F.col(VERSION) > last))


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(v) for v in values], F.col(VERSION)), F.col(VERSION))
    return rows.groupBy(*keys).agg(latest.alias("_weft_latest")).select(
        *keys, *[F.col("_weft_latest")[v].alias(v) for v in [*values, VERSION]])


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("counts").cast("bigint").alias("counts"), F.max(VERSION).alias(VERSION))


def _change(rows: DataFrame, table_path: str, version: int, fold) -> None:
    """Write the change and, if it is its turn, a snapshot of everything up to it."""
    spark = rows.sparkSession
    write_slot(rows.withColumn(VERSION, F.lit(version).cast("bigint")), table_path, version % (2 * FOLD_EVERY))
    if version % FOLD_EVERY == FOLD_EVERY - 1:
        # The snapshot that is replaced is never among the rows read: they begin with the other one.
        current = _rows_before(spark, table_path, version)
        own = stored_rows(spark, table_path)
        if own is None:
            return
        own = own.where(F.col(VERSION) == version).drop(SLOT)
        folded = fold(own if current is None else current.unionByName(own))
        write_slot(folded.withColumn(UPTO, F.lit(version).cast("bigint")), _snapshots(table_path), version // FOLD_EVERY % 2)


def write_latest(rows: DataFrame, table_path: str, version: int, keys: Sequence[str]) -> None:
    """Upsert ``rows``, at most one for each value of ``keys``, as change ``version`` (0, 1, ...)."""
    values = [c for c in rows.columns if c not in keys]
    _change(rows, table_path, version, lambda all_rows: _latest(all_rows, keys, values))


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str],
                before: int | None = None) -> DataFrame | None:
    """One row per key with the values written last, or last before change ``before``.

    None if nothing was written. ``before`` may be the latest change or the one
    to come, as a job needs that replays its last step.
    """
    rows = _rows_before(spark, table_path, before)
    return None if rows is None else _latest(rows, keys, values).drop(VERSION)


def add_counts(counts: DataFrame, table_path: str, version: int) -> None:
    """Add ``counts`` (key columns and ``counts``) to the stored totals as change ``version`` (0, 1, ...)."""
    keys = [c for c in counts.columns if c != "counts"]
    _change(counts, table_path, version, lambda all_rows: _summed(all_rows, keys))


def merge_counts(counts: DataFrame, table_path: str, slice_id: str) -> None:
    """Add ``counts`` to the stored totals once under the name ``slice_id``.

    A slice that was merged before is left out. The name is noted after the
    totals are written, so a merge that failed half-way can be run again.
    """
    spark = counts.sparkSession
    names = f"{table_path}-slices"
    merged = read_latest(spark, names, ["slice_id"], ["number"])
    number = 0
    if merged is not None:
        found = merged.agg(F.max("number").alias("last"),
                           F.max(F.col("slice_id") == slice_id).alias("known")).first()
        if found["known"]:
            return
        number = found["last"] + 1
    add_counts(counts, table_path, number)
    write_latest(spark.createDataFrame([(slice_id, number)], SLICES_SCHEMA), names, number, ["slice_id"])


def read_totals(spark: SparkSession, table_path: str, keys: Sequence[str], with_version: bool = False) -> DataFrame:
    """Current totals: one row per key, if wanted with the ``version`` of the last change that added to it."""
    totals = _summed(_rows_before(spark, table_path, None), keys)
    return totals if with_version else totals.drop(VERSION)
