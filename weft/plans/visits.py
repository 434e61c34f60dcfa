"""Teacher popularity from a log of visited URLs.

Each log row is ``(visit_id, logged_at, line)`` where ``line`` is normally
``http://<subject>.<domain>/<teacher>``. A re-sent batch repeats rows with the
same visit_id, so every job counts a visit_id once. Lines that are NULL or not
URLs are set aside, never guessed at.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import urls
from ..functions.text import escape_line, unescape_line
from ..operators.ordering import dense_rank_by_value, ordered_index, rank_by_value
from ..operators.ranking import nest_ranked, rank_in_group, top_k, top_n_per_group
from ..operators.totals import merge_counts
from ..session import run_dir
from ..sources.files import materialize, read_text, tuple_text, write_by_group, write_text_lines
from ..sources.tables import read_table

DEFAULT_SUBJECTS = ("bigdata", "javaee", "php")


def by_count():
    """Counts descending, ties by teacher ascending (code-point order)."""
    return [F.col("counts").desc(), F.col("teacher").asc()]


# ---------------------------------------------------------------- operators

VISIT_COLUMNS = ("visit_id", "logged_at", "subject", "teacher")
KEY_COLUMNS = ("visit_id", "subject", "teacher")


def visit_rows(log: DataFrame, columns=VISIT_COLUMNS) -> DataFrame:
    """Well-formed visits, one row per visit_id, with the requested columns
    out of visit_id, logged_at, subject and teacher.

    Rows sharing a visit_id are identical copies, so removing repeated rows
    removes repeated visit_ids; a whole-row ``distinct`` does that with a
    key-only hash aggregate that is combined in each task before the shuffle.
    """
    line = F.col("line")
    fields = {"visit_id": F.col("visit_id"), "logged_at": F.col("logged_at"),
              "subject": urls.subject(line).alias("subject"),
              "teacher": urls.teacher(line).alias("teacher")}
    return (log.where(urls.is_visit(line))
            .select(*[fields[c] for c in columns]).distinct())


def tag_visits(log: DataFrame) -> DataFrame:
    """Visit rows with their parsed fields and a status column ('ok' or
    'quarantine'), so that one pass can write both outputs."""
    line = F.col("line")
    ok = urls.is_visit(line)
    return (log
            .select("visit_id", "logged_at",
                    F.when(ok, urls.subject(line)).alias("subject"),
                    F.when(ok, urls.teacher(line)).alias("teacher"),
                    F.when(~ok, line).alias("line"),
                    F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status")))


def pair_counts(visits: DataFrame) -> DataFrame:
    """Visits per (subject, teacher); partial counts are combined map-side, so
    a hot teacher costs one row per task in the shuffle."""
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))


def ranking_report(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` teachers per subject, then a dense rank of the survivors by
    counts over all subjects."""
    top = top_n_per_group(counts, ["subject"], by_count(), n)
    ranked = dense_rank_by_value(top, "counts", "g_rk")
    return ranked.select("subject", "teacher", "counts",
                         F.col("sub_rk").cast("int"), F.col("g_rk").cast("int"))


def daily_ranking(visits: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` teachers per UTC day and subject, with their place on the day
    before (which may lie beyond ``n``) and the places they moved up."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    counts = (visits.groupBy(day.alias("day"), "subject", "teacher")
              .agg(F.count(F.lit(1)).alias("counts")))
    ranked = rank_in_group(counts, ["day", "subject"], by_count(), "sub_rk")
    before = ranked.select(F.date_add("day", 1).alias("day"), "subject", "teacher",
                           F.col("sub_rk").alias("previous_rk"))
    return (ranked.where(F.col("sub_rk") <= n).join(before, ["day", "subject", "teacher"], "left")
            .withColumn("moved", F.col("previous_rk") - F.col("sub_rk")))


# ------------------------------------------------------------------- jobs

def _visits(spark: SparkSession, root: str, columns=VISIT_COLUMNS) -> DataFrame:
    return visit_rows(read_table(spark, root, "visit_log"), columns)


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return pair_counts(_visits(spark, root, KEY_COLUMNS))


def parse_visit_urls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed visits table and a quarantine of NULL or malformed
    lines (with their visit_id) in one pass; return the typed table."""
    out = out or run_dir(spark, "visits")
    written = materialize(tag_visits(read_table(spark, root, "visit_log")).distinct(),
                          os.path.join(out, "tagged"), partition_by=["status"])
    return (written.where(F.col("status") == "ok")
            .select("visit_id", "logged_at", "subject", "teacher"))


def subject_teacher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per (subject, teacher), each visit_id counted once."""
    return _counts(spark, root)


def subject_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per subject, each visit_id counted once."""
    return (_visits(spark, root, ("visit_id", "subject")).groupBy("subject")
            .agg(F.count(F.lit(1)).alias("counts")))


def distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subjects; duplicates are removed map-side before the shuffle."""
    log = read_table(spark, root, "visit_log")
    return (log.where(urls.is_visit(F.col("line")))
            .select(urls.subject(F.col("line")).alias("subject")).distinct())


def visits_in_listed_subjects(spark: SparkSession, root: str,
                              subjects: Sequence[str] = DEFAULT_SUBJECTS) -> DataFrame:
    """Visits whose subject is exactly one of ``subjects`` (case-sensitive)."""
    return _visits(spark, root, KEY_COLUMNS).where(F.col("subject").isin(list(subjects)))


def teacher_rank_in_subject(spark: SparkSession, root: str) -> DataFrame:
    """Every (subject, teacher) pair with its counts and its 1-based place in the
    subject by counts descending, then teacher."""
    return rank_in_group(_counts(spark, root), ["subject"], by_count(), "sub_rk")


def subject_top_teachers_flat(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most visited teachers of every subject as flat rows."""
    top = top_n_per_group(_counts(spark, root), ["subject"], by_count(), n)
    return top.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"))


def subject_top_teachers_global_rank(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Rank every pair by counts over all subjects (with gaps), then cut each
    subject to its top ``n``."""
    counts = _counts(spark, root)
    ranked = rank_by_value(counts, "counts", "g_rk")
    top = top_n_per_group(ranked, ["subject"], by_count(), n)
    return top.select("subject", "teacher", "counts",
                      F.col("sub_rk").cast("int"), F.col("g_rk").cast("int"))


def subject_top_teachers_global_row_number(spark: SparkSession, root: str,
                                           n: int = 10) -> DataFrame:
    """Cut each subject to its top ``n``, then number the survivors 1..k by
    counts, subject and teacher."""
    top = top_n_per_group(_counts(spark, root), ["subject"], by_count(), n)
    numbered = ordered_index(
        top, [F.col("counts").desc(), F.col("subject").asc(), F.col("teacher").asc()],
        name="g_rk")
    return numbered.select("subject", "teacher", "counts",
                           F.col("sub_rk").cast("int"), F.col("g_rk").cast("int"))


def teacher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per teacher summed over all subjects."""
    return (_visits(spark, root, ("visit_id", "teacher")).groupBy("teacher")
            .agg(F.count(F.lit(1)).alias("counts")))


def top_teachers_overall(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited teachers over all subjects, with their position."""
    top = top_k(teacher_counts(spark, root), by_count(), k, "pos")
    return top.select(F.col("pos").cast("int"), "teacher", "counts")


def subject_teacher_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every teacher of a subject with its counts, as one ordered list.

    The list of a subject is as long as its number of teachers; the rank used
    for ordering is computed without moving a subject into one task, and the
    lists are built from partial lists combined map-side.
    """
    ranked = rank_in_group(_counts(spark, root), ["subject"], by_count(), "sub_rk")
    nested = nest_ranked(ranked, ["subject"], ["teacher", "counts"], "sub_rk", "teachers")
    return nested.select("subject", F.size("teachers").cast("bigint").alias("n_teachers"),
                         "teachers")


def teacher_ranking_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The flagship report: top ``n`` teachers of each subject with a dense
    global rank among the survivors."""
    return ranking_report(_counts(spark, root), n)


def teacher_daily_ranking_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each day's top ``n`` teachers per subject and how they moved since the day before."""
    return daily_ranking(_visits(spark, root), n)


def teacher_count_text_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits per teacher, written as '(teacher,counts)' lines in count order and
    read back from those files. Line feeds and backslashes are written escaped."""
    path = os.path.join(out or run_dir(spark, "teacher-text"), "text")
    counts = teacher_counts(spark, root).withColumn("escaped", escape_line(F.col("teacher")))
    write_text_lines(counts.orderBy(*by_count()), path, tuple_text("escaped", "counts"))
    pair = r"(?s)^\((.*),([0-9]+)\)\z"
    return read_text(spark, path).select(
        unescape_line(F.regexp_extract("value", pair, 1)).alias("teacher"),
        F.regexp_extract("value", pair, 2).cast("bigint").alias("counts"))


def favorite_teacher_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits per teacher, written as '(teacher,counts)' lines from most to
    least visited; returns the counts. Line feeds and backslashes are written
    escaped, as in all text outputs."""
    out = out or run_dir(spark, "favorite-teacher")
    counts = materialize(teacher_counts(spark, root), os.path.join(out, "counts"))
    escaped = counts.orderBy(*by_count()).withColumn("teacher", escape_line(F.col("teacher")))
    write_text_lines(escaped, os.path.join(out, "text"), tuple_text("teacher", "counts"))
    return counts


def subject_top_teachers_nested(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """One row per subject with its top ``n`` as an ordered list of
    (sub_rk, teacher, counts)."""
    top = top_n_per_group(_counts(spark, root), ["subject"], by_count(), n)
    top = top.withColumn("sub_rk", F.col("sub_rk").cast("int"))
    return nest_ranked(top, ["subject"], ["sub_rk", "teacher", "counts"], "sub_rk", "top")


def subject_top_teachers_nested_job(spark: SparkSession, root: str, n: int = 10,
                                    out: str | None = None) -> DataFrame:
    """One row per subject with its top ``n`` list, also written as one text
    line per subject: ``(subject,[(1,teacher,counts), ...])``."""
    out = out or run_dir(spark, "nested-top")
    nested = materialize(subject_top_teachers_nested(spark, root, n),
                         os.path.join(out, "rows"))
    items = F.array_join(F.transform(
        "top", lambda e: F.format_string("(%s,%s,%s)", e["sub_rk"], escape_line(e["teacher"]), e["counts"])),
        ",")
    write_text_lines(nested.orderBy("subject"), os.path.join(out, "text"),
                     F.format_string("(%s,[%s])", escape_line(F.col("subject")), items))
    return nested


def listed_subject_top_teachers_job(spark: SparkSession, root: str,
                                    subjects: Sequence[str] = DEFAULT_SUBJECTS,
                                    n: int = 3) -> DataFrame:
    """Top ``n`` teachers of the listed subjects only; the subject filter runs
    before counting, so other subjects never reach the shuffle."""
    visits = _visits(spark, root, KEY_COLUMNS).where(F.col("subject").isin(list(subjects)))
    top = top_n_per_group(pair_counts(visits), ["subject"], by_count(), n)
    return top.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"))


def subject_partitioned_top_teachers_job(spark: SparkSession, root: str, n: int = 10,
                                         out: str | None = None) -> DataFrame:
    """Top ``n`` per subject written to one folder per subject, rows in sub_rk
    order inside each folder; returns the written rows."""
    out = out or run_dir(spark, "subject-top")
    top = top_n_per_group(_counts(spark, root), ["subject"], by_count(), n)
    top = top.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"))
    path = os.path.join(out, "by_subject")
    write_by_group(top, path, "subject", ["sub_rk"])
    # A folder cannot carry an empty subject; it is read back as NULL, and
    # visits never have a NULL subject, so the mapping back is exact.
    return spark.read.schema(top.schema).parquet(path).select(
        F.coalesce(F.col("subject"), F.lit("")).alias("subject"), "teacher", "counts", "sub_rk")


def approx_distinct_teachers_per_subject(spark: SparkSession, root: str,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct teachers per subject; sketches are
    merged map-side, so a hot subject costs one sketch per task."""
    log = read_table(spark, root, "visit_log")
    line = F.col("line")
    return (log.where(urls.is_visit(line))
            .groupBy(urls.subject(line).alias("subject"))
            .agg(F.approx_count_distinct(urls.teacher(line), rsd).cast("double")
                 .alias("teachers_est")))


def merge_pair_counts(log_slice: DataFrame, table_path: str, slice_id: str) -> None:
    """Add a slice of the visit log to a stored (subject, teacher) totals
    table; merging the same slice again leaves the table unchanged. Repeats
    of a visit_id share their logged_at, so they fall in one slice."""
    merge_counts(pair_counts(visit_rows(log_slice, KEY_COLUMNS)), table_path, slice_id)


def subject_teacher_counts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits per (subject, teacher), also written as '((subject,teacher),counts)'
    lines from most to least visited (ties by subject, then teacher)."""
    out = out or run_dir(spark, "pair-counts")
    counts = materialize(_counts(spark, root), os.path.join(out, "counts"))
    line = F.format_string("((%s,%s),%s)", escape_line(F.col("subject")), escape_line(F.col("teacher")), F.col("counts"))
    write_text_lines(counts.orderBy(F.col("counts").desc(), "subject", "teacher"),
                     os.path.join(out, "text"), line)
    return counts
