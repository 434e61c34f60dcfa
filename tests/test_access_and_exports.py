"""Typed access log, sessions, export comparison, text round trips and restarts, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from weft.operators.ranking import top_n_per_group
from weft.plans import accesslog, iplocation, visits, words
from weft.sources.files import write_text_lines
from weft.streaming.kafka import ingest_run, ingested_ranges


def test_access_log_fields_and_quarantine(spark, tmp_dir):
    good = "20260301120000123456789|1.2.3.4|h||-|r\r|more"
    bad = ["20260230120000000000000|1.1.1.1|h|p|u|r", "20260301120060000000000|1.1.1.1|h|p|u|r",
           "20260301120000123456789|1.1.1.1|h|p|u", "x|1|2|3|4|5", ""]
    write_text_lines(spark.createDataFrame([(v,) for v in [good, *bad]], "v string"), f"{tmp_dir}/in", F.col("v"))
    rows = accesslog.load_access_log(spark, f"{tmp_dir}/in", tmp_dir)
    assert [tuple(r)[1:] for r in rows.collect()] == [("1.2.3.4", "h", "", "-", "r\r")]
    assert rows.select(F.unix_micros("logged_at") % 1_000_000).first()[0] == 123456
    kept = spark.read.parquet(f"{tmp_dir}/requests").where("status = 'quarantine'")
    assert sorted(r.line for r in kept.collect()) == sorted(bad)


def test_sessions_end_after_a_pause(spark):
    start = dt.datetime(2026, 3, 1, 10, 10)
    minutes = [0, 0, 29, 59, 90, 120, 151]  # pauses of 29, 30, 31, 30 and 31 minutes
    rows = [(1, start + dt.timedelta(minutes=m)) for m in minutes] + [(2, start)]
    got = accesslog.sessions(spark.createDataFrame(rows, "ip_num long, logged_at timestamp"))
    assert sorted((r.ip_num, (r.session_start - start).seconds // 60, (r.session_end - start).seconds // 60, r.hits)
                  for r in got.collect()) == [(1, 0, 59, 4), (1, 90, 120, 2), (1, 151, 151, 1), (2, 0, 0, 1)]


def test_gaps_without_rules_and_at_both_ends(spark):
    points = spark.createDataFrame([("a", 5), ("a", 5), ("b", 1 << 32)], "ip string, ip_num long")
    rules = spark.createDataFrame([(10, 20, "x"), (21, 30, "y"), (12, 15, "z")],
                                  "start_num long, end_num long, province string")
    top = (1 << 32) - 1
    assert sorted(map(tuple, iplocation.gap_hits(points, rules).collect())) == [(0, 9, 2, 1), (31, top, 0, 0)]
    assert [tuple(r) for r in iplocation.gap_hits(points, rules.where("false")).collect()] == [(0, top, 2, 1)]


def test_teacher_text_survives_any_character(spark, tmp_dir):
    names = ["a,b)", "(", "", '"q"', "\\n", "\\", "two\nlines", "\\\n", " x ", "cr\r", " "]
    log = spark.createDataFrame([(i, dt.datetime(2026, 3, 1), f"http://s.x/{n}") for i, n in enumerate(names)],
                                "visit_id long, logged_at timestamp, line string")
    log.write.parquet(f"{tmp_dir}/visit_log.parquet")
    got = visits.teacher_count_text_roundtrip(spark, tmp_dir, f"{tmp_dir}/out")
    want = visits.teacher_counts(spark, tmp_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.teacher for r in got.collect()} >= {"\\n", "two\nlines", "\\\n", "cr\r", ""}


def test_word_in_every_file_has_no_weight(spark):
    lines = spark.createDataFrame([("a", "x y"), ("b", "x"), ("b", "x")], "file_name string, value string")
    got = {(r.file_name, r.word): (r.counts, r.files, round(r.weight, 6)) for r in words.file_word_index(lines).collect()}
    assert got == {("a", "x"): (1, 2, 0.0), ("b", "x"): (2, 2, 0.0), ("a", "y"): (1, 1, 0.405465)}


def test_cut_of_more_rows_than_spark_cuts_early(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), "id")
    got = top_n_per_group(rows, ["g"], [F.col("id").asc()], 1001)
    assert got.count() == 2002 and got.agg(F.max("id")).first()[0] == 2001


def test_second_run_starts_at_the_saved_positions(spark, tmp_dir):
    def landed(offsets, name):
        rows = spark.createDataFrame([("t", 0, o, dt.datetime(2026, 3, 1), b"v") for o in offsets],
                                     "topic string, partition int, offset long, timestamp timestamp, value binary")
        rows.write.parquet(f"{tmp_dir}/{name}")
        return spark.readStream.schema(rows.schema).parquet(f"{tmp_dir}/{name}")

    ingest_run(landed([3, 4, 4, 6], "first"), f"{tmp_dir}/out", 1, "g")
    ingest_run(landed([3, 4, 6, 9, 9], "all"), f"{tmp_dir}/out", 2, "g")
    assert sorted(map(tuple, ingested_ranges(spark, f"{tmp_dir}/out").collect())) == [
        (1, "t", 0, 3, 7, 3), (2, "t", 0, 7, 10, 1)]
