"""Lines at the edge of what the parsers accept, and inputs without a valid row. All lines are made up for the test."""

import pytest
from pyspark.sql import functions as F

from weft.functions import ipv4
from weft.operators.ranges import RangeSet
from weft.plans import iplocation, visits
from weft.streaming.common import read_batches, write_batch


def test_addresses_and_bounds_end_with_a_digit_or_dot(spark):
    values = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\r",), ("1.2.3.4\n",), ("5\n",), ("5",)], "v string")
    rows = values.select("v", ipv4.is_address(F.col("v")).alias("a"), ipv4.is_digits(F.col("v")).alias("d")).collect()
    assert {r.v for r in rows if r.a} == {"1.2.3.4", "5"} and {r.v for r in rows if r.d} == {"5"}


def test_numeric_subjects_stay_text(spark, tmp_dir):
    log = [(1, "http://007.example.com/ann"), (2, "http://42.example.com/bob")]
    spark.createDataFrame(log, "visit_id long, line string").withColumn(
        "logged_at", F.current_timestamp()).write.parquet(f"{tmp_dir}/visit_log.parquet")
    got = visits.subject_partitioned_top_teachers_job(spark, tmp_dir).collect()
    assert {r.subject for r in got} == {"007", "42"}


@pytest.mark.parametrize("lines", [[], [(1, "junk")]])
def test_logs_without_a_visit_give_no_rows(spark, tmp_dir, lines):
    spark.createDataFrame(lines, "visit_id long, line string").withColumn(
        "logged_at", F.current_timestamp()).write.parquet(f"{tmp_dir}/visit_log.parquet")
    spark.createDataFrame([], "line string").write.parquet(f"{tmp_dir}/ip_rules.parquet")
    assert visits.subject_partitioned_top_teachers_job(spark, tmp_dir).count() == 0
    assert iplocation.parse_ip_rules(spark, tmp_dir).count() == 0


def test_batches_are_read_by_path_and_by_uri(spark, tmp_dir):
    assert read_batches(spark, f"{tmp_dir}/none", "n int, batch_id bigint").count() == 0
    assert read_batches(spark, f"file://{tmp_dir}/none", "n int, batch_id bigint").count() == 0
    write_batch(spark.createDataFrame([(5,)], "n int"), f"{tmp_dir}/some", 3)
    assert read_batches(spark, f"file://{tmp_dir}/some", "n int, batch_id bigint").first() == (5, 3)


def test_nested_ranges_keep_the_innermost_in_few_rows(spark):
    count = 3000
    ranges = spark.range(count).select(F.col("id").alias("start_num"), (2 * count - F.col("id")).alias("end_num"))
    won = RangeSet(ranges).winners([-F.col("start_num")], ["start_num"]).collect()
    label = {x: r.start_num for r in won for x in range(r.lo, r.hi + 1)}
    assert label == {x: min(x, 2 * count - x, count - 1) for x in range(2 * count + 1)}
