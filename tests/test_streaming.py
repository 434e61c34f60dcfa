"""Streams over files landed one batch at a time, stopped and restarted."""

import collections
import datetime as dt
import glob
import os
import random
import time

from pyspark.sql import functions as F

from weft.operators.totals import read_latest, read_totals, write_latest
from weft.streaming import access, kafka, visits, words
from weft.streaming.common import Locations, finish, read_batches

from .conftest import plan_text

RECORD_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, "
                 "timestamp_type int, key binary, value binary")
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _land(spark, folder, n, rows, schema):
    """Write one batch of input as its own file in ``folder``."""
    path = os.path.join(folder, f"part-{n:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    time.sleep(0.05)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def _records(batch_rows):
    """Kafka-shaped records made up for the test: (partition, offset, seconds, text)."""
    return [("t", p, o, T0 + dt.timedelta(seconds=s), 0, None, v.encode() if v is not None else None)
            for p, o, s, v in batch_rows]


def test_word_counts_per_batch_running_and_upserted_across_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    batches = [[(0, 0, 1, "a b a")], [(0, 1, 2, "b c")], [(0, 2, 3, "a")]]
    per = Locations(os.path.join(tmp_dir, "per"), os.path.join(tmp_dir, "per-ck"))
    run = Locations(os.path.join(tmp_dir, "run"), os.path.join(tmp_dir, "run-ck"))
    ups = Locations(os.path.join(tmp_dir, "ups"), os.path.join(tmp_dir, "ups-ck"))
    seen = []
    for n, rows in enumerate(batches):
        _land(spark, src, n, _records(rows), RECORD_SCHEMA)
        lines = words.record_lines(_stream(spark, src, RECORD_SCHEMA))
        # each run is a restart from the same checkpoints
        finish(words.per_batch_counts(lines, per.path("c"), per.checkpoint, once=True, show_rows=None))
        finish(words.running_counts(lines, run.path("c"), run.checkpoint, once=True))
        finish(words.changed_totals(lines, ups.path("c"), ups.checkpoint, once=True))
        latest = spark.read.parquet(run.path("c")).where(F.col("batch_id") == n)
        seen.append({r.word: r.counts for r in latest.collect()})
    per_batch = {(r.batch_id, r.word): r.counts for r in spark.read.parquet(per.path("c")).collect()}
    assert per_batch == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 1, (2, "a"): 1}
    assert seen == [{"a": 2, "b": 1}, {"a": 2, "b": 2, "c": 1}, {"a": 3, "b": 2, "c": 1}]
    changed = spark.read.parquet(ups.path("c"))
    assert {(r.version, r.word): r.counts for r in changed.collect()} == {
        (0, "a"): 2, (0, "b"): 1, (1, "b"): 2, (1, "c"): 1, (2, "a"): 3}
    final = {r.word: r.counts for r in read_latest(spark, ups.path("c"), ["word"], ["counts"]).collect()}
    assert final == {"a": 3, "b": 2, "c": 1}


def test_event_windows_count_late_records(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    loc = Locations(os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck"))
    # second batch holds a record 3 hours older than the first batch
    batches = [[(0, 0, 10800, "x y"), (0, 1, 10803, "x")], [(0, 2, 2, "x"), (1, 0, 10807, None)]]
    for n, rows in enumerate(batches):
        _land(spark, src, n, _records(rows), RECORD_SCHEMA)
        finish(words.windowed_counts(_stream(spark, src, RECORD_SCHEMA), loc.path("w"),
                                     loc.checkpoint, once=True))
    got = {(r.window_start, r.word): r.counts
           for r in read_totals(spark, loc.path("w"), ["window_start", "word"]).collect()}
    w = T0 + dt.timedelta(seconds=10800)
    assert got == {(w, "x"): 2, (w, "y"): 1, (T0, "x"): 1}


def test_dedup_ledger_and_resume_from_saved_positions(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    dd = Locations(os.path.join(tmp_dir, "dd"), os.path.join(tmp_dir, "dd-ck"))
    led = Locations(os.path.join(tmp_dir, "led"), os.path.join(tmp_dir, "led-ck"))
    ing = Locations(os.path.join(tmp_dir, "ing"), os.path.join(tmp_dir, "ing-ck"))
    starts = spark.createDataFrame([("t", 0, 2)], "topic string, partition int, start long")
    # partition 1 skips offset 1 between the batches; partition 0 skips 4 inside batch 1
    batches = [[(0, 0, 1, "a"), (0, 1, 1, "b"), (0, 2, 1, "c"), (1, 0, 1, "d")],
               [(0, 1, 1, "b"), (0, 3, 2, "e"), (1, 2, 2, None), (0, 5, 2, "f")]]
    for n, rows in enumerate(batches):
        _land(spark, src, n, _records(rows), RECORD_SCHEMA)
        stream = _stream(spark, src, RECORD_SCHEMA)
        finish(kafka.dedup_stream(stream, dd.path("r"), dd.checkpoint, once=True))
        finish(kafka.offset_ledger(stream, led.path("l"), led.path("v"), led.checkpoint, once=True))
        finish(kafka.resumable_ingest(stream, starts, "g", ing.path("v"), ing.path("c"),
                                      ing.checkpoint, once=True))
    ids = sorted((r.partition, r.offset) for r in spark.read.parquet(dd.path("r")).collect())
    assert ids == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 5), (1, 0), (1, 2)]
    ledger = sorted((r.partition, r.batch_id, r.from_offset, r.until_offset)
                    for r in spark.read.parquet(led.path("l")).collect())
    assert ledger == [(0, 0, 0, 3), (0, 1, 3, 6), (1, 0, 0, 1), (1, 1, 1, 3)]
    values = sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(ing.path("v")).collect())
    assert values == [(0, 2, "c"), (0, 3, "e"), (0, 5, "f"), (1, 0, "d"), (1, 2, None)]
    commits = sorted((r.batch_id, r.partition, r.until_offset)
                     for r in spark.read.parquet(ing.path("c")).collect())
    assert commits == [(0, 0, 3), (0, 1, 1), (1, 0, 6), (1, 1, 3)]


VISIT_SCHEMA = "visit_id long, logged_at timestamp, line string"


def test_visit_streams_ignore_resent_ids_across_restarts(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    ing = Locations(os.path.join(tmp_dir, "ing"), os.path.join(tmp_dir, "ing-ck"))
    cnt = Locations(os.path.join(tmp_dir, "cnt"), os.path.join(tmp_dir, "cnt-ck"))
    rep = Locations(os.path.join(tmp_dir, "rep"), os.path.join(tmp_dir, "rep-ck"))
    batches = [
        [(1, T0, "http://php.x.cn/t1"), (2, T0, "http://php.x.cn/t1"), (3, T0, "junk")],
        [(2, T0, "http://php.x.cn/t1"), (4, T0, "http://bigdata.x.cn/t2"), (5, T0, None)],
    ]
    for n, rows in enumerate(batches):
        _land(spark, src, n, rows, VISIT_SCHEMA)
        stream = _stream(spark, src, VISIT_SCHEMA)
        finish(visits.ingest(stream, ing.path("v"), ing.path("q"), ing.checkpoint, once=True))
        finish(visits.running_pair_counts(stream, cnt.path("t"), cnt.checkpoint, once=True))
        finish(visits.live_report(stream, rep.path("r"), rep.checkpoint, once=True))
    typed = sorted(r.visit_id for r in spark.read.parquet(ing.path("v")).collect())
    assert typed == [1, 2, 4]
    assert sorted(r.visit_id for r in spark.read.parquet(ing.path("q")).collect()) == [3, 5]
    totals = {(r.subject, r.teacher): r.counts for r in
              read_latest(spark, cnt.path("t"), ["subject", "teacher"], ["counts"]).collect()}
    assert totals == {("php", "t1"): 2, ("bigdata", "t2"): 1}
    reports = spark.read.parquet(rep.path("r"))
    last = reports.where(F.col("batch_id") == 1)
    assert sorted((r.subject, r.counts, r.sub_rk, r.g_rk) for r in last.collect()) == [
        ("bigdata", 1, 1, 2), ("php", 2, 1, 1)]


def test_access_stream_locates_each_line_once(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    loc = Locations(os.path.join(tmp_dir, "loc"), os.path.join(tmp_dir, "loc-ck"))
    hit = Locations(os.path.join(tmp_dir, "hit"), os.path.join(tmp_dir, "hit-ck"))
    rules = spark.createDataFrame([(16909056, 16909311, "P")],
                                  "start_num long, end_num long, province string")
    batches = [[("s|1.2.3.4|x",), ("s|1.2.3.4|x",), ("bad",)], [("s|9.9.9.9|",), ("s|1.2.3.9.|",)]]
    for n, rows in enumerate(batches):
        _land(spark, src, n, rows, "line string")
        stream = _stream(spark, src, "line string")
        finish(access.locate_stream(stream, rules, loc.path("t"), loc.path("q"), loc.checkpoint, once=True))
        finish(access.running_province_hits(stream, rules, hit.path("t"), hit.checkpoint, once=True))
    located = sorted((r.ip, r.province) for r in read_batches(
        spark, loc.path("t"), "ip string, ip_num long, province string, batch_id long").collect())
    assert located == [("1.2.3.4", "P"), ("1.2.3.4", "P"), ("1.2.3.9.", "P"), ("9.9.9.9", "未知")]
    hits = {r.province: r.counts for r in read_latest(spark, hit.path("t"), ["province"], ["counts"]).collect()}
    assert hits == {"P": 3, "未知": 1}


def test_keyed_state_fold_across_restarts(spark, tmp_dir):
    from weft.streaming.state import count_step, emit_total, fold_by_key, merge_counts
    from weft.streaming.common import start, write_batch
    src = os.path.join(tmp_dir, "in")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    for n, text_line in enumerate(["a b a", "b c", "a"]):
        _land(spark, src, n, [(text_line,)], "value string")
        stream = words.line_words(_stream(spark, src, "value string"))
        folded = fold_by_key(stream, ["word"], count_step, merge_counts, emit_total, "word string, counts long",
                             "total long")
        writer = folded.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, out, i))
        finish(start(writer, ck, True))
    emitted = {(r.batch_id, r.word): r.counts for r in spark.read.parquet(out).collect()}
    assert emitted == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 2, (1, "c"): 1, (2, "a"): 3}


def test_dedup_with_a_horizon_drops_resent_ids_inside_it(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    loc = Locations(os.path.join(tmp_dir, "v"), os.path.join(tmp_dir, "ck"))
    batches = [[(1, T0, "http://php.x.cn/t1"), (2, T0, "http://php.x.cn/t2")],
               [(1, T0, "http://php.x.cn/t1"), (3, T0 + dt.timedelta(hours=1), "http://php.x.cn/t3")]]
    for n, rows in enumerate(batches):
        _land(spark, src, n, rows, VISIT_SCHEMA)
        finish(visits.ingest(_stream(spark, src, VISIT_SCHEMA), loc.path("v"), loc.path("q"),
                             loc.checkpoint, once=True, horizon="1 day"))
    assert sorted(r.visit_id for r in spark.read.parquet(loc.path("v")).collect()) == [1, 2, 3]


def test_seen_offsets_are_few_ranges_and_late_records_pass_once(spark, tmp_dir):
    table, seen = os.path.join(tmp_dir, "records"), os.path.join(tmp_dir, "seen")
    numbers = lambda lo, hi, step=1: spark.range(lo, hi, step).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("v").alias("value"))
    batches = [numbers(0, 1_000_000), numbers(1_000_100, 2_000_000).union(numbers(5, 900)),  # copies, then a gap
               numbers(1_000_050, 1_000_150), numbers(1_000_000, 1_000_100, 2), numbers(0, 2_000_000, 1000)]
    for n, batch in enumerate(batches):
        kafka.write_unseen(batch, table, seen, n)
        kafka.write_unseen(batch, table, seen, n)  # a replay
    written = spark.read.parquet(table)
    assert {r.batch_id: r["count"] for r in written.groupBy("batch_id").count().collect()} == {
        0: 1_000_000, 1: 999_900, 2: 50, 3: 25}
    assert written.select("offset").distinct().count() == written.count()
    ranges = read_latest(spark, seen, kafka.SEEN_KEY, ["ranges"]).select(F.inline("ranges")).collect()
    assert sorted(map(tuple, ranges))[:3] == [(0, 1_000_001), (1_000_002, 1_000_003), (1_000_004, 1_000_005)]
    assert len(ranges) < 40


def test_positions_keep_one_row_per_partition(spark, tmp_dir):
    values, positions = os.path.join(tmp_dir, "values"), os.path.join(tmp_dir, "positions")
    batches = [[(0, 0, 1, "a"), (0, 1, 1, "b"), (1, 7, 1, "c")], [(0, 1, 1, "b"), (0, 1, 1, "b")], [],
               [(0, 4, 1, "d"), (0, 4, 1, "d"), (1, 7, 1, "c"), (1, 8, 1, "e")]]
    for n, rows in enumerate(batches):
        batch = kafka.decoded_values(spark.createDataFrame(_records(rows), RECORD_SCHEMA))
        for _ in range(2):  # the second time as a replay
            moved = kafka.write_beyond_positions(batch, values, positions, n)
            moved = sorted((r.partition, r.position, r.until_offset) for r in moved.collect())
    assert moved == [(0, 2, 5), (1, 8, 9)]
    assert sorted(r.offset for r in spark.read.parquet(values).collect()) == [0, 1, 4, 7, 8]
    assert sorted(map(tuple, kafka.positions_before(spark, positions, 4).collect())) == [("t", 0, 5), ("t", 1, 9)]


def test_report_of_a_stream_equals_the_report_of_all_visits_after_every_batch(spark, tmp_dir):
    from weft.plans.visits import pair_counts, ranking_report, visit_rows
    rng, rows = random.Random(3), []
    src, loc = os.path.join(tmp_dir, "in"), Locations(os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck"))
    for n in range(4):
        batch = [(len(rows) + k, T0, f"http://s{rng.randrange(2)}.x.cn/t{int(rng.expovariate(0.3))}") for k in range(60)]
        rows += batch
        _land(spark, src, n, batch + rows[:5], VISIT_SCHEMA)
        finish(visits.live_report(_stream(spark, src, VISIT_SCHEMA), loc.path("r"), loc.checkpoint, n=3, once=True))
        report = spark.read.parquet(loc.path("r")).where(F.col("batch_id") == n).drop("batch_id")
        everything = visit_rows(spark.createDataFrame(rows, VISIT_SCHEMA), ("visit_id", "subject", "teacher"))
        assert sorted(report.collect()) == sorted(ranking_report(pair_counts(everything), 3).collect())


def test_a_frequent_word_leaves_each_task_as_one_row(spark):
    from weft.streaming.state import count_step, partial_states
    rows = spark.range(0, 50_000, numPartitions=4).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("w"), F.col("id") % 10)).alias("word"))
    partial = partial_states(rows, ["word"], count_step, "total bigint")
    counts = {r.word: (r.rows, r.total) for r in partial.groupBy("word").agg(
        F.count("*").alias("rows"), F.sum("total").alias("total")).collect()}
    assert counts["hot"] == (4, 25_000) and len(counts) == 6


def test_landing_opens_only_the_days_of_the_new_files(spark, tmp_dir):
    landing, table, checkpoint = (f"{tmp_dir}/{name}" for name in ("landing", "table", "checkpoint"))
    day = lambda n: T0 + dt.timedelta(days=n)
    url = "http://php.x.cn/t"
    runs = [[(1, day(0), url), (2, day(1), url), (2, day(1), url), (3, day(1), "junk"), (4, day(1), None)],
            [(2, day(1), url), (5, day(1), url), (6, day(2), url)], [(7, day(1), None)]]
    for run, rows in enumerate(runs, 1):
        spark.createDataFrame(rows, VISIT_SCHEMA).write.mode("append").parquet(landing)
        visits.land(spark, landing, table, checkpoint, run)
        if run == 1:
            written = sorted(map(tuple, visits.landed_days(spark, table).collect()))
            for path in glob.glob(f"{table}/day={day(0).date()}/**/*.parquet", recursive=True):
                with open(path, "wb") as file:
                    file.write(b"unreadable, made up for the test")
    assert written == [(1, day(0).date(), 1, 1), (1, day(1).date(), 1, 1)]
    later = spark.read.schema(visits.LANDED_SCHEMA).parquet(table).where(F.col("day") > day(0).date())
    assert sorted((r.run, r.visit_id) for r in later.collect()) == [(1, 2), (2, 5), (2, 6)]


def test_the_report_of_a_batch_goes_through_the_state_once(spark, tmp_dir):
    src, loc = os.path.join(tmp_dir, "in"), Locations(os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck"))
    batches = [[(k, T0, f"http://s{k % 2}.x.cn/t{k % 5}") for k in range(40)],
               [(3, T0, "http://s1.x.cn/t3"), (40, T0, "http://s0.x.cn/t0"), (41, T0, None), (42, T0, "junk"), (43, T0, "a://")],
               [(44, T0, None)]]
    updated, reports = [], []
    for n, rows in enumerate(batches):
        _land(spark, src, n, rows, VISIT_SCHEMA)
        query = visits.live_report(_stream(spark, src, VISIT_SCHEMA), loc.path("r"), loc.checkpoint, n=2, once=True)
        finish(query)
        updated.append([operator.numRowsUpdated for progress in query.recentProgress if progress.batchId == n
                        for operator in progress.stateOperators if operator.operatorName == "stateStoreSave"])
        report = spark.read.parquet(loc.path("r")).where(F.col("batch_id") == n)
        reports.append(sorted((r.subject, r.teacher, r.counts, r.sub_rk, r.g_rk) for r in report.collect()))
    assert updated == [[10], [2], [0]]
    first = [("s0", "t0", 4, 1, 1), ("s0", "t1", 4, 2, 1), ("s1", "t0", 4, 1, 1), ("s1", "t1", 4, 2, 1)]
    second = [("", "", 1, 1, 3), ("s0", "t0", 5, 1, 1), *[(*row[:4], 2) for row in first[1:]]]
    assert reports == [first, second, second]


def test_busy_visitors_are_those_of_all_lines_after_every_batch(spark, tmp_dir, monkeypatch):
    src, loc = os.path.join(tmp_dir, "in"), Locations(os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck"))
    rng, lines, plans = random.Random(5), [], []

    def noted(rows, *args):
        plans.append(plan_text(rows))
        write_latest(rows, *args)

    monkeypatch.setattr(access, "write_latest", noted)
    for n in range(4):
        # Requests made up for the test; every batch also brings late ones, a repeated one and lines that do not count.
        batch = [(int(rng.expovariate(0.7)), T0 + dt.timedelta(minutes=rng.randrange(60 * n, 60 * n + 90) if k % 4 else rng.randrange(300)))
                 for k in range(50)]
        lines += batch + batch[:1]
        text = [(f"{at:%Y%m%d%H%M%S}000000000|0.0.0.{ip}|x",) for ip, at in batch + batch[:1]]
        _land(spark, src, n, [*text, (None,), ("junk",), ("20260302000000000000000|junk",)], "line string")
        finish(access.busy_visitors(_stream(spark, src, "line string"), loc.path("b"), loc.checkpoint, once=True))
        want = collections.Counter((at - dt.timedelta(minutes=at.minute % 5 + 5 * k), ip) for ip, at in lines for k in range(12))
        busy = read_latest(spark, loc.path("b"), ["window_start", "ip_num"], ["hits"])
        assert {(r.window_start, r.ip_num): r.hits for r in busy.collect()} == {k: v for k, v in want.items() if v >= 3}
    # The 12 windows of a request are not shuffled.
    assert len(plans) == 4 and all(plan.index("Generate") < plan.index("Exchange") for plan in plans)
