"""Jobs without expected-result SQL, checked against plain-Python computations on
the same tables (read with pyarrow)."""

import collections
import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from weft.plans import iplocation, visits, words
from weft.sources.tables import read_table, stream_table
from weft.streaming import jobs


def _rows(sf, table):
    return pq.read_table(os.path.join(sf, f"{table}.parquet")).to_pylist()


def _split(line):
    """The JVM's String.split(" "): trailing empty tokens dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _record_words(records):
    for r in records:
        if r["value"] is not None:
            yield from _split(r["value"].decode("utf-8", "replace"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    """The brute-force checks run on the regular tables and on the odd copy."""
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def records(sf):
    return _rows(sf, "kafka_messages")


def test_kafka_word_counts_per_batch_running_upsert(spark, sf, records):
    want = collections.Counter(_record_words(records))
    per_batch = jobs.kafka_word_count_per_batch(spark, sf).collect()
    summed = collections.Counter()
    for r in per_batch:
        assert r.counts > 0
        summed[r.word] += r.counts
    assert summed == want
    assert {r.word: r.counts for r in jobs.kafka_running_word_count(spark, sf).collect()} == want
    assert {r.word: r.counts for r in jobs.stream_word_totals_upsert(spark, sf).collect()} == want
    assert {r.word: r.counts for r in jobs.stream_word_totals_fold(spark, sf).collect()} == want


def test_event_windows(spark, sf, records):
    want = collections.Counter()
    for r in records:
        if r["value"] is None:
            continue
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        start = dt.datetime(1970, 1, 1) + dt.timedelta(
            seconds=(ts - dt.datetime(1970, 1, 1)).total_seconds() // 5 * 5)
        for w in _split(r["value"].decode("utf-8", "replace")):
            want[(start, w)] += 1
    got = {(r.window_start, r.word): r.counts
           for r in jobs.kafka_word_count_event_windows(spark, sf).collect()}
    assert got == dict(want)


def test_offset_ledger_laws(spark, sf, records):
    ledger = jobs.kafka_offset_ledger(spark, sf).collect()
    by_part = collections.defaultdict(list)
    for r in ledger:
        by_part[(r.topic, r.partition)].append((r.batch_id, r.from_offset, r.until_offset))
    offsets = collections.defaultdict(set)
    for r in records:
        offsets[(r["topic"], r["partition"])].add(r["offset"])
    assert set(by_part) == set(offsets)
    for key, ranges in by_part.items():
        ranges.sort()
        assert ranges[0][1] == min(offsets[key]) and ranges[-1][2] == max(offsets[key]) + 1
        for (_, _, until), (_, start, _) in zip(ranges, ranges[1:]):
            assert until == start


def test_resumable_ingest_starts_at_saved_positions(spark, sf, records):
    commits = _rows(sf, "consumer_offsets")
    latest = {}
    for c in commits:
        if c["group_id"] != "ingest-a":
            continue
        key = (c["topic"], c["partition"])
        if key not in latest or (c["committed_at"], c["until_offset"]) > latest[key]:
            latest[key] = (c["committed_at"], c["until_offset"])
    want = {}
    for r in records:
        start = latest.get((r["topic"], r["partition"]), (None, None))[1]
        if start is None or r["offset"] >= start:
            value = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
            want[(r["topic"], r["partition"], r["offset"])] = value
    got = jobs.kafka_resumable_ingest(spark, sf).collect()
    assert len(got) == len(want)
    assert {(r.topic, r.partition, r.offset): r.value for r in got} == want


def test_from_latest_counts_later_records_only(spark, sf):
    records = read_table(spark, sf, "kafka_messages")
    half = records.agg(F.avg("offset")).first()[0]
    present = records.where(F.col("offset") < half)
    ends = {(r.topic, r.partition): r.end for r in present.groupBy("topic", "partition").agg(
        F.max("offset").alias("end")).collect()}
    want = collections.Counter()
    for r in records.collect():
        if r.value is not None and r.offset > ends.get((r.topic, r.partition), -1):
            want.update(_split(r.value.decode("utf-8", "replace")))
    got = collections.Counter()
    for r in jobs.word_count_from_latest(stream_table(spark, sf, "kafka_messages"), present).collect():
        got[r.word] += r.counts
    assert want and got == want


def test_socket_style_per_batch_counts(spark, sf):
    lines = _rows(sf, "corpus_lines")
    want = collections.Counter(w for r in lines for w in _split(r["value"]))
    got = collections.Counter()
    for r in jobs.socket_word_count_per_batch(spark, sf).collect():
        got[r.word] += r.counts
    assert got == want


def test_sketches_within_stated_errors(spark, sf):
    lines = {(r["file_name"], r["line_no"]): r["value"] for r in _rows(sf, "corpus_lines")}
    exact = collections.Counter(w for v in lines.values() for w in _split(v))
    total = sum(exact.values())
    est = words.approx_distinct_words(spark, sf).first()[0]
    assert abs(est - len(exact)) <= 0.03 * len(exact)
    top = {r.word: r.counts_est for r in words.approx_top_words(spark, sf).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in top
        if c < 0.0005 * total:
            assert w not in top
    assert all(abs(top[w] - exact[w]) <= 0.0005 * total for w in top)
    exact_teachers = collections.defaultdict(set)
    for r in visits.visit_rows(spark.read.parquet(os.path.join(sf, "visit_log.parquet"))).collect():
        exact_teachers[r.subject].add(r.teacher)
    for r in visits.approx_distinct_teachers_per_subject(spark, sf).collect():
        n = len(exact_teachers[r.subject])
        assert abs(r.teachers_est - n) <= 0.05 * n


def test_nested_lists_and_text_outputs(spark, sf, tmp_dir):
    counts = {(r.subject, r.teacher): r.counts for r in visits.subject_teacher_counts(spark, sf).collect()}
    per_subject = collections.defaultdict(list)
    for (s, t), c in counts.items():
        per_subject[s].append((t, c))
    for s in per_subject:
        per_subject[s].sort(key=lambda x: (-x[1], x[0]))
    lists = {r.subject: [(e.teacher, e.counts) for e in r.teachers]
             for r in visits.subject_teacher_lists(spark, sf).collect()}
    assert lists == dict(per_subject)
    nested = {r.subject: [(e.sub_rk, e.teacher, e.counts) for e in r.top]
              for r in visits.subject_top_teachers_nested_job(spark, sf, out=tmp_dir + "/n").collect()}
    assert nested == {s: [(i + 1, t, c) for i, (t, c) in enumerate(v[:10])] for s, v in per_subject.items()}
    visits.favorite_teacher_job(spark, sf, out=tmp_dir + "/fav")
    text = [line.rstrip("\n") for f in sorted(glob.glob(tmp_dir + "/fav/text/part-*"))
            for line in open(f, encoding="utf-8")]
    teacher_totals = collections.Counter()
    for (s, t), c in counts.items():
        teacher_totals[t] += c
    ordered = sorted(teacher_totals.items(), key=lambda x: (-x[1], x[0]))
    assert len(text) == len(ordered)
    assert [int(line.rsplit(",", 1)[1][:-1]) for line in text] == [c for _, c in ordered]


def _lines(folder):
    return [line for f in sorted(glob.glob(f"{folder}/part-*")) for line in open(f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def test_written_lines_hold_one_row_each(spark, tmp_dir):
    # Words and teachers with line feeds and backslashes, made up for the test.
    spark.createDataFrame([("f", 1, "b a\nx b"), ("f", 2, "c\\n b a\nx"), ("f", 2, "c\\n b a\nx")],
                          "file_name string, line_no long, value string").write.parquet(f"{tmp_dir}/corpus_lines.parquet")
    words.word_count_job(spark, tmp_dir, out=f"{tmp_dir}/words")
    assert _lines(f"{tmp_dir}/words/text") == ["(b,3)", "(a\\nx,2)", "(c\\\\n,1)"]
    urls = ["http://s.x/t\nu", "http://s.x/t\nu", "http://s.x/a", "http://r.x/z"]
    spark.createDataFrame([(i, None, u) for i, u in enumerate(urls)], "visit_id long, logged_at timestamp, line string"
                          ).write.parquet(f"{tmp_dir}/visit_log.parquet")
    visits.favorite_teacher_job(spark, tmp_dir, out=f"{tmp_dir}/teachers")
    assert _lines(f"{tmp_dir}/teachers/text") == ["(t\\nu,2)", "(a,1)", "(z,1)"]
    visits.subject_teacher_counts_job(spark, tmp_dir, out=f"{tmp_dir}/pairs")
    assert _lines(f"{tmp_dir}/pairs/text") == ["((s,t\\nu),2)", "((r,z),1)", "((s,a),1)"]
    visits.subject_top_teachers_nested_job(spark, tmp_dir, out=f"{tmp_dir}/nested")
    assert _lines(f"{tmp_dir}/nested/text") == ["(r,[(1,z,1)])", "(s,[(1,t\\nu,2),(2,a,1)])"]


def test_counting_text_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.txt", "w", encoding="utf-8", newline="") as file:
        file.write("b  a\r\n\nb\n")
    counts = words.count_text_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert {r.word: r.counts for r in counts.collect()} == {"b": 2, "": 2, "a\r": 1}
    assert _lines(f"{tmp_dir}/out/text") == ["(,2)", "(b,2)", "(a\r,1)"]


def test_quarantines_hold_the_malformed_lines(spark, tmp_dir):
    def quarantined(job, table, rows, schema, folder, column="line"):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{table}.parquet")
        job(spark, tmp_dir, out=f"{tmp_dir}/{folder}")
        return sorted(map(str, (r[column] for r in spark.read.parquet(f"{tmp_dir}/{folder}/tagged").where(
            "status = 'quarantine'").collect())))

    assert quarantined(visits.parse_visit_urls, "visit_log", [(1, None, "http://a.b/c"), (2, None, "junk"), (3, None, None)],
                       "visit_id long, logged_at timestamp, line string", "v") == ["None", "junk"]
    assert quarantined(iplocation.parse_ip_rules, "ip_rules", [("#",), ("a|b|1|2|c|d|P",), ("a|b|3|2|c|d|P",)], "line string", "r") == [
        "#", "a|b|3|2|c|d|P"]
    assert quarantined(iplocation.parse_access_ips, "access_log", [("t|1.2.3.4|",), ("t",), ("t|x|",)], "line string", "a") == [
        "t", "t|x|"]


def test_partitioned_output_has_one_folder_per_subject(spark, sf, tmp_dir):
    rows = visits.subject_partitioned_top_teachers_job(spark, sf, n=10, out=tmp_dir).collect()
    folders = glob.glob(os.path.join(tmp_dir, "by_subject", "subject=*"))
    assert len(folders) == len({r.subject for r in rows})
    for folder in folders:
        ranks = []
        for f in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
            ranks += pq.ParquetFile(f).read().column("sub_rk").to_pylist()
        assert ranks == sorted(ranks)


def test_kafka_starting_offsets_and_messages(spark, sf):
    import json
    from weft.sources.kafka import offsets_json
    from weft.plans.kafka import partition_ends, start_positions
    records = spark.read.parquet(os.path.join(sf, "kafka_messages.parquet"))
    commits = spark.read.parquet(os.path.join(sf, "consumer_offsets.parquet"))
    spec = json.loads(offsets_json(start_positions(commits, "ingest-a"), partition_ends(records)))
    parts = {(r.topic, r.partition) for r in records.select("topic", "partition").distinct().collect()}
    assert {(t, int(p)) for t, ps in spec.items() for p in ps} == parts
    saved = {(r.topic, r.partition): r.start for r in start_positions(commits, "ingest-a").collect()}
    for t, ps in spec.items():
        for p, start in ps.items():
            assert start == saved.get((t, int(p)), -2)
    messages = jobs.kafka_publish_lines(spark, sf)
    lines = [r["value"] for r in _rows(sf, "corpus_lines")]
    got = [r.value for r in messages.collect()]
    assert all(r.key is None for r in messages.collect())
    assert collections.Counter(bytes(v).decode("utf-8") for v in got) == collections.Counter(lines)


def test_large_group_is_written_in_order_by_many_tasks(spark, tmp_dir):
    from weft.sources.files import write_by_group
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(4)
    write_by_group(df, os.path.join(tmp_dir, "out"), "g", ["k"], num_partitions=4)
    files = sorted(glob.glob(os.path.join(tmp_dir, "out", "g=hot", "part-*.parquet")))
    assert len(files) > 1
    keys = [k for f in files for k in pq.ParquetFile(f).read().column("k").to_pylist()]
    assert keys == list(range(5000))


def test_late_records_across_blocks_by_brute_force(spark):
    import random
    from weft.plans.kafka import late_records
    rng = random.Random(9)
    rows = []
    for part in range(3):
        offsets = sorted(rng.sample(range(0, 2**31), 400)) + list(range(5000, 5100))
        for o in offsets:
            rows.append(("t", part, o, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rng.randint(0, 10**6))))
    rows += rows[:20]  # redelivered copies
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.lateness_us for r in late_records(df).collect()}
    want = {}
    for part in range(3):
        seen = sorted({(o, ts) for t, p, o, ts in rows if p == part})
        best = None
        for o, ts in seen:
            if best is not None and ts < best:
                want[(part, o)] = (best - ts) // dt.timedelta(microseconds=1)
            best = ts if best is None or ts > best else best
    assert got == want


def test_pair_count_text_lines(spark, sf, tmp_dir):
    counts = {(r.subject, r.teacher): r.counts
              for r in visits.subject_teacher_counts_job(spark, sf, out=tmp_dir).collect()}
    text = [line.rstrip("\n") for f in sorted(glob.glob(tmp_dir + "/text/part-*"))
            for line in open(f, encoding="utf-8")]
    ordered = sorted(counts.items(), key=lambda x: (-x[1], x[0][0], x[0][1]))
    assert text == [f"(({s},{t}),{c})" for (s, t), c in ordered]


def test_text_round_trip_and_directory_stream(spark, tmp_dir):
    from weft.sources.files import read_text, write_text_lines
    from weft.sources.tables import stream_table
    from weft.streaming.common import finish, start
    # lines made up for the test, with spaces, tabs, an empty line and non-ASCII text
    lines = ["a b", " lead", "tab\there", "", "中文 行", "trail  "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    write_text_lines(df.orderBy("i"), os.path.join(tmp_dir, "text"), F.col("v"))
    assert [r.value for r in read_text(spark, os.path.join(tmp_dir, "text")).collect()] == lines
    root = os.path.join(tmp_dir, "tables")
    df.coalesce(2).write.parquet(os.path.join(root, "lines.parquet"))
    stream = stream_table(spark, root, "lines", max_files_per_trigger=1)
    out = os.path.join(tmp_dir, "copied")
    finish(start(stream.writeStream.format("parquet").option("path", out), tmp_dir + "/ck", True))
    assert sorted(r.v for r in spark.read.parquet(out).collect()) == sorted(lines)
