"""Operators on small tables built here, checked by brute force."""

import random

from pyspark.sql import functions as F

from weft.operators.ordering import dense_rank_by_value, ordered_index, rank_by_value
from weft.operators.ranges import RangeSet, lookup
from weft.operators.ranking import top_n_per_group
from weft.operators.sketches import frequent_items, heavy_hitters
from weft.plans import iplocation

from .conftest import plan_text


def test_ordered_index_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 20), i) for i in range(500)]
    # one hot group holding most rows
    rows += [("hot", rng.randint(0, 5), 1000 + i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = {r.id: r.idx for r in ordered_index(
        df, [F.col("v").desc(), F.col("id").asc()], partition_by=["g"], name="idx").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: n + 1 for n, r in enumerate(members)})
    assert got == want
    glob = {r.id: r.idx for r in ordered_index(df, [F.col("id").asc()], name="idx").collect()}
    assert glob == {r[2]: n + 1 for n, r in enumerate(sorted(rows, key=lambda r: r[2]))}


def test_ranks_by_value(spark):
    counts = [9, 7, 7, 5, 7, 3]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "id int, counts long")
    dense = {r.id: r.rank for r in dense_rank_by_value(df, "counts").collect()}
    gaps = {r.id: r.rank for r in rank_by_value(df, "counts").collect()}
    assert [dense[i] for i in range(6)] == [1, 2, 2, 3, 2, 4]
    assert [gaps[i] for i in range(6)] == [1, 2, 2, 5, 2, 6]


def test_ranking_variants_on_ties(spark):
    # subject, teacher, counts: the three global ranks differ on these rows
    rows = [("x", "a", 9), ("x", "b", 7), ("x", "c", 7), ("x", "d", 5), ("y", "e", 7), ("y", "f", 3)]
    df = spark.createDataFrame(rows, "subject string, teacher string, counts long")
    order = [F.col("counts").desc(), F.col("teacher").asc()]
    top = top_n_per_group(df, ["subject"], order, 2)
    dense = {r.teacher: r.rank for r in dense_rank_by_value(top, "counts").collect()}
    assert dense == {"a": 1, "b": 2, "e": 2, "f": 3}
    before = top_n_per_group(rank_by_value(df, "counts"), ["subject"], order, 2)
    assert {r.teacher: r.rank for r in before.collect()} == {"a": 1, "b": 2, "e": 2, "f": 6}
    numbered = ordered_index(top, [F.col("counts").desc(), F.col("subject"), F.col("teacher")])
    assert {r.teacher: r.idx for r in numbered.collect()} == {"a": 1, "b": 2, "e": 3, "f": 4}
    assert "WindowGroupLimit" in plan_text(top)


def _rules(spark, rows):
    return spark.createDataFrame(rows, "start_num long, end_num long, province string")


def test_range_lookup_and_join_counts(spark):
    rules = _rules(spark, [(10, 19, "A"), (20, 20, "B"), (65530, 65540, "C")])
    points = spark.createDataFrame([(p,) for p in [9, 10, 19, 20, 21, 65535, 65536, 65541]],
                                   "ip_num long")
    hits = {r.province: r.counts for r in iplocation.province_hits(points, rules).collect()}
    assert hits == {"A": 2, "B": 1, "C": 2, iplocation.UNKNOWN: 3}
    joined = {r.province: r.counts for r in iplocation.range_join_hits(points, rules).collect()}
    assert joined == {"A": 2, "B": 1, "C": 2}
    overlapping = _rules(spark, [(10, 19, "A"), (20, 20, "B"), (65530, 65540, "C"), (15, 20, "D")])
    joined = {r.province: r.counts for r in iplocation.range_join_hits(points, overlapping).collect()}
    assert joined == {"A": 2, "B": 1, "C": 2, "D": 2}
    assert "NestedLoop" not in plan_text(iplocation.locate(points, overlapping))


def test_overlapping_rules_pick_greatest_start_then_smallest_end(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(120):
        s = rng.choice([rng.randint(0, 400), rng.randint(2**32 - 200, 2**32 + 200)])
        rows.append((s, s + rng.choice([0, 1, 5, 40, 300]), rng.choice("PQRS")))
    rows.append((0, 10**17, "W"))  # one rule covering everything, far past 2**32
    rows.append(rows[5])           # a repeated line
    points = [rng.randint(-5, 450) for _ in range(300)] + \
             [rng.randint(2**32 - 250, 2**32 + 600) for _ in range(300)] + [10**17, 10**17 + 1, -1]

    def brute(p):
        cover = [r for r in rows if r[0] <= p <= r[1]]
        return min(cover, key=lambda r: (-r[0], r[1], r[2]))[2] if cover else iplocation.UNKNOWN

    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, ip_num long")
    got = {r.id: r.province for r in iplocation.locate(df, _rules(spark, rows)).collect()}
    assert got == {i: brute(p) for i, p in enumerate(points)}
    pairs = {r.province: r.counts for r in iplocation.range_join_hits(df, _rules(spark, rows)).collect()}
    want = {}
    for p in points:
        for r in rows:
            if r[0] <= p <= r[1]:
                want[r[2]] = want.get(r[2], 0) + 1
    assert pairs == want


def test_overlaps_and_coalescing_by_brute_force(spark):
    rng = random.Random(11)
    rows = [(s, s + rng.randint(0, 30), rng.choice("XY")) for s in
            (rng.randint(0, 300) for _ in range(80))]
    rows += [(500, 510, "X"), (511, 520, "X"), (530, 540, "X")]  # touching, then a gap
    rules = _rules(spark, rows)
    uniq = sorted(set(rows))
    want = {(a + b) for i, a in enumerate(uniq) for b in uniq[i + 1:]
            if a[0] <= b[1] and b[0] <= a[1]}
    got = {tuple(r) for r in iplocation.rule_overlaps(rules).collect()}
    assert got == want
    runs = {}
    for prov in "XY":
        cells = sorted({x for s, e, p in uniq if p == prov for x in range(s, e + 1)})
        start = prev = None
        for x in cells + [None]:
            if start is None:
                start = prev = x
            elif x is not None and x == prev + 1:
                prev = x
            else:
                inside = {(s, e) for s, e, p in uniq if p == prov and start <= s and e <= prev}
                runs[(prov, start)] = (prev, len(inside))
                start = prev = x
    got_runs = {(r.province, r.start_num): (r.end_num, r.rules)
                for r in iplocation.coalesce_ranges(rules).collect()}
    assert got_runs == runs


def test_lookup_side_stays_bounded(spark):
    intervals = spark.createDataFrame([(0, 2**62, "all")], "lo long, hi long, province string")
    pts = spark.createDataFrame([(5,), (2**40,), (-3,)], "ip_num long")
    got = sorted((r.ip_num, r.province) for r in lookup(pts, "ip_num", intervals, ["province"]).collect())
    assert got == [(-3, None), (5, "all"), (2**40, "all")]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    items = rng.choices(vocab, weights, k=60000)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    total = len(items)
    exact = {}
    for w in items:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r.counts_est for r in heavy_hitters(df, "word", 0.001, 0.0005).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total
    small = {r.word: r.counts_est for r in frequent_items(df, "word", 50).collect()}
    for w, est in small.items():
        assert exact[w] - total / 51 <= est <= exact[w]


def test_load_delimited_strict_and_lenient(spark):
    from weft.operators.parsing import load_delimited
    lines = spark.createDataFrame([("aa 30 99",), ("bb 29 9999",), ("cc x 98",), ("dd",)], "value string")
    fields = [("name", 0, "string"), ("age", 1, "int"), ("fv", 2, "int")]
    kept = load_delimited(lines, " ", fields, on_error="drop")
    assert sorted(tuple(r) for r in kept.collect()) == [("aa", 30, 99), ("bb", 29, 9999)]
    import pytest
    with pytest.raises(Exception):
        load_delimited(lines, " ", fields).collect()


def test_range_join_rows_keep_overlaps_and_repeats(spark):
    rows = [(10, 19, "A"), (20, 20, "B"), (65530, 65540, "C"), (15, 20, "D"), (15, 20, "D")]
    ranges = RangeSet(_rules(spark, rows))
    pts = spark.createDataFrame([(p,) for p in [9, 10, 19, 20, 21, 65535, 65536, 65541, 16]],
                                "ip_num long")
    got = sorted((r.ip_num, r.province) for r in
                 ranges.join_points(pts, "ip_num", ["province"]).collect())
    want = sorted((p, r[2]) for p in [9, 10, 19, 20, 21, 65535, 65536, 65541, 16]
                  for r in rows if r[0] <= p <= r[1])
    assert got == want


def test_sql_word_count_matches_dataframe_count(spark, sf):
    from weft.plans import words
    lines = words.distinct_lines(spark.read.parquet(sf + "/corpus_lines.parquet"))
    via_sql = [tuple(r) for r in words.sql_word_count(spark, lines).collect()]
    counted = words.count_words(words.words(lines)).collect()
    assert sorted(via_sql) == sorted(tuple(r) for r in counted)
    assert via_sql == sorted(via_sql, key=lambda r: (-r[1], r[0]))


def test_lookup_refines_crowded_buckets(spark):
    rng = random.Random(21)
    # 600 narrow disjoint intervals inside one 2**16 bucket, some in a
    # bucket above 2**32, and a wide interval spanning buckets
    starts = sorted(rng.sample(range(0, 65536, 50), 600))
    rows = [(s, s + rng.randint(0, 40), f"n{i}") for i, s in enumerate(starts)]
    base = 2**40
    rows += [(base + s * 1000, base + s * 1000 + 900, f"h{i}") for i, s in enumerate(range(0, 400))]
    rows += [(70000, 300000, "wide")]
    intervals = spark.createDataFrame(rows, "lo long, hi long, province string")
    points = [rng.randint(0, 70000) for _ in range(2000)] + [rng.randint(base, base + 400000) for _ in range(800)]
    points += [65535, 65536, 70000, 300000, 300001, -1, base, base + 900, base + 901]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, ip_num long")

    def brute(p):
        hit = [r[2] for r in rows if r[0] <= p <= r[1]]
        return hit[0] if hit else None

    got = {r.id: r.province for r in lookup(df, "ip_num", intervals, ["province"]).collect()}
    assert got == {i: brute(p) for i, p in enumerate(points)}


def test_no_rules_leaves_every_point_unknown(spark):
    rules = _rules(spark, [])
    points = spark.createDataFrame([(p,) for p in [9, 10, 19, 20, 21, 65535, 65536, 65541]], "ip_num long")
    assert {r.province: r.counts for r in iplocation.province_hits(points, rules).collect()} == {
        iplocation.UNKNOWN: 8}
    assert iplocation.range_join_hits(points, rules).count() == 0
    assert iplocation.rule_overlaps(rules).count() == 0
    assert iplocation.coalesce_ranges(rules).count() == 0


def test_highest_values_and_crowded_top_bucket(spark):
    top = 10**18 - 1  # the largest bound a rule line can hold (18 digits)
    rows = [(top - 10 * i - 5, top - 10 * i, f"t{i}") for i in range(40)] + [(0, 0, "zero")]
    points = [top, top - 3, top - 5, top - 6, top - 395, 0, 1, -1]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, ip_num long")
    got = {r.id: r.province for r in iplocation.locate(df, _rules(spark, rows), unknown=None).collect()}
    want = {}
    for i, p in enumerate(points):
        hit = [r[2] for r in rows if r[0] <= p <= r[1]]
        want[i] = hit[0] if hit else None
    assert got == want


def test_heavy_hitters_of_nothing_and_of_sparse_partitions(spark):
    empty = spark.createDataFrame([], "word string").repartition(3)
    assert heavy_hitters(empty, "word").count() == 0
    few = spark.createDataFrame([("a",), ("a",), ("b",)], "word string").repartition(8)
    got = {r.word: r.counts_est for r in heavy_hitters(few, "word", 0.4, 0.1).collect()}
    # "a" (2/3) must be reported; "b" (1/3) lies between support - tolerance and support
    assert got.get("a") == 2 and set(got) <= {"a", "b"}
