"""Stored tables of changes: folding, replays and bounded storage."""

import os
import random
from collections import Counter

from weft.operators import totals

SCHEMA = "word string, counts long"


def _files(path):
    return {d for d in os.listdir(path) if d.startswith(totals.SLOT)}


def test_added_counts_stay_right_over_many_changes_and_replays(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 3)
    path, rng, expected = os.path.join(tmp_dir, "t"), random.Random(1), Counter()
    for version in range(14):
        change = Counter(rng.choices("abcdef", k=version % 4))  # every fourth change is empty
        expected += change
        for _ in range(1 + version % 2):  # some are replayed
            totals.add_counts(spark.createDataFrame(list(change.items()), SCHEMA), path, version)
        if version in (2, 3, 8, 13):
            assert dict(map(tuple, totals.read_totals(spark, path, ["word"]).collect())) == expected
    assert len(_files(path)) <= 6 and _files(f"{path}-folded") == {f"{totals.SLOT}=0", f"{totals.SLOT}=1"}
    last = spark.read.parquet(f"{path}-folded").where(f"{totals.UPTO} = 11")
    assert last.count() == last.select("word").distinct().count()  # one row per key


def test_latest_values_before_a_replayed_change(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 2)
    path, states, current = os.path.join(tmp_dir, "t"), [], {}
    read = lambda before=None: dict(map(tuple, totals.read_latest(spark, path, ["word"], ["counts"], before).collect()))
    for version in range(9):
        change = {"ab"[version % 2]: version, f"k{version // 3}": -version}
        totals.write_latest(spark.createDataFrame(list(change.items()), SCHEMA), path, version, ["word"])
        states.append(dict(current))
        current.update(change)
        assert read() == current
        if version:
            assert read(version) == states[version]


def test_an_unfinished_snapshot_does_not_matter(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 2)
    path = os.path.join(tmp_dir, "t")
    row = lambda n: spark.createDataFrame([("a", n)], SCHEMA)
    for version in range(5):
        totals.add_counts(row(1), path, version)
    write = totals.write_slot

    def stopped(rows, target, slot):
        if target.endswith("-folded"):
            raise KeyboardInterrupt
        write(rows, target, slot)

    monkeypatch.setattr(totals, "write_slot", stopped)
    try:
        totals.add_counts(row(1), path, 5)
    except KeyboardInterrupt:
        pass
    assert totals.read_totals(spark, path, ["word"]).first().counts == 6
    monkeypatch.setattr(totals, "write_slot", write)
    totals.add_counts(row(1), path, 5)  # the replay
    totals.add_counts(row(1), path, 6)
    assert totals.read_totals(spark, path, ["word"]).first().counts == 7


def test_named_slices_count_once(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 2)
    path = os.path.join(tmp_dir, "t")
    for name in ["x", "y", "x", "z", "u", "y", "x"]:
        totals.merge_counts(spark.createDataFrame([("a", 1), (name, 1)], SCHEMA), path, name)
    assert dict(map(tuple, totals.read_totals(spark, path, ["word"]).collect())) == {"a": 4, "x": 1, "y": 1, "z": 1, "u": 1}
