"""The jobs over stored tables against plain evaluations of every column, on small tables made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from weft.llm import (
    decontamination, language_model, license_scan, near_duplicates, packing, quality_rules, rule_ensemble, toxicity)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _lowered(text, word):
    return word.findall((text or "").translate(LOWER))


def _prose(rng, count):
    return " ".join(rng.choice("Alder birch cedar elm, fir hazel larch. maple oak pine rowan willow the of and is".split())
                    + rng.choice(["", "", str(rng.randrange(30))]) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables, and the rows of documents and benchmark."""
    rng = random.Random(4)
    bench = [("b1", _prose(rng, 40)), ("b2", "Only five words in here"), ("b10", _prose(rng, 13)), ("b3", None), ("b4", " -- ")]
    texts = [None, "", " \n\t", "one", "GENERAL public license, version 2; cc-by or CC BY. All rights\nreserved.",
             bench[0][1], "Intro. " + " ".join(bench[0][1].split()[5:25]) + " outro", _prose(rng, 900) + " " + bench[2][1],
             "so only five words in here, and more", "# % $ & | < > * " * 9, "\n".join(["the same line again"] * 12 + ["", " "]),
             _prose(rng, 9000), "Ünïcode wörter " * 15]
    base = _prose(rng, 120)
    texts += [base, base.upper(), base + " tail", " ".join(base.split()[:100])]
    texts += [_prose(rng, rng.randrange(30, 90)) for _ in range(120)]
    texts += [_prose(rng, 40) + " you vile grotbag, grotbags all" for _ in range(60)]
    docs = [(3 * i + 1, t, "xx", "web", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    # Columns besides those that the jobs need have the names of their results.
    write([(*d, 1, "x", 0.5) for d in docs],
          "doc_id long, text string, lang string, source string, n_chars long, n_words int, labels string, score double", "documents")
    write(bench, "item_id string, text string", "benchmark")
    toxic = lambda t: int("grotbag" in (t or ""))
    write([(d[0], 1 - toxic(d[1]), toxic(d[1])) for d in docs[17:]], "doc_id long, quality int, toxic int", "labels")
    return folder, [d[:2] for d in docs], bench


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_licenses(spark, tables):
    folder, docs, _ = tables
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    wanted = []
    for doc_id, text in docs:
        words = _lowered(text, PLAIN)
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        places = [i for i, _ in at]
        wanted.append((doc_id, len(words), len(at), min(places, default=None), max(places, default=None),
                       ",".join(sorted({label for _, label in at}))))
    found = license_scan.document_licenses(spark, folder)
    assert _rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(wanted, key=str)
    for row in found.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    sets = {}
    for doc_id, text in docs:
        words = _lowered(text, SPACED)
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    wanted = [(i, len(s), group[i], group[i] == i) for i, s in sets.items()]
    assert _rows(near_duplicates.document_near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == sorted(
        wanted, key=str)


def test_likelihoods(spark, tables):
    folder, docs, _ = tables
    tokens = {i: [*_lowered(t, SPACED), "\n"] for i, t in docs}
    counts = Counter(w for i, ws in tokens.items() if not _fold(i, 7, 2) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language_model.document_likelihoods(spark, folder).collect()}
    assert len(found) == len(docs)
    for i, words in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            _fold(i, 7, 2), len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel=1e-9)
        assert row.score < 0


def test_contamination(spark, tables):
    folder, docs, bench = tables
    windows = {}
    for item_id, text in bench:
        words = _lowered(text, PLAIN)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item_id)
    wanted = []
    for doc_id, text in docs:
        words, hit, items = _lowered(text, PLAIN), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))):
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted.append((doc_id, len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)))
    assert any(w[5] for w in wanted) and any(w[2] and not w[5] for w in wanted)
    assert _rows(decontamination.document_contamination(spark, folder),
                 "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(wanted, key=str)


def test_packing(spark, tables):
    folder, docs, _ = tables
    tokenizer = Tokenizer.from_file(f"{packing.os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")
    rows = packing.document_packing(spark, folder).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for doc_id, text in docs:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            piece = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(piece), len(ids))
            at += r.length
        assert at == len(ids)


def test_quality_rules(spark, tables):
    folder, docs, _ = tables
    wanted = []
    for doc_id, text in docs:
        words, repeated = SPACED.findall(text or ""), set()
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if seen[tuple(words[i:i + 8])] > 1:
                repeated |= set(range(i, i + 8))
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        wanted.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(repeated), failed))
    found = quality_rules.document_quality_rules(spark, folder)
    assert _rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(
        wanted, key=str)
    assert not found.where("base_failed AND kept").count() and found.where("kept").count()


@pytest.mark.parametrize("job, folds, fold, label", [
    (rule_ensemble.document_quality_scores, 3, 1, 0), (toxicity.document_toxicity, 5, 0, 1)])
def test_classifiers(spark, tables, job, folds, fold, label):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: _fold(i, folds, fold) for i, _ in docs}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found.values())
    if label:  # the made-up insult tells the classes apart
        marked = [found[i].predicted for i, t in docs if "grotbag" in (t or "") and found[i].held_out]
        assert np.mean(marked) > 0.8


@pytest.fixture(scope="module")
def stages(spark, tables):
    """What every stage of the pipeline returns for the tables."""
    docs, out = spark.read.parquet(f"{tables[0]}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables[0]).checkpoint()
        out[name] = docs
    return out


def test_stages_of_the_pipeline_take_effect(spark, tables, stages):
    folder, docs, _ = tables
    texts, ids = dict(docs), {name: [r.doc_id for r in df.select("doc_id").collect()] for name, df in stages.items()}
    first = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert all(df.columns == first for name, df in stages.items() if name != "packing")
    judged = {r.doc_id: r.kept for r in quality_rules.document_quality_rules(spark, folder).collect()}
    assert sorted(ids["quality rules"]) == sorted(i for i, kept in judged.items() if kept)
    left = [texts[i] for i in ids["near duplicates"]]
    assert len(left) == len(set(map(str.lower, left)))
    spoilt = {r.doc_id for r in decontamination.document_contamination(spark, folder).collect() if r.contaminated}
    assert set(ids["benchmark decontamination"]) == set(ids["near duplicates"]) - spoilt
    assert set(ids["packing"]) == set(ids["benchmark decontamination"])


def test_pipeline_of_an_empty_table_and_repeated_ids(spark, tables, tmp_dir):
    folder, docs, _ = tables
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_dir}/none/{name}.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
    table.unionByName(table).write.parquet(f"{tmp_dir}/documents.parquet")
    once, twice = (corpus_pipeline.run(spark, f).select("doc_id").distinct().count() for f in (folder, tmp_dir))
    assert once == twice
