"""Ranked search against a plain evaluation of every document for every item."""

import collections
import math
import random
import re

import pytest

from weft.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _ranked(docs, items, top):
    """(item_id, rank, doc_id, score) by scoring all documents."""
    counts = [(doc_id, collections.Counter(_words(text))) for doc_id, text in docs if doc_id is not None]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(term for _, c in counts for term in c)
    terms = collections.defaultdict(set)
    for item_id, text in items:
        terms[item_id] |= set(_words(text))
    rows = set()
    for item_id, wanted in terms.items():
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[:top])}
    return rows


@pytest.mark.parametrize("block_words, round_terms", [(4_000_000, 300_000), (150, 40)])
def test_same_ranking_as_scoring_every_document(spark, monkeypatch, block_words, round_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(ranked_search, "ROUND_TERMS", round_terms)
    rng = random.Random(5)
    vocabulary = [f"W{k}" for k in range(300)] + ["Über", "漢字"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(k, text(rng.choice([0, 1, 3, 20, 60]))) for k in range(400)]
    docs += [(1000 + k, "w0 w1 w1") for k in range(30)] + [(2000, None), (2001, "..."), (None, "w5"), (2002, text(9000))]
    items = [(f"i{k}", text(12)) for k in range(12)] + [("none", None), ("unmet", "xyzzy"), ("i1", "w250, w251"), (None, "w3")]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id string, text string"), top=7)
    assert set(map(tuple, found.collect())) == _ranked(docs, items, 7)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 2)], "doc_id int, text string, item_id string, rank int")
    items = spark.createDataFrame([(7, "A c", 1)], "item_id int, text string, doc_id int")
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs, items).collect()] == [(7, 1, 1)]
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []


def test_stored_benchmark_items(spark, sf):
    read = lambda name: list(map(tuple, spark.read.parquet(f"{sf}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()))
    assert set(map(tuple, ranked_search.benchmark_documents(spark, sf).collect())) == _ranked(
        read("documents"), read("benchmark"), 50)
