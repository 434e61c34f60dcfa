"""Toxicity scores of texts whose insults may be disguised.

Words written with digits and symbols for letters, with letters drawn out, or
spaced letter by letter are read as a lattice of characters. A Viterbi search
under a letter model of the corpus picks the likeliest plain spelling, and the
restored words are scored by what was learnt from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rule_ensemble import training_rows
from .statistics import SPACE, run_hashes
from .texts import in_fold, text_bytes

MAX_TRAINING_ROWS = 20_000
# The lexicon is a model of bounded size: the strongest terms are kept.
MAX_TERMS = 20_000
PREFIXES = (4, 5, 6)  # word beginnings that can be terms, so that inflected forms count together
LETTERS = 27  # a to z, and one sign for everything else

# Letters that a digit or symbol may stand for.
_LOOKS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
          "|": "il", "+": "t"}
_SWAP_COST, _REPEAT_COST = 0.5, 0.5
_SIGNS = "".join(_LOOKS)
_SWAP = f"[{re.escape(_SIGNS)}]"
_ANY = f"[a-z{re.escape(_SIGNS)}]"
# A run of letters and signs that holds both; every part of the pattern is matched once and never given back.
_MIXED = f"(?<!{_ANY})(?P<mixed>(?:[a-z]++{_SWAP}|{_SWAP}++[a-z]){_ANY}*+)"
_SPACED = f"(?<![^\\W_]){_ANY}(?:[ ._*-]{_ANY}){{3,}}(?![^\\W_])"
_DRAWN = r"(?<![^\W_])(?=[a-z]*?([a-z])\2\2)[a-z]++(?![^\W_])"
_DISGUISED = re.compile(f"{_SPACED}|{_MIXED}|{_DRAWN}")
_BOTH = re.compile(f"[a-z]{_SWAP}|{_SWAP}[a-z]")
_TWICE = re.compile(r"(.)[ ._*-]?\1", re.S)
_THRICE = re.compile(r"([a-z])\1\1")
_SYMBOL = re.compile(r"[^\W_]*+(.)", re.S)  # up to the first sign that is no digit
_WORD = re.compile(r"[^\W\d_]+")
_CODES = np.full(256, 0, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after another, over all texts; 0 stands for the sides of a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS * LETTERS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = _CODES[np.frombuffer(text, np.uint8)]
                total += np.bincount(codes[:-1] * LETTERS + codes[1:], minlength=len(total)) if len(codes) > 1 else 0
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["pair", "n"])

    counts = np.ones(LETTERS * LETTERS)
    for row in docs.select(text_bytes().alias("text")).mapInArrow(run, "pair int, n long").groupBy("pair").agg(
            F.sum("n").alias("n")).collect():  # one row for each pair of letters
        counts[row.pair] += row.n
    table = counts.reshape(LETTERS, LETTERS)
    return np.log(table / table.sum(1, keepdims=True))


def restore(disguised: str, model: np.ndarray, doubles: bool = False) -> str:
    """The likeliest plain spelling of a disguised word; with ``doubles``, signs written twice stay two letters."""
    signs = re.sub("[ ._*-]", "", disguised)
    rows = model.tolist()
    steps: list[list[tuple[int, str]]] = []  # for every run of a sign, what each reading of it follows, and its letters
    scores, lasts = [0.0], [0]
    for sign, run in groupby(signs):
        count, step, reached, codes = len(list(run)), [], [], []
        for letter in _LOOKS.get(sign, sign):
            code = ord(letter) - 96
            swapped = 0.0 if letter == sign else _SWAP_COST
            for times in range(2 if doubles and count == 2 else 1, min(count, 2) + 1):
                cost = swapped + _REPEAT_COST * (times != count)
                totals = [score + rows[last][code] + (times - 1) * rows[code][code] - cost for score, last in zip(scores, lasts)]
                before = totals.index(max(totals))
                step.append((before, letter * times))
                reached.append(totals[before])
                codes.append(code)
        steps.append(step)
        scores, lasts = reached, codes
    ends = [score + rows[last][0] for score, last in zip(scores, lasts)]
    at, spelling = ends.index(max(ends)), []
    for step in reversed(steps):
        at, letters = step[at]
        spelling.append(letters)
    return "".join(reversed(spelling))


def mixed_word(found: re.Match) -> tuple[int, int]:
    """Bounds of the word within a run of letters and signs: like any word, it has no letter or digit beside it."""
    start, end = found.span()
    text = found.string
    if start and text[start - 1].isalnum():
        symbol = _SYMBOL.match(text, start, end)
        start = symbol.end() if symbol else end
    if end < len(text) and text[end].isalnum():
        while end > start and text[end].isalnum():
            end -= 1
    return start, end


def readings(disguised: str, model: np.ndarray) -> str:
    """Plain spellings of a disguised word, one after the other.

    Signs at its end may be letters or not belong to it, as in "a word!".
    """
    found = [restore(disguised, model)]
    if _TWICE.search(disguised):
        found.append(restore(disguised, model, True))
    word = disguised.rstrip(_SIGNS + " ._*-")
    if word != disguised:
        found += [readings(word, model) if _DISGUISED.fullmatch(word) else word]
    return " ".join(dict.fromkeys(found))


def plain_text(text: str, model: np.ndarray, known: dict[str, str]) -> str:
    """The lower-cased text with disguised words restored; ``known`` remembers them."""
    def plain(found: re.Match) -> str:
        start, end = mixed_word(found) if found["mixed"] else found.span()
        word = found.string[start:end]
        if found["mixed"] and not _BOTH.search(word) and not _THRICE.search(word):
            return found[0]
        if word not in known:
            if len(known) > 100_000:
                known.clear()
            known[word] = readings(word, model)
        return found.string[found.start():start] + known[word] + found.string[end:found.end()]

    return _DISGUISED.sub(plain, text.lower())


def terms(word: str) -> list[str]:
    """The word, and its beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Letter model, weights of terms, and the logistic function of a text's evidence."""

    letters: np.ndarray
    weights: dict[str, float]
    bias: float
    slopes: tuple[float, float] = (0.0, 0.0)

    def evidence(self, text: str, restored: dict[str, str], known: dict[str, float]) -> tuple[float, float]:
        """Largest weight of a word in the text, and the logarithm of their sum."""
        if len(known) > 300_000:
            known.clear()
        found = []
        for word in set(_WORD.findall(plain_text(text, self.letters, restored))):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = max(self.weights.get(t, 0.0) for t in terms(word))
            if weight:
                found.append(weight)
        return max(found, default=0.0), math.log1p(sum(found))


def term_weights(rows: DataFrame, letters: np.ndarray, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Log odds of the terms that toxic texts (text, label 1) hold clearly more often than others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall(plain_text(text.decode(), letters, restored)))
                counts[label].update({t for w in words for t in terms(w)})
            both = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), pa.array([counts[0][t] for t in both], pa.int64()),
                 pa.array([counts[1][t] for t in both], pa.int64())], names=["term", "clean", "toxic"])

    clean, toxic = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    counted = rows.select(text_bytes().alias("text"), "label").mapInArrow(run, "term string, clean long, toxic long")
    counted = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # Twice the log likelihood ratio against terms that ignore the label.
    surprise = 2 * F.col("toxic") * F.log(F.col("toxic") * (clean + toxic) / ((F.col("toxic") + F.col("clean")) * toxic))
    chosen = counted.where("toxic > 2").select("term", odds.alias("odds"), surprise.alias("surprise")).where(
        "odds > 1.5 AND surprise > 18").orderBy(F.desc("surprise"), "term").limit(max_terms)
    return {r.term: r.odds for r in chosen.collect()}


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic). Near copies with the same label count once."""
    letters = letter_model(docs)
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), f"[{SPACE}]+"), "")
    rows = training_rows(docs, labels.where(F.col("toxic").isin(0, 1)), "toxic", max_rows).select(
        "text", F.col("label").cast("int").alias("label"),
        F.coalesce(F.array_min(run_hashes(words, 4)), F.xxhash64("text")).alias("sketch"))
    rows = rows.dropDuplicates(["sketch", "label"]).persist()
    try:
        count, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
        constant = ToxicityModel(letters, {}, math.log((toxic + 1) / (count - toxic + 1)) if toxic else -5.0)
        if toxic in (0, count):
            return constant
        model = ToxicityModel(letters, term_weights(rows, letters), 0.0)
        measured = with_evidence(rows, model, "label").select(F.col("label").cast("double").alias("label"), "most", "all")
        vectors = VectorAssembler(inputCols=["most", "all"], outputCol="features").transform(measured)
        line = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors)
        return ToxicityModel(letters, model.weights, float(line.intercept), tuple(map(float, line.coefficients)))
    finally:
        rows.unpersist()


def with_evidence(docs: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    """(``key``, most, all): the evidence of toxicity in every row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        known: dict[str, float] = {}
        for batch in batches:
            found = [model.evidence(t.decode(), restored, known) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.float64())], names=[key, "most", "all"])

    return docs.select(F.col(key).cast("bigint").alias(key), text_bytes().alias("text")).mapInArrow(
        run, f"{key} long, most double, all double")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text): 0 to 1, higher for more toxic.

    Null and empty texts hold no evidence; repeated rows are scored each.
    """
    total = model.bias + model.slopes[0] * F.col("most") + model.slopes[1] * F.col("all")
    return with_evidence(docs, model, "doc_id").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt on the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels").where(~in_fold("doc_id", 5, 0)))
    return score(docs, model).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
