"""Quality classifier as a sparse ensemble of rules over text statistics.

Shallow trees propose conjunctions of thresholds, a lasso logistic regression
keeps the few that matter, and the weighted rules become one Spark column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .statistics import with_statistics
from .texts import in_fold

# The fit reads at most about so many labelled rows, chosen by a hash of their id.
MAX_TRAINING_ROWS = 10_000
# Number of tests that a rule may join, and of trees that propose rules.
RULE_DEPTH, TREES = 3, 20
LASSO = 0.002

Test = tuple[str, bool, float]  # feature, whether it must exceed the bound, bound

RATIOS = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"), "stop_words": ("n_stop_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"), "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"), "line_words": ("n_words", "n_lines")}


def features(stats: Column) -> dict[str, Column]:
    """Numbers that describe a text; an empty one has zeros."""
    ratios = {name: stats[a] / F.greatest(stats[b], F.lit(1)) for name, (a, b) in RATIOS.items()}
    return {"words": stats["n_words"].cast("double"), **ratios}


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic of the bias and the weights of the rules that hold."""

    bias: float
    rules: dict[tuple[Test, ...], float] = field(default_factory=dict)

    def score(self, values: dict[str, Column]) -> Column:
        total = reduce(lambda a, b: a + b, [
            F.when(holds(rule, values), weight).otherwise(0.0) for rule, weight in self.rules.items()],
            F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Test, ...], values: dict[str, Column]) -> Column:
    return reduce(and_, [values[f] > bound if over else values[f] <= bound for f, over, bound in rule])


def tree_rules(node, names: list[str], path: tuple[Test, ...] = ()) -> set[tuple[Test, ...]]:
    """The tests on the way to every node below the root."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        found |= tree_rules(node.leftChild(), names, merged(path, (name, False, bound)))
        found |= tree_rules(node.rightChild(), names, merged(path, (name, True, bound)))
    return found


def merged(path: tuple[Test, ...], test: Test) -> tuple[Test, ...]:
    """The path with one more test; of two bounds on the same side only the tighter stays."""
    name, over, bound = test
    bounds = [b for f, o, b in path if (f, o) == (name, over)] + [bound]
    rest = [t for t in path if t[:2] != (name, over)]
    return tuple(sorted([*rest, (name, over, max(bounds) if over else min(bounds))]))


def fit(labelled: DataFrame, label: str = "label", stats: str = "stats", seed: int = 7) -> RuleEnsemble:
    """Fit on rows with a struct of statistics and a 0/1 label; rows without a label are left out.

    With labels of one kind, or none, every text gets their smoothed mean.
    """
    names = list(features(F.col(stats)))
    rows = (labelled.where(F.col(label).isin(0, 1))
            .select(F.col(label).cast("double").alias("label"),
                    *[c.alias(n) for n, c in features(F.col(stats)).items()])
            .repartition(8).persist())
    try:
        count, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if ones in (0, count):
            return RuleEnsemble(math.log((ones + 1) / (count - ones + 1)))
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=RULE_DEPTH, maxBins=64, seed=seed).fit(vectors)
        found = sorted(set().union(*(tree_rules(t._java_obj.rootNode(), names) for t in forest.trees)))
        if not found:
            return RuleEnsemble(math.log((ones + 1) / (count - ones + 1)))
        table = {c: v.to_numpy() for c, v in zip(rows.columns, rows.toArrow().columns)}  # bounded by the training rows
        marks = np.stack([np.all([(table[f] > bound) == over for f, over, bound in r], 0) for r in found], 1)
        marks, kept = np.unique(marks, axis=1, return_index=True)
        bias, weights = lasso(marks.astype(np.float32), table["label"])
        return RuleEnsemble(bias, {found[i]: w for i, w in zip(kept, weights) if w})
    finally:
        rows.unpersist()


def lasso(marks: np.ndarray, labels: np.ndarray, penalty: float = LASSO, steps: int = 300) -> tuple[float, list[float]]:
    """Bias and weights of a logistic regression with an absolute penalty, by accelerated proximal descent."""
    columns = np.hstack([np.ones((len(marks), 1), np.float32), marks])
    rate = np.float32(4 * len(columns) / np.linalg.norm(columns.T @ columns, 2))
    labels = labels.astype(np.float32)
    weights = ahead = np.zeros(columns.shape[1], np.float32)
    for step in range(steps):
        error = 1 / (1 + np.exp(-columns @ ahead)) - labels
        moved = ahead - rate * (columns.T @ error) / len(columns)
        moved[1:] = np.sign(moved[1:]) * np.maximum(0, np.abs(moved[1:]) - rate * np.float32(penalty))
        weights, ahead = moved, (moved + step / (step + 3) * (moved - weights)).astype(np.float32)
    return float(weights[0]), weights[1:].tolist()


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Labelled documents (doc_id, text, label), at most about ``max_rows``, chosen by a hash of the id.

    An id that repeats in ``labels`` counts once, with its largest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Quality model of the labels outside the held-out third of the ids."""
    learnt = labels.where(~in_fold("doc_id", 3, 1))
    return fit(with_statistics(training_rows(docs, learnt, "quality", max_rows)))


def score(docs: DataFrame, model: RuleEnsemble, text: str = "text", name: str = "score") -> DataFrame:
    """Add the model's score (0 to 1, higher for better text) to every row; null texts count as empty."""
    stats = f"{name}_stats"
    return with_statistics(docs, text, stats).withColumn(name, model.score(features(F.col(stats)))).drop(stats)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from rules learnt on the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
