"""Rule-based quality filter: one projection, compiled from a table of thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .statistics import with_statistics


@dataclass(frozen=True)
class Threshold:
    """Reject when ``part / whole`` lies outside ``low`` to ``high``, in texts of ``words`` words or more."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None
    words: int = 1

    def fails(self, stats: Column) -> Column:
        part = stats[self.part]
        whole = F.lit(1) if self.whole is None else F.greatest(stats[self.whole], F.lit(1))
        bad = F.lit(False)
        if self.low is not None:
            bad = bad | (part < self.low * whole)
        if self.high is not None:
            bad = bad | (part > self.high * whole)
        return bad & (stats["n_words"] >= self.words)


# A text that fails one of these is never kept.
BASE = (
    Threshold("too few words", "n_words", low=20, words=0),
)
REPEATED_PERCENT = 30
# Ratios that running prose in any of the corpus languages stays well within.
THRESHOLDS = (
    Threshold("word length", "word_chars", "n_words", low=1.5, high=40),
    Threshold("symbols a word", "n_symbols", "n_words", high=0.3),
    Threshold("capitals", "n_upper", "word_chars", high=0.5),
    Threshold("stop words", "n_stop_words", "n_words", low=0.001, words=1000),
    Threshold("repeated lines", "n_dup_lines", "n_lines", high=0.9),
)


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, text: str = "text",
          stats: str = "stats", base_failed: str = "base_failed", kept: str = "kept") -> DataFrame:
    """Add the text's statistics, ``base_failed`` and ``kept``.

    A null or empty text has no words, so it fails. Each row is judged alone;
    repeated rows get the same verdict.
    """
    measured = with_statistics(docs, text, stats, extra=False)
    s = F.col(stats)
    failed = reduce(or_, [t.fails(s) for t in BASE]) | (
        100 * s["n_repeat_words"] > REPEATED_PERCENT * s["n_words"])
    measured = measured.withColumn(base_failed, failed)
    return measured.withColumn(
        kept, ~F.col(base_failed) & ~reduce(or_, [t.fails(s) for t in thresholds], F.lit(False)))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it passes the rules."""
    judged = judge(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols",
                         "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept")
