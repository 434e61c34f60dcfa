"""Statistics of a text as Spark columns, without user functions.

A word is a run of characters other than space and U+0009 to U+000D. A null
text has no words. Every statistic counts over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "for", "from", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "avec", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "al", "con", "del", "el", "los", "las", "no", "para", "por", "se", "y")

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_stop_words", "n_distinct_words", "n_upper", "n_digits", "n_marks")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``size`` values; empty when there are fewer.

    Runs are built by joining shorter ones, so each value takes a few steps
    whatever the size.
    """
    def joined(left: Column, right: Column, gap: int) -> Column:
        return F.transform(left, lambda x, i: combine(x, F.get(right, i + gap)))

    def build(n: int, ones: Column) -> Column:
        if n == 1:
            return ones
        if n % 2:
            return joined(build(n - 1, ones), ones, n - 1)
        if n == 2:
            return joined(ones, ones, 1)
        return let(build(n // 2, ones), lambda half: joined(half, half, n // 2))

    return let(values, lambda v: F.slice(
        build(size, v), F.lit(1), F.greatest(F.size(v) - (size - 1), F.lit(0))))


def run_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words."""
    return runs(words, size, F.xxhash64) if size > 1 else F.transform(words, F.xxhash64)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more.

    Runs are compared by hash. Only texts with a repeated run sort their
    runs; the starts found are then merged into covered words.
    """
    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(by_hash, lambda s: F.sort_array(F.filter(F.transform(
            s, lambda x, i: F.when((x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h), x.i)),
            lambda i: i.isNotNull())))
        nothing = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(starts, nothing, lambda a, i: F.struct(
            i.alias("last"), (a.n + F.least(F.lit(window), i - a.last)).alias("n")), lambda a: a.n)

    return let(run_hashes(words, window), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("bigint")))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "stats",
                    extra: bool = True) -> DataFrame:
    """Add the struct ``name`` of the STATISTICS of column ``text``.

    ``extra`` adds those that only a classifier needs: distinct words, and
    upper-case letters, digits and other punctuation.
    """
    longest = max(map(len, STOP_WORDS))
    source = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def of(value: Column) -> Column:
        words = F.array_remove(F.split(value, f"[{SPACE}]+"), "")
        lines = F.filter(F.split(value, "\n"), lambda s: s.rlike(f"[^{SPACE}]"))

        def counted(w: Column) -> Column:
            columns = [
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(value, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                let(lines, lambda s: F.struct(
                    F.size(s).cast("bigint").alias("all"),
                    (F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("again"))).alias("lines"),
                repeated_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: (F.octet_length(x) <= longest) & F.lower(x).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
                F.regexp_count(value, F.lit("\\p{Lu}")).cast("bigint").alias("n_upper")]
            if extra:
                columns += [
                    F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
                    F.regexp_count(value, F.lit("[0-9]")).cast("bigint").alias("n_digits"),
                    F.regexp_count(value, F.lit("[!?;:()\"=+/_@-]")).cast("bigint").alias("n_marks")]
            return F.struct(*columns)

        return let(words, counted)

    counted = let(source, of)
    lines = {"n_lines": "all", "n_dup_lines": "again"}
    names = [s for s in STATISTICS if extra or s not in ("n_distinct_words", "n_digits", "n_marks")]
    return docs.withColumn(name, let(counted, lambda c: F.struct(*[
        (c["lines"][lines[s]] if s in lines else c[s]).alias(s) for s in names])))
