"""Benchmark passages in training documents, found by winnowing.

Of every few neighbouring runs of words only the one with the smallest hash is
a fingerprint, so any shared passage of a window's length leaves a common
fingerprint whatever surrounds it. Fingerprints that documents and benchmark
share name the texts in which the full windows are then matched. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .statistics import let, run_hashes, runs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ("text_key", "text_check")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def fingerprints(words: Column, window: int) -> Column:
    """Smallest run hash of every ``window`` words. A run's length is the largest power of two that fits."""
    size = 1 << (window.bit_length() - 1)
    return runs(run_hashes(words, size), window - size + 1, F.least)


def text_keys(text: Column) -> list[Column]:
    """Two hashes that together tell texts apart."""
    return [F.xxhash64(text).alias(KEY[0]), F.hash(text).alias(KEY[1])]


def covered(spans: Column) -> Column:
    """Number of places inside at least one (start, length) span."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.sort_array(spans), nothing, lambda a, s: F.struct(
        F.greatest(a.end, s.start + s.length).alias("end"),
        (a.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(a.end, s.start))).alias("n")), lambda a: a.n)


def windows_of(words: Column, lengths: list[int]) -> Column:
    """(start, length, window) of every run of words of the given lengths."""
    def spans(n: int) -> Column:
        return F.transform(run_hashes(words, n), lambda h, i: F.struct(
            i.alias("start"), F.lit(n).alias("length"), h.alias("window")))

    return F.flatten(F.array(*map(spans, lengths)))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. ``n_hit`` counts the document's words inside windows, ``items`` is
    the sorted list of the items met. Null or empty texts have no words, so
    they share nothing, as do all documents when the benchmark is empty. Equal
    texts, and rows that repeat an id, get equal results.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "benchmark-passages")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    items.write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())

    def by_length(make) -> Column:
        return reduce(lambda other, n: F.when(F.col("length") == n, make(n)).otherwise(other), lengths, F.lit(None))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    if not lengths:
        return docs.select("doc_id", F.size(plain_words(text)).cast("bigint").alias("n_words"),
                           F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    item_prints = items.select(F.explode(by_length(lambda n: fingerprints(F.col("words"), n))).alias("print")).distinct()
    item_windows = items.select("item_id", "length", F.explode(
        by_length(lambda n: run_hashes(F.col("words"), n))).alias("window")).distinct()
    item_prints.write.parquet(f"{path}/prints")
    item_windows.write.parquet(f"{path}/windows")
    item_prints, item_windows = (spark.read.parquet(f"{path}/{t}") for t in ("prints", "windows"))

    found = let(plain_words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.array_distinct(F.flatten(F.array(*[fingerprints(w, n) for n in lengths]))).alias("prints")))
    docs.select("doc_id", *text_keys(text), found.alias("found")).select(
        "doc_id", *KEY, "found.*").write.parquet(f"{path}/documents")
    marked = spark.read.parquet(f"{path}/documents")

    candidates = marked.select(*KEY, F.explode("prints").alias("print")).join(
        item_prints, "print", "left_semi").select(*KEY).distinct()
    texts = docs.select(text.alias("text"), *text_keys(text)).join(candidates, list(KEY), "left_semi")
    hits = texts.dropDuplicates(list(KEY)).select(
        *KEY, F.explode(windows_of(plain_words(F.col("text")), lengths)).alias("w")).select(*KEY, "w.*").join(
        item_windows.select("length", "window").distinct(), ["length", "window"])
    hits.write.parquet(f"{path}/hits")
    hits = spark.read.parquet(f"{path}/hits")
    words = hits.groupBy(*KEY).agg(covered(F.collect_list(F.struct("start", "length"))).alias("n_hit"))
    met = hits.select(*KEY, "length", "window").distinct().join(item_windows, ["length", "window"]).groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    shared = words.join(met, list(KEY))
    return marked.select("doc_id", *KEY, "n_words").join(shared, list(KEY), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """A document is contaminated when a twentieth of its words or more come from the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and items that every document shares with the benchmark, and whether that spoils it."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
