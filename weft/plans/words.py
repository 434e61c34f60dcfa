"""Word counts over landed text files.

Input rows are ``(file_name, line_no, value)``; a file that landed twice
repeats its rows, so a line is a distinct (file_name, line_no). Tokens are the
pieces between single spaces, kept exactly as written (see
``weft.functions.text``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import escape_line, tokens
from ..operators.ranking import top_k
from ..operators.sketches import approx_distinct, heavy_hitters
from ..operators.totals import merge_counts, read_totals
from ..session import run_dir
from ..sources.files import materialize, read_text, tuple_text, write_text_lines
from ..sources.tables import read_table


def by_count():
    """Counts descending, ties by word ascending (code-point order)."""
    return [F.col("counts").desc(), F.col("word").asc()]


# ---------------------------------------------------------------- operators

def distinct_lines(corpus: DataFrame) -> DataFrame:
    """One row per (file_name, line_no). Rows sharing those are identical
    copies, so a whole-row distinct (a key-only hash aggregate) suffices."""
    return corpus.select("file_name", "line_no", "value").distinct()


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, pos (1-based), word."""
    return lines.select("file_name", "line_no",
                        F.posexplode(tokens(F.col("value"))).alias("pos", "word")).select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token of the ``column`` lines (column ``word``)."""
    return lines.select(F.explode(tokens(F.col(column))).alias("word"))


def count_words(word_rows: DataFrame) -> DataFrame:
    """Occurrences per word; partial counts are combined in each task before
    the shuffle, so a frequent word costs one row per task."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def _corpus_words(spark: SparkSession, root: str) -> DataFrame:
    return words(distinct_lines(read_table(spark, root, "corpus_lines")))


def file_word_index(lines: DataFrame) -> DataFrame:
    """Per (file_name, word) of ``lines`` (file_name, value): occurrences, the
    number of files with the word, and a weight that is 0 for a word in every
    file and grows as fewer files have it."""
    counts = (lines.select("file_name", F.explode(tokens(F.col("value"))).alias("word"))
              .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("counts")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file_name")).first()[0]
    weight = F.col("counts") * F.log((F.lit(total) + 1) / (F.col("files") + 1))
    return counts.join(spread, "word").select("file_name", "word", "counts", "files", weight.alias("weight"))


# ------------------------------------------------------------------- jobs

def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every distinct line, with its 1-based position."""
    return line_tokens(distinct_lines(read_table(spark, root, "corpus_lines")))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over the distinct lines of the corpus."""
    return count_words(_corpus_words(spark, root))


def _write_counts(counts: DataFrame, out: str) -> DataFrame:
    """Store the counts and write them as '(word,counts)' lines, most frequent first."""
    counts = materialize(counts, os.path.join(out, "counts"))
    escaped = counts.orderBy(*by_count()).withColumn("word", escape_line(F.col("word")))
    write_text_lines(escaped, os.path.join(out, "text"), tuple_text("word", "counts"))
    return counts


def word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count words and write '(word,counts)' lines, most frequent first. Line
    feeds and backslashes are written escaped."""
    return _write_counts(word_counts(spark, root), out or run_dir(spark, "word-count"))


def count_text_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The same for the text files at ``path``."""
    return _write_counts(count_words(words(read_text(spark, path))), out)


def index_text_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the word index of the text files below ``path``, where the folder
    ``file_name=<name>`` holds the lines of one file."""
    lines = read_text(spark, path, "value string, file_name string")
    return materialize(file_word_index(lines), os.path.join(out, "index"))


def word_count_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word, with their position."""
    top = top_k(word_counts(spark, root), by_count(), k, "pos")
    return top.select(F.col("pos").cast("int"), "word", "counts")


def corpus_token_summary(spark: SparkSession, root: str) -> DataFrame:
    """files, lines, tokens, distinct words and empty tokens in one row.

    Lines and files are counted over the distinct lines; tokens, distinct
    words and empty tokens over the per-word counts (combined map-side).
    The two one-row results are stacked and folded into a single row.
    """
    lines = distinct_lines(read_table(spark, root, "corpus_lines"))
    per_line = lines.agg(F.count_distinct("file_name").alias("files"),
                         F.count(F.lit(1)).alias("lines"))
    per_word = count_words(words(lines)).agg(
        F.sum("counts").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"),
        F.sum(F.when(F.col("word") == "", F.col("counts"))).alias("empty_tokens"))
    stacked = per_line.unionByName(per_word, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in
                         ("files", "lines", "tokens", "distinct_words", "empty_tokens")])


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words. Repeated lines
    cannot change a distinct count, so no de-duplication pass is needed."""
    corpus_words = words(read_table(spark, root, "corpus_lines"))
    return approx_distinct(corpus_words, "word", rsd).select(
        F.col("estimate").alias("distinct_words_est"))


def approx_top_words(spark: SparkSession, root: str, support: float = 0.001,
                     tolerance: float = 0.0005) -> DataFrame:
    """Words with at least ``support`` of all tokens, from a frequent-items
    sketch (bounded memory whatever the vocabulary)."""
    return heavy_hitters(_corpus_words(spark, root), "word", support, tolerance)


# Word counts written as SQL over a DataFrame bound to the name ``tokens``.
WORD_COUNT_QUERY = ("SELECT word, count(*) AS counts FROM {tokens} "
                    "GROUP BY word ORDER BY counts DESC, word")


def sql_word_count(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The word count as an SQL statement over the token rows of ``lines``."""
    return spark.sql(WORD_COUNT_QUERY, tokens=words(lines))


def merge_word_counts(lines: DataFrame, table_path: str, slice_id: str) -> None:
    """Add the word counts of ``lines`` (file_name, line_no, value) to a
    stored totals table; merging the same slice twice changes nothing."""
    merge_counts(count_words(words(distinct_lines(lines))), table_path, slice_id)


def read_word_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Current word totals of a table filled by ``merge_word_counts``."""
    return read_totals(spark, table_path, ["word"])


def word_count_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the corpus written as one SQL statement over the token
    rows, most frequent first."""
    return sql_word_count(spark, distinct_lines(read_table(spark, root, "corpus_lines")))
