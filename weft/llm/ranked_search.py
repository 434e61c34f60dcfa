"""Ranked search of a set of query items over all documents, term by term.

Documents are indexed in blocks. The terms of the items are dealt to owners by
how common they are, the rarest first. A bundle for every item and block
carries its documents and their scores so far from owner to owner; each owner
adds the contributions of its terms. A document leaves its bundle once nothing
that later owners could add would bring it among the best, so the frequent
words, which occur almost everywhere, touch few scores. All scores are integers
and do not depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .texts import plain_words, text_bytes

# Terms in up to this share of the documents belong to the first owner, the second, ...; the last has the rest.
OWNER_SHARES = (0.01, 0.1)
# Words of the texts in one block, on average; a longer text is a block of its own.
BLOCK_WORDS = 4_000_000
# Pairs of item and term that are searched at once; more items are searched in several rounds.
ROUND_TERMS = 300_000
# The most that a term of weight 1 can add to a document.
FULL = 1_000_000
HEAD = -1  # in place of a term: the row that lists a block's documents

POSTINGS = "block long, term int, places array<int>, counts array<int>, doc_ids array<long>"


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, word): the different words of every item in ``items`` (item_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(plain_words(t))) for t in batch.column(1).to_pylist()]
            at = np.repeat(np.arange(len(words)), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array([w for ws in words for w in ws], pa.binary())],
                names=["item_id", "word"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", text_bytes().alias("text")).mapInArrow(
        run, f"item_id {kind}, word binary").distinct()


def inverted_blocks(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Where the ``terms`` occur in ``docs`` (doc_id, text), block by block.

    One row for each block and term: the places of the documents in the block
    and how often each holds the term. The row of the term HEAD lists the
    block's documents with their ids and numbers of words.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        block, words_held, ids, sizes, held = TaskContext.get().partitionId() << 32, 0, [], [], []

        def inverted() -> pa.RecordBatch:
            places = np.repeat(np.arange(len(held)), [len(h) for h in held])
            pairs, counts = np.unique(np.concatenate(held) * np.int64(len(held)) + places, return_counts=True)
            found, places = np.divmod(pairs, len(held))
            found, starts = np.unique(found, return_index=True)
            places = np.concatenate([places, np.arange(len(held))])
            counts = np.concatenate([counts, sizes])
            starts = np.concatenate([starts, [len(pairs), len(places)]])
            rows = len(found) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, block)), pa.array(np.append(found, HEAD), pa.int32()),
                 lists(places, starts), lists(counts, starts), pa.array([*repeat(None, rows - 1), ids], pa.list_(pa.int64()))],
                names=["block", "term", "places", "counts", "doc_ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = plain_words(text)
                if not words:
                    continue
                met = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                ids.append(doc_id)
                sizes.append(len(words))
                held.append(met[met >= 0])
                words_held += len(words)
                if words_held >= BLOCK_WORDS:
                    yield inverted()
                    block, words_held, ids, sizes, held = block + 1, 0, [], [], []
        if ids:
            yield inverted()

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")).mapInArrow(run, POSTINGS)


def _add_owner(bundles: DataFrame, postings: DataFrame, owner: int, last: bool, docs: int, words: int, top: int) -> DataFrame:
    """Bundles after the contributions of one owner's terms; after the last owner each block's best documents."""
    kind = bundles.schema["item_id"].dataType.simpleString()

    def run(items: pa.Table, lists: pa.Table) -> pa.Table:
        added, doc_ids, scale = {}, np.zeros(0, np.int64), None
        lists = lists.sort_by("term").to_batches()
        for batch in lists:
            for row in range(batch.num_rows):
                term, counts = batch["term"][row].as_py(), batch["counts"][row].values.to_numpy().astype(np.int64)
                if term == HEAD:  # comes first
                    doc_ids = batch["doc_ids"][row].values.to_numpy()
                    scale = 20 * (50 + 50 * counts * docs // words)
                else:
                    places = batch["places"][row].values.to_numpy()
                    added[term] = places, batch["weight"][row].as_py() * (
                        1_000_000_000 * counts // (1000 * counts + scale[places]))
        kept_places, kept_scores = [], []
        for row in range(items.num_rows):
            total = np.zeros(len(doc_ids), np.int64)
            total[items["places"][row].values.to_numpy()] = items["scores"][row].values.to_numpy()
            for term in items["terms"][row].as_py():
                if term in added:
                    places, scores = added[term]
                    total[places] += scores
            places = np.flatnonzero(total)
            if len(places) > top:
                scores = total[places]
                # At least ``top`` documents end with this score or a higher one.
                bar = np.partition(scores, len(scores) - top)[len(scores) - top]
                places = places[scores + items["later"][row][owner].as_py() >= bar]
            if last:  # ties at the bar go by document id
                places = places[np.lexsort((doc_ids[places], -total[places]))[:top]]
            kept_places.append(places)
            kept_scores.append(total[places])
        sizes = [len(p) for p in kept_places]
        places, scores = (np.concatenate([np.zeros(0, np.int64), *k]) for k in (kept_places, kept_scores))
        if last:
            at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            return pa.table({"item_id": items["item_id"].take(at), "doc_id": doc_ids[places], "score": scores})
        starts = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return items.drop_columns(["places", "scores"]).append_column(
            "places", pa.ListArray.from_arrays(starts, pa.array(places, pa.int32()))).append_column(
            "scores", pa.ListArray.from_arrays(starts, pa.array(scores)))

    schema = (f"item_id {kind}, doc_id long, score long" if last else
              f"block long, item_id {kind}, terms array<int>, later array<long>, places array<int>, scores array<long>")
    postings = postings.withColumnRenamed("block", "in_block")
    return bundles.groupBy("block").cogroup(postings.groupBy("in_block")).applyInArrow(run, schema)


def _search(docs: DataFrame, wanted: DataFrame, top: int, path: str) -> DataFrame:
    """Best documents for the items of ``wanted`` (item_id, word), few enough to be sent to every task."""
    spark = docs.sparkSession
    words = wanted.select("word").distinct().toArrow()["word"].to_pylist()
    numbers = {word: k for k, word in enumerate(words)}
    inverted_blocks(docs, numbers).write.parquet(path)
    postings = spark.read.schema(POSTINGS).parquet(path)
    heads = postings.where(F.col("term") == HEAD)
    n_docs, n_words = heads.agg(
        F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)), F.lit(0))).first()
    share = F.col("n") / max(1, n_docs)
    owner = sum(((share > limit).cast("int") for limit in OWNER_SHARES), F.lit(0))
    terms = postings.where(F.col("term") != HEAD).groupBy("term").agg(F.sum(F.size("places")).alias("n")).select(
        "term", owner.alias("owner"),
        F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("n") + 1))).alias("weight")).toArrow()
    # Both tables have at most one row for each word of the round's items.
    terms = spark.createDataFrame(terms, "term int, owner int, weight long")
    numbered = spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.binary()), "term": pa.array(range(len(words)), pa.int32())}))
    owners = range(len(OWNER_SHARES) + 1)
    later = F.array(*[F.coalesce(F.sum(F.when(F.col("owner") > k, F.col("weight") * FULL)), F.lit(0)) for k in owners])
    items = wanted.join(numbered, "word").join(terms, "term").groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), later.alias("later"))
    kind = wanted.schema["item_id"].dataType.simpleString()
    items = spark.createDataFrame(items.toArrow(), f"item_id {kind}, terms array<int>, later array<long>").withColumn(
        "number", F.row_number().over(Window.orderBy("item_id")))
    # Every item visits every block.
    count = wanted.select("item_id").distinct().count()
    visits = heads.select("block", F.explode(F.sequence(F.lit(0), F.lit(count))).alias("number"))
    bundles = visits.join(F.broadcast(items), "number").select(
        "block", "item_id", "terms", "later", F.array().cast("array<int>").alias("places"),
        F.array().cast("array<long>").alias("scores"))
    for k in owners:
        head = heads.withColumn("weight", F.lit(0).cast("bigint"))
        owned = postings.join(F.broadcast(terms.where(F.col("owner") == k).drop("owner")), "term").select(*head.columns)
        bundles = _add_owner(bundles, head.unionByName(owned), k, k == owners[-1], n_docs, n_words, top)
    return bundles


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text), best first.

    Columns: item_id, rank (from 1), doc_id and score. Words are runs of ASCII
    letters and digits and of other characters; A-Z count as a-z. A term adds
    its weight, which falls with the number of documents that hold it, times a
    share that rises with its frequency and falls with the text's length. Equal
    scores go by ascending doc_id, and documents without any of an item's terms
    are not listed. Rows that share an item_id are one item. Null texts have no
    words; documents without a doc_id are left out; repeated ones are ranked each.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "ranked-search")
    item_words(items).write.parquet(f"{path}/items")
    wanted = spark.read.parquet(f"{path}/items")
    rounds = max(1, -(-wanted.count() // ROUND_TERMS))
    found = None
    for k in range(rounds):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k)
        scored = _search(docs, part, top, f"{path}/postings-{k}")
        found = found.unionByName(scored) if found else scored
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
