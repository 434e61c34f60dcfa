"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

Every text is posted under the values of its signature, two coordinates at a
time. The postings that two texts share are counted, and pairs with enough of
them form families. A posting that very many texts share would make too many
pairs; its texts are compared by their signatures, and those that agree enough
form a family, so that a passage which many different texts contain does not
bring them together. Inside a family, pairs that agree
on enough coordinates are confirmed on their full shingle sets, many at once.
Equal sets are one text throughout, and a large family is compared in blocks,
so no group of copies has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .components import connected_components
from .texts import WordIds, spaced_words, text_bytes, window_hashes

COORDINATES = 64
# Two texts of similarity 0.8 share 20 of their 32 postings on average, and fewer than 6 once in forty million pairs.
COLLISIONS = 6
# They agree on 51 of 64 coordinates on average, and on fewer than 32 once in fifty million pairs.
MATCHES = 32
# Texts of a posting that are paired with each other; the signatures of more of them are compared in blocks.
CROWD = 64
CROWD_BLOCK = 8192
# Most shingles and texts, on average, of a block that one task compares with another.
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 1000

_FACTORS = np.random.default_rng(20).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of the coordinates' hash functions."""
    low = np.full(COORDINATES, np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        np.minimum(low, (_FACTORS[:, None] * part[None, :]).min(1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_set(text: bytes, ids: WordIds, words: int) -> np.ndarray:
    return np.unique(window_hashes(ids.of(spaced_words(text)), words))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of each row's set of ``words``-word shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            sizes, keys, rows = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, ids, words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                rows.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(rows, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature array<int>")


def agreeing_texts(table: pa.Table) -> pa.Table:
    """Links (a, b) from texts to the smallest that they reach over texts agreeing on enough coordinates."""
    table = table.sort_by("text_id")
    ids = table["text_id"].to_numpy()
    signed = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    # One byte of each coordinate tells most texts apart; the rest are compared in full.
    left, low = np.arange(len(ids)), np.ascontiguousarray(signed.astype(np.uint8).T)
    found, firsts = [ids[:0]], [ids[:0]]
    while len(left):
        first, reached = left[0], [left[0]]
        left, low = left[1:], low[:, 1:]
        while reached and len(left):
            text = signed[reached.pop()]
            same = (low == text.astype(np.uint8)[:, None]).view(np.uint8).sum(0, dtype=np.uint8)
            near = np.flatnonzero(same >= MATCHES)
            near = near[(signed[left[near]] == text).sum(1) >= MATCHES]
            if len(near):
                found.append(ids[left[near]])
                firsts.append(np.full(len(near), ids[first]))
                reached.extend(left[near])
                left, low = np.delete(left, near), np.delete(low, near, 1)
    return pa.table({"a": np.concatenate(found), "b": np.concatenate(firsts)})


def counted_pairs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables of links (a, b) between ``texts`` (text_id, signature) worth comparing: pairs with enough
    shared postings, and texts of crowded postings whose signatures agree."""
    at = F.sequence(F.lit(0), F.lit(COORDINATES - 2), F.lit(2))
    postings = texts.select("text_id", F.explode(F.transform(at, lambda i: F.xxhash64(
        i, F.get("signature", i), F.get("signature", i + 1)))).alias("posting"))
    shared = postings.groupBy("posting").agg(
        F.count(F.lit(1)).alias("texts")).where("texts > 1")
    held = postings.join(shared, "posting")
    small = held.where(F.col("texts") <= CROWD).groupBy("posting").agg(F.sort_array(F.collect_list("text_id")).alias("ids"))
    pairs = small.select(F.posexplode("ids").alias("place", "a"), "ids").select(
        "a", F.explode(F.slice("ids", F.lit(1), F.col("place"))).alias("b"))
    near = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("collisions")).where(F.col("collisions") >= COLLISIONS)
    blocks = F.ceil(F.col("texts") / CROWD_BLOCK).cast("int")
    crowds = held.where(F.col("texts") > CROWD).select("posting", "text_id", blocks.alias("blocks")).withColumn(
        "block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 OR block <> other")
    crowded = crowds.join(texts.select("text_id", "signature"), "text_id").groupBy(
        "posting", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(
        lambda table: agreeing_texts(table.select(["text_id", "signature"])), "a long, b long")
    return near.select("a", "b"), crowded.distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    if len(left) * len(right) <= 64:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])

    def sorted_members(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(values)
        return values[order], owners[order]

    sides = [(*sorted_members(sets), len(sets)) for sets in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    out = np.zeros((len(left), len(right)), np.float32)
    step = 8_000_000 // (len(left) + len(right))
    for start in range(0, len(common), step):
        part, marks = common[start:start + step], []
        for values, owners, count in sides:
            low, high = np.searchsorted(values, part[0]), np.searchsorted(values, part[-1], "right")
            at = np.searchsorted(part, values[low:high])
            hit = part[at] == values[low:high]
            marks.append(np.zeros((count, len(part)), np.float32))
            marks[-1][owners[low:high][hit], at[hit]] = 1
        out += marks[0] @ marks[1].T
    return out


@dataclass
class Texts:
    """Ids, signatures and shingle sets of the texts that a task compares."""

    ids: np.ndarray
    signatures: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Texts:
        flat = table["signature"].combine_chunks().flatten().to_numpy()
        return cls(table["text_id"].to_numpy(), flat.reshape(-1, COORDINATES),
                   [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])

    def part(self, start: int) -> Texts:
        end = start + 1024
        return Texts(self.ids[start:end], self.signatures[start:end], self.sets[start:end])


def similar_pairs(left: Texts, right: Texts, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pairs that agree on enough coordinates and whose sets are similar enough."""
    agree = np.zeros((len(left.ids), len(right.ids)), np.uint8)
    for a, b in zip(left.signatures.T, right.signatures.T):
        agree += a[:, None] == b[None, :]
    near = agree >= MATCHES
    x, y = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(x):
        return left.ids[:0], right.ids[:0]
    both = overlaps([left.sets[i] for i in x], [right.sets[i] for i in y]).astype(np.int64)
    union = (np.array([len(left.sets[i]) for i in x])[:, None]
             + np.array([len(right.sets[i]) for i in y])[None, :] - both)
    i, j = np.nonzero((100 * both >= percent * union) & near[np.ix_(x, y)])
    return left.ids[x[i]], right.ids[y[j]]


def links_in_family(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between two blocks of a family, thinned to one tree for each linked group."""
    def run(table: pa.Table) -> pa.Table:
        left = Texts.of(table.filter(pc.equal(table["side"], 0)))
        other = table.filter(pc.equal(table["side"], 1))
        right = Texts.of(other) if len(other) else left
        parent = {i: i for i in np.concatenate([left.ids, right.ids]).tolist()}

        def top(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for start in range(0, len(left.ids), 1024):
            for begin in range(start if left is right else 0, len(right.ids), 1024):
                for pair in zip(*(x.tolist() for x in similar_pairs(left.part(start), right.part(begin), percent))):
                    i, j = map(top, pair)
                    parent[max(i, j)] = min(i, j)
        found = {i: top(i) for i in parent if top(i) != i}
        return pa.table({"a": pa.array(found.keys(), pa.int64()), "b": pa.array(found.values(), pa.int64())})

    return run


def confirmed_links(docs: DataFrame, texts: DataFrame, family: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between ``texts`` of the same family, confirmed on their full shingle sets.

    A text is read again from the row of ``docs`` that has its doc_id and set.

    A family that exceeds a block is cut into blocks, and every
    two blocks meet in a task of their own.
    """
    members = texts.join(family, "text_id")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS))
        .cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            sets = [shingle_set(t, ids, words).tobytes() for t in batch.column("text").to_pylist()]
            # A doc_id may repeat with another text, whose set is not the one that is asked for.
            own = pa.array([xxhash.xxh3_128_digest(s) == k for s, k in zip(sets, batch.column("set_key").to_pylist())])
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, pa.field("shingles", pa.binary()), pa.array(sets, pa.binary()))
            yield batch.drop_columns(["set_key"]).filter(own)

    placed = docs.select("doc_id", text_bytes().alias("text")).join(members, "doc_id").select(
        "text_id", "family", "blocks", "block", "signature", "text", "set_key").mapInArrow(
        add_sets, "text_id long, family long, blocks int, block int, signature array<int>, shingles binary"
    ).dropDuplicates(["text_id"])
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text_id", "family", "signature", "shingles",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    return meetings.groupBy("family", "first", "second").applyInArrow(links_in_family(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): the size of its shingle set and its group.

    Documents are linked when the shared share of their distinct ``words``-word
    shingles is at least ``percent`` of 100. ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks the document with that id.
    Letters A-Z count as lower case. A text of fewer words is one shingle; a
    null text or one without words has none and is linked with nothing.
    Rows without a doc_id stay alone with a null component and are kept;
    rows that repeat a doc_id belong to the same group.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures(docs, words).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Every different set is one text, with a number of its own.
    usable.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    ).withColumn("text_id", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    near, crowded = counted_pairs(texts)
    near.unionByName(crowded).write.parquet(f"{path}/near")
    family = connected_components(spark.read.parquet(f"{path}/near"), "family", "text_id")
    confirmed_links(docs, texts, family, words, percent).write.parquet(f"{path}/links")
    numbered = usable.select("doc_id", "set_key").join(texts.select("set_key", "text_id"), "set_key")
    repeated = numbered.groupBy("doc_id").agg(F.min("text_id").alias("b"), F.max("text_id").alias("last")).where(
        "b < last").join(numbered, "doc_id").select(F.col("text_id").alias("a"), "b")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links").unionByName(repeated)
    groups = texts.select("set_key", "text_id", "doc_id").join(
        connected_components(links, "group", "text_id"), "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = signed.join(groups.join(smallest, "group").select("set_key", "component_id"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles and a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=4)
