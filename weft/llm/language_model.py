"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs over the whole corpus are quantised to powers
of two. A pair seen about 2**q times is entered in the filter under the levels
0 to q, so probing level after level recovers its count from a few bits. The
filter is built in blocks by the tasks and broadcast; a text's probability
mixes pair and word frequencies read back from it. Rare pairs and words that a
full filter leaves out are looked up in the table of counts by a join.

Counts and lookups travel as sorted arrays, one for each range of hashes that
a chunk of text touches: single pairs would make far more rows to shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .texts import chunks, in_fold, spaced_words, text_bytes, window_hashes, word_hashes

# The end of a text, counted as a word; white space cannot be a real one.
END = b"\n"
BLOCK_BITS, ENTRY_BITS, PROBES = 1 << 18, 12, 4
# Size that the broadcast filter never exceeds. Once the corpus has more pairs
# than fit, the rarest are looked up by the join.
MAX_FILTER_BYTES = 64 << 20
# Words whose exact counts travel with the filter; those of all others are joined.
FREQUENT_WORDS = 100_000
PAIR_WEIGHT = 0.6
# The pairs that the filter leaves out are looked up in so many parts, one after the other,
# so that only one part's shuffle files are on disk at a time.
PARTS = 4
# Training text whose words and pairs are counted by one task at a time.
RANGE_BYTES = 4 << 20
# Text scored at a time, so that a task's arrays stay small beside the filter.
SCORED_BYTES = 2 << 20
# Most grams in a row of the table of counts.
ROW_GRAMS = 1024
_STEP = np.uint64(0xD6E8FEB86659FD93)


def token_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and ends of the texts, and the number of each text's."""
    words, sizes = [], []
    for text in texts:
        found = spaced_words(text)
        words += found
        words.append(END)
        sizes.append(len(found) + 1)
    return word_hashes(words), np.array(sizes)


def pair_ids(tokens: np.ndarray) -> np.ndarray:
    """Id of every token with the one before; a text's first follows an end."""
    return window_hashes(np.append(word_hashes([END]), tokens), 2)


def values(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of lists, one list after the other."""
    return pc.list_flatten(table[column]).to_numpy()


def lists(bounds: np.ndarray, items: np.ndarray) -> pa.ListArray:
    """``items`` cut at ``bounds``; hashes become signed."""
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(items.view(np.int64) if items.dtype == np.uint64 else items))


def range_bits(docs: DataFrame) -> int:
    """Number of upper bits of a hash that name its range: more for more text, and enough for ``PARTS``."""
    size = docs.agg(F.sum(F.octet_length(text_bytes()))).first()[0] or 0
    return max((PARTS - 1).bit_length(), (size // RANGE_BYTES).bit_length())


def by_range(grams: np.ndarray, bits: int, words: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Sorted ``grams`` and the columns beside them, a row for each range of hashes."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    bounds = np.append(np.searchsorted(grams, starts), len(grams))
    held = {"grams": lists(bounds, grams), **{name: lists(bounds, column) for name, column in columns.items()}}
    return pa.RecordBatch.from_pydict(
        {"words": pa.array(np.full(1 << bits, words, np.int8)), "range": pa.array(np.arange(1 << bits, dtype=np.int32)),
         **held}).filter(pa.array(np.diff(bounds) > 0))


def gram_counts(docs: DataFrame, bits: int) -> DataFrame:
    """How often every word (words = 1) and word pair (2) occurs in ``text``.

    A row holds ``grams`` of one range that occur 2**level times or more, but
    less than twice as often; ``n`` has the exact counts of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, stop in chunks(texts):
                tokens, _ = token_ids(texts[start:stop])
                for words, grams in ((1, tokens), (2, pair_ids(tokens))):
                    found, n = np.unique(grams, return_counts=True)
                    yield by_range(found, bits, words, n=n)

    def total(table: pa.Table) -> pa.Table:
        grams, n = values(table, "grams").view(np.uint64), values(table, "n")
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        firsts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, n = grams[firsts], np.add.reduceat(n, firsts)
        levels = (np.frexp(n)[1] - 1).astype(np.int8)
        order = np.argsort(levels, kind="stable")
        grams, n, levels = grams[order], n[order], levels[order]
        starts = np.flatnonzero((np.diff(levels, prepend=-1) > 0) | (np.arange(len(levels)) % ROW_GRAMS == 0))
        bounds = np.append(starts, len(levels))
        exact = table["words"][0].as_py() == 1
        return pa.table({
            "words": table["words"].take(pa.array(np.zeros(len(starts), np.int64))),
            "range": table["range"].take(pa.array(np.zeros(len(starts), np.int64))), "level": pa.array(levels[starts]),
            "grams": lists(bounds, grams), "n": lists(bounds, n) if exact else pa.nulls(len(starts), pa.list_(pa.int64()))})

    return docs.select(text_bytes().alias("text")).mapInArrow(
        run, "words byte, range int, grams array<long>, n array<long>").groupBy("words", "range").applyInArrow(
        total, "words byte, range int, level byte, grams array<long>, n array<long>")


@dataclass(frozen=True)
class FrequencyFilter:
    """Quantised counts of n-grams in blocks of bits."""

    bits: np.ndarray  # bytes, BLOCK_BITS / 8 for each block
    least: dict[int, int]  # lowest level entered, for words (1) and pairs (2)

    @staticmethod
    def mixed(grams: np.ndarray, level: int) -> np.ndarray:
        """Bits from which the places of the grams' entries at a level are cut."""
        mixed = (grams ^ np.uint64(level * 0x5851F42D4C957F2D % 2**64)) * _STEP
        return mixed ^ (mixed >> np.uint64(32))

    @staticmethod
    def place(mixed: np.ndarray, probe: int) -> np.ndarray:
        """Bit number of an entry's probe within its block."""
        return (mixed >> np.uint64(15 * probe)) & np.uint64(BLOCK_BITS - 1)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Number of consecutive levels under which each gram is entered."""
        out = np.zeros(len(grams), np.int64)
        if not len(self.bits):
            return out
        left = np.arange(len(grams))
        base = (grams >> np.uint64(20)) % np.uint64(len(self.bits) * 8 // BLOCK_BITS) * np.uint64(BLOCK_BITS)
        level = 0
        while len(left):
            mixed = self.mixed(grams, level)
            for probe in range(PROBES):  # most absent grams go at the first probe
                at = base + self.place(mixed, probe)
                held = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, grams, base, mixed = left[held], grams[held], base[held], mixed[held]
            out[left] += 1
            level += 1
        return out

    def known_levels(self, grams: np.ndarray, words: int) -> np.ndarray:
        """The levels of grams that are entered, and 0 for all others."""
        levels = self.levels(grams)
        return np.where(levels > self.least[words], levels, 0)


def middle(levels: np.ndarray) -> np.ndarray:
    """Middle of the range of counts that a number of levels stands for; 0 for none."""
    return np.where(levels > 0, 1.5 * 2.0 ** (levels - 1.0) - 0.5, 0.0)


def build_filter(grams: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> FrequencyFilter:
    """Filter of the words and pairs in (words, gram, n), without the rarest if there are too many."""
    level = F.floor(F.log2("n")).cast("int")
    entries = grams.select("words", "gram", level.alias("level"))
    sizes = entries.groupBy("words", "level").agg(F.count(F.lit(1)).alias("grams")).collect()  # one row for a level
    least = {1: 0, 2: 0}

    def needed() -> int:
        return sum(r.grams * (r.level + 1) for r in sizes if r.level >= least[r.words]) * ENTRY_BITS

    while needed() > 8 * max_bytes:
        least[1 if least[2] > least[1] + 4 else 2] += 1
    blocks = -(-needed() // BLOCK_BITS)
    if not blocks:
        return FrequencyFilter(np.zeros(0, np.uint8), least)

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(BLOCK_BITS, bool)
        found, levels = table["gram"].to_numpy().view(np.uint64), table["level"].to_numpy()
        for k in range(levels.max() + 1):
            mixed = FrequencyFilter.mixed(found[levels >= k], k)
            for probe in range(PROBES):
                bits[FrequencyFilter.place(mixed, probe)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"block": table["block"].slice(0, 1), "bits": pa.array([packed], pa.binary())})

    kept = entries.where(f"(words = 1 AND level >= {least[1]}) OR (words = 2 AND level >= {least[2]})")
    # The gram's upper 44 bits, read as unsigned, choose the block.
    block = (F.shiftrightunsigned("gram", 20) % blocks).cast("int").alias("block")
    filled = kept.select(block, "gram", "level").groupBy("block").applyInArrow(fill, "block int, bits binary")
    bits = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for row in filled.toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return FrequencyFilter(bits.ravel(), least)


def pair_chance(pairs: np.ndarray, before: np.ndarray, single: np.ndarray, whole: float) -> np.ndarray:
    """Probability of words from the levels of the word before, of their own and of the two together."""
    before = middle(before)
    share = np.minimum(middle(pairs) / np.where(before > 1, before, 1.0), 1.0)
    return PAIR_WEIGHT * share + np.where(before > 0, 1 - PAIR_WEIGHT, 1.0) * (middle(single) + 1.0) / whole


def lookups(asked: DataFrame, bits: int, part: int, with_words: bool) -> DataFrame:
    """The grams of one part that the chunks in ``asked`` need, by range.

    ``places`` tell where their counts belong: three for each pair, its own,
    that of the word before and that of the word; -1, -2... for rare words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = {name: batch[name][i].values.to_numpy() for name in batch.schema.names[1:]}
                own = 3 * np.arange(len(chunk["pairs"]))
                needs = [(2, chunk["pairs"], own), (1, chunk["rare"], -1 - np.arange(len(chunk["rare"])))]
                if with_words:
                    for slot, name, levels in ((1, "first", "before"), (2, "second", "single")):
                        unknown = chunk[levels] == 0
                        needs.append((1, chunk[name][unknown], own[unknown] + slot))
                for words, grams, places in needs:
                    grams = grams.view(np.uint64)
                    at = np.flatnonzero((grams >> np.uint64(64 - bits)) * np.uint64(PARTS) >> np.uint64(bits) == part)
                    at = at[np.argsort(grams[at])]
                    found = by_range(grams[at], bits, words, places=places[at].astype(np.int32))
                    yield found.append_column("row", pa.array(np.full(found.num_rows, batch["row"][i].as_py())))

    columns = ["row", "pairs", "rare", *(["first", "second", "before", "single"] if with_words else [])]
    return asked.select(columns).mapInArrow(
        run, "words byte, range int, grams array<long>, places array<int>, row long")


def found_counts(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """Counts of the asked grams of one range that were counted: exact for words, 2**level for pairs."""
    wanted, places = values(asked, "grams").view(np.uint64), values(asked, "places")
    grams, n = values(counted, "grams").view(np.uint64), values(counted, "n")
    if not len(n):
        n = np.repeat(np.int64(1) << counted["level"].to_numpy().astype(np.int64),
                      pc.list_value_length(counted["grams"]).to_numpy())
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    at = np.minimum(np.searchsorted(grams, wanted), max(0, len(grams) - 1))
    held = grams[at] == wanted if len(grams) else np.zeros(len(wanted), bool)
    ends = np.append(0, np.cumsum(pc.list_value_length(asked["grams"]).to_numpy()))
    bounds = np.append(0, np.cumsum(held))[ends]
    return pa.table({"row": asked["row"], "places": lists(bounds, places[held]), "counts": lists(bounds, n[at[held]])})


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished queries deleted now.

    Spark deletes them once the driver's collector finds that nothing refers
    to them any more, which may otherwise take as long as the whole job.
    """
    spark.sparkContext._jvm.System.gc()


def score_texts(docs: DataFrame, training: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (doc_id, text) under the words of ``training`` (text).

    Tokens are a text's words and one end. ``base_score`` uses exact word
    counts with one added to each, ``score`` the pair model. ``n_known`` counts
    the tokens met in training, ``train_tokens`` all of training's. A null or
    empty text is its end alone; repeated rows are scored each. Without
    training texts every token is unknown.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "language-model")
    bits = range_bits(training)
    gram_counts(training, bits).write.parquet(f"{path}/grams")
    release_shuffles(spark)
    counted = spark.read.parquet(f"{path}/grams")
    words = counted.where("words = 1").select(F.inline(F.arrays_zip("grams", "n"))).toDF("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    whole = float(total + distinct + 1)
    top = words.orderBy(F.desc("n"), "gram").limit(FREQUENT_WORDS).toArrow()
    frequent, exact = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(frequent)
    held = build_filter(counted.select(
        "words", F.explode("grams").alias("gram"), F.expr("shiftleft(1L, level)").alias("n")), max_filter_bytes)
    all_words, all_pairs = held.least[1] == 0, held.least[2] == 0
    release_shuffles(spark)
    model = spark.sparkContext.broadcast((frequent[order], exact[order], held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, held = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in chunks(texts, SCORED_BYTES):
                tokens, sizes = token_ids(texts[start:stop])
                firsts = np.cumsum(sizes) - sizes
                unique, at = np.unique(tokens, return_inverse=True)
                place = np.minimum(np.searchsorted(known, unique), max(0, len(known) - 1))
                found = known[place] == unique if len(known) else np.zeros(len(unique), bool)
                logs = np.where(found, np.log10(counts[place] + 1.0), 0.0) if len(known) else np.zeros(len(unique))
                single = held.known_levels(unique, 1)[at]
                first = np.append(word_hashes([END]), tokens[:-1])
                before = np.concatenate([held.known_levels(first[:1], 1), single[:-1]])
                grams = pair_ids(tokens)
                pairs = held.known_levels(grams, 2)
                chance = np.log10(pair_chance(pairs, before, single, whole))
                # A pair with a word never seen was not seen either.
                left = (pairs == 0) & (not all_pairs) & ((before > 0) & (single > 0) if all_words else True)
                rare = ~found[at]
                n_rare, n_left = (np.add.reduceat(chosen, firsts, dtype=np.int64) for chosen in (rare, left))

                def once(items: np.ndarray) -> pa.ListArray:
                    """A list in the chunk's first row, and empty ones in the others."""
                    return lists(np.append(0, np.full(len(sizes), len(items))), items)

                words_left = left & (not all_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(row + np.arange(len(sizes))),
                     pa.array(sizes, pa.int64()), pa.array(sizes - n_rare), pa.array(np.add.reduceat(logs[at], firsts)),
                     pa.array(np.add.reduceat(np.where(left, 0.0, chance), firsts)),
                     once(n_rare), once(tokens[rare]), once(n_left), once(grams[left]), once(before[left].astype(np.int8)), once(single[left].astype(np.int8)),
                     once(first[words_left]), once(tokens[words_left])],
                    names=["doc_id", "row", "n_tokens", "n_frequent", "logs", "held_score",
                           "n_rare", "rare", "n_asked", "pairs", "before", "single", "first", "second"])
                row += len(sizes)

    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, row long, n_tokens long, n_frequent long, logs double, held_score double, n_rare array<long>, "
             "rare array<long>, n_asked array<long>, pairs array<long>, before array<byte>, single array<byte>, first array<long>, "
             "second array<long>").write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    left_out = counted.where(f"words = 1 OR level < {held.least[2]}").select("words", "range", "level", "grams", "n")
    asked = scored.where(F.size("n_asked") > 0)
    for k in range(PARTS):
        part = left_out.where(F.shiftright(F.col("range") * PARTS, bits) == k)
        lookups(asked, bits, k, not all_words).groupBy("words", "range").cogroup(
            part.groupBy("words", "range")).applyInArrow(
            found_counts, "row long, places array<int>, counts array<long>").write.parquet(f"{path}/found/part={k}")
        release_shuffles(spark)

    def scores(chunk: pa.Table, found: pa.Table) -> pa.Table:
        n_asked, n_rare, before = (values(chunk, name) for name in ("n_asked", "n_rare", "before"))
        places, counts = values(found, "places"), values(found, "counts")
        rare, texts = places < 0, np.arange(len(n_asked))
        levels = np.stack([np.zeros(len(before), np.int8), before, values(chunk, "single")], axis=1)
        levels.reshape(-1)[places[~rare]] = np.frexp(counts[~rare])[1]
        chance = np.log10(pair_chance(*levels.T, whole))
        known = np.repeat(texts, n_rare)[-1 - places[rare]]
        return pa.table({
            "row": chunk["row"][0].as_py() + texts,
            "asked_score": np.bincount(np.repeat(texts, n_asked), chance, len(texts)).astype(float),
            "rare_logs": np.bincount(known, np.log10(counts[rare] + 1.0), len(texts)).astype(float),
            "n_known": np.bincount(known, minlength=len(texts))})

    found = asked.select("row", "n_asked", "n_rare", "before", "single").groupBy("row").cogroup(
        spark.read.parquet(f"{path}/found").select("row", "places", "counts").groupBy("row")).applyInArrow(
        scores, "row long, asked_score double, rare_logs double, n_known long")
    return scored.select("row", "doc_id", "n_tokens", "n_frequent", "logs", "held_score").join(found, "row").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.col("n_known")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * math.log10(whole)).alias("base_score"),
        (F.col("held_score") + F.col("asked_score")).alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a model of those outside the held-out seventh."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                           "train_tokens", "base_score", "score")
