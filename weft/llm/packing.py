"""Token sequences of power-of-two lengths that never cross documents.

A document's ids are cut along the binary digits of their number, longest
pieces first. Pieces of equal length form one bucket, from which batches can
be drawn without padding and without attention between documents.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table
from .texts import text_bytes

MAX_LENGTH = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


# Punctuation that always starts a token of its own after a letter.
_TAIL = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself where it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordTokens(dict):
    """Little-endian 32-bit ids of the words between white space, remembered while they recur.

    For tokenizers that treat white space as a border only, ignore case, and
    keep letters apart from punctuation. Words of letters alone go straight to
    the merge rules, which gives the same ids as the full tokenizer in a
    quarter of the time.
    """

    limit = 1_000_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = self.merged(word.decode())
        elif b"<" in word:
            ids = self.full(word)
        else:
            lowered = word.lower()
            stem = lowered.rstrip(_TAIL)
            if stem != lowered and stem.decode().isalpha():
                ids = self[stem] + self[lowered[len(stem):]]
            elif lowered != word:
                ids = self[lowered]
            else:
                text = "".join(c.lower() for c in unicodedata.normalize("NFC", word.decode()))
                ids = self.merged("".join(self.letters[b] for b in text.encode())) if text.isalpha() else self.full(word)
        self[word] = ids
        return ids

    def merged(self, letters: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])

    def full(self, word: bytes) -> bytes:
        found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in found])

    def of(self, text: bytes) -> bytes:
        if len(self) > self.limit:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The words that a Python worker has met, kept from one of its tasks to the next."""
    return WordTokens(definition)


def binary_pieces(count: int, longest: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``count`` tokens: powers of two, longest first."""
    pieces, start = [], 0
    while start < count:
        length = min(longest, 1 << ((count - start).bit_length() - 1))
        pieces.append((start, length))
        start += length
    return pieces


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = MAX_LENGTH) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text), each a sequence of its own.

    ``tokenizer`` is the path of a tokenizer file; by default the one in the
    folder that TOKENIZER_DIR names. Columns: doc_id, start (ids of the
    document before the piece), length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset. Every document ends with the end id, so a null or
    empty text is one piece of length 1. Repeated rows are packed each.
    """
    if longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition)
        for batch in batches:
            at, starts, lengths, ids, totals = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = words.of(text) + END_ID.to_bytes(4, "little")
                for start, length in binary_pieces(len(tokens) // 4, longest):
                    at.append(row)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(tokens[4 * start:4 * (start + length)])
                    totals.append(len(tokens) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("bigint"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the pieces with one folder for each length."""
    pieces.write.partitionBy("length").parquet(path)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    return pack(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
