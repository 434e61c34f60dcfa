"""Token ids of documents in files of length-delimited binary records.

Each document is one record: the length of its data, a masked checksum of that
length, the ids, and a masked checksum of the ids (the framing of TFRecord
files). The place of every record goes into a separate index, a Parquet table,
so a trainer can fetch records in any order by byte ranges. Documents are
written in ascending doc_id order over all files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from ..sources.tables import read_table
from .archives import qualified
from .packing import byte_letters
from .texts import chunks

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
FILE_BYTES = 256 << 20  # a file is closed at this size, and the task opens the next one
RANGE_BYTES = 8 << 20  # about as much is read at once
HEAD_BYTES, TAIL_BYTES = 12, 4  # around the data of a record

# ---------------------------------------------------------------- checksums

POLYNOMIAL = np.uint32(0x82F63B78)  # CRC-32C, lowest bit first
MASK = np.uint32(0xA282EAD8)
_LANE = 32  # units of two bytes that one lane of the vectorised checksum covers


def _advanced(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Checksum registers after the run of zeros that the table stands for."""
    low, high = state & np.uint32(0xFFFF), state >> np.uint32(16)
    return (table[0][low & np.uint32(255)] ^ table[1][low >> np.uint32(8)]
            ^ table[2][high & np.uint32(255)] ^ table[3][high >> np.uint32(8)])


@lru_cache(maxsize=1)
def _tables() -> list[np.ndarray]:
    """Tables that move a register over 1, 2, 4, ... units of zeros."""
    image = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(16):
        image = (image >> np.uint32(1)) ^ np.where(image & np.uint32(1), POLYNOMIAL, np.uint32(0))
    tables = []
    for _ in range(40):
        table = np.zeros((4, 256), np.uint32)
        for bit in range(32):
            table[bit // 8, (np.arange(256) >> bit % 8) & 1 == 1] ^= image[bit]
        tables.append(table)
        image = _advanced(table, image)
    return tables


def _moved(state: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Every register after its own number of units of zeros."""
    state = state.copy()
    for k in range(int(units.max()).bit_length()):
        chosen = (units >> k) & 1 == 1
        state[chosen] = _advanced(_tables()[k], state[chosen])
    return state


def masked_checksums(units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive pieces of ``units`` (16 bits each) with the given sizes, all above 0.

    A checksum is linear: the lanes of a piece are summed up side by side,
    moved to their distance from its end, and added.
    """
    lanes = -(-sizes // _LANE)
    stops = np.cumsum(lanes)
    grid = np.zeros(stops[-1] * _LANE, np.uint32)
    grid[np.arange(len(units)) + np.repeat(stops * _LANE - np.cumsum(sizes), sizes)] = units
    grid = np.ascontiguousarray(grid.reshape(-1, _LANE).T)
    state = np.zeros(stops[-1], np.uint32)
    for column in grid:
        state = _advanced(_tables()[0], state ^ column)
    state = _moved(state, (np.repeat(stops, lanes) - 1 - np.arange(stops[-1])) * _LANE)
    whole = np.bitwise_xor.reduceat(state, stops - lanes)
    whole ^= ~_moved(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    return ((whole >> np.uint32(15)) | (whole << np.uint32(17))) + MASK


def framed(data: list[bytes]) -> list[bytes]:
    """Records around pieces of data, each a whole number of 16-bit units."""
    sizes = np.array([len(d) for d in data], np.int64)
    heads = masked_checksums(sizes.astype("<i8").view("<u2"), np.full(len(data), 4))
    tails = masked_checksums(np.frombuffer(b"".join(data), "<u2"), sizes // 2)
    return [size.to_bytes(8, "little") + head.to_bytes(4, "little") + piece + tail.to_bytes(4, "little")
            for size, head, piece, tail in zip(sizes.tolist(), heads.tolist(), data, tails.tolist())]


# ---------------------------------------------------------------- token ids

# A space before anything but white space always starts a token.
_BORDER = re.compile(r" (?=\S)")
_MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


class PieceIds(dict):
    """Little-endian ids of the pieces between spaces, remembered while they recur.

    For byte-level tokenizers that split at spaces and between letters and
    punctuation. Words of letters alone go straight to the merge rules, with
    the same ids as from the full tokenizer in a third of the time.
    """

    limit = 1_000_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.bytes = [i.to_bytes(self.width, "little") for i in range(size)]
        self.letters = dict(enumerate(byte_letters()))
        self.others: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        """Ids of a text as the full tokenizer gives them."""
        return b"".join([self.bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def unspaced(self, text: str) -> bytes:
        """Ids of a piece without a space before it."""
        found = self.others.get(text)
        if found is None:
            found = self.others[text] = self.plain(text)
        return found

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(_MARKS)
        if stem.isalpha():
            if stem != piece:
                return self[stem] + self.unspaced(piece[len(stem):])
            letters = (" " + piece).encode().decode("latin-1").translate(self.letters)
            ids = b"".join([self.bytes[t.id] for t in self.model.tokenize(letters)])
        else:
            before, line, after = piece.partition("\n")
            if line and before and after and not before[-1].isspace() and not after[0].isspace():
                return self[before] + self.unspaced(line + after)
            ids = self.plain(" " + piece)
        self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) + len(self.others) > self.limit:
            self.clear()
            self.others.clear()
        if "<|" in text:  # may hold a token that no border splits
            return self.plain(text)
        first, *rest = _BORDER.split(text) if "  " in text or " \n" in text else text.split(" ")
        return self.unspaced(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def piece_ids(definition: str) -> PieceIds:
    """The pieces that a Python worker has met, kept from one of its tasks to the next."""
    return PieceIds(definition)


# ---------------------------------------------------------------- files

INDEX_SCHEMA = "file string, place long, offset long, doc_id long, before long, n_tokens long, width int"


def write_records(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) under the new folder ``path`` and return the index.

    ``tokenizer`` is the path of a tokenizer file; by default the one in the
    folder that TOKENIZER_DIR names. Every document ends with ``end_id``, so a
    null or empty text is that id alone. Repeated doc_ids are records of their
    own in the order of the input; rows without a doc_id come first. Ids take
    two bytes each if the vocabulary allows it.

    The index has one row for each record: its file, the file's place among
    all, the offset in it, the doc_id, the ids before it in the file and its
    own. Every attempt of a task writes files of its own names, and only those
    of the attempt that succeeded are in the index.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    target = qualified(spark, f"{path}/data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(target)
        files.create_dir(folder)
        words = piece_ids(definition)
        end = end_id.to_bytes(words.width, "little")
        place, stream, offset, before = TaskContext.get().partitionId() << 32, None, 0, 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, stop in chunks(texts):
                if stream is None:
                    name = f"{folder}/{uuid.uuid4().hex}.records"
                    stream, offset, before = files.open_output_stream(name), 0, 0
                data = [words.of(t) + end for t in texts[start:stop]]
                records = framed(data)
                stream.write(b"".join(records))
                offsets = offset + np.cumsum([0, *map(len, records)])
                counts = np.array([len(d) // words.width for d in data])
                earlier = before + np.cumsum(counts) - counts
                same = lambda value, kind: pa.array([value] * len(data), kind)
                yield pa.RecordBatch.from_arrays(
                    [same(name, pa.string()), same(place, pa.int64()), pa.array(offsets[:-1]),
                     ids.slice(start, stop - start), pa.array(earlier), pa.array(counts), same(words.width, pa.int32())],
                    names=["file", "place", "offset", "doc_id", "before", "n_tokens", "width"])
                offset, before = int(offsets[-1]), int(before + counts.sum())
                if offset >= FILE_BYTES:
                    stream.close()
                    stream, place = None, place + 1
        if stream:
            stream.close()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The row's place in the input splits a doc_id that repeats without end.
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    ordered.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(index: DataFrame, store: str, seed: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the records in ``index``, whose files lie on the file system of ``store``.

    ``start`` counts the ids of all documents before; ids are little-endian
    32-bit numbers. With a ``seed`` the records come in a random order, the same
    for the same seed. Both checksums of every record are verified.
    """
    spark = index.sparkSession
    target = qualified(spark, store)
    # One row for each file of up to 256 MB or task.
    files = index.groupBy("file", "place").agg(F.sum("n_tokens").alias("ids"), F.max("offset").alias("size"))
    earlier = F.sum("ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("first"), "size")
    size = files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(spark.sparkContext.defaultParallelism, size // FILE_BYTES)
    placed = index.join(files.drop("size"), "file").select(
        "file", "offset", "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "width")
    if seed is None:
        placed = placed.repartition(parts, "file", F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions(
            "file", "offset")
    else:
        turn = F.xxhash64(F.lit(seed), "start")
        placed = placed.repartition(parts, turn).sortWithinPartitions(turn)

    def ranges(rows: list[dict]) -> Iterator[list[dict]]:
        """Runs of records that lie side by side in a file."""
        run, stop = [], 0
        for row in rows:
            if run and (row["file"] != run[0]["file"] or row["offset"] != stop
                        or stop - run[0]["offset"] >= RANGE_BYTES):
                yield run
                run = []
            run.append(row)
            stop = row["offset"] + HEAD_BYTES + row["n_tokens"] * row["width"] + TAIL_BYTES
        if run:
            yield run

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(target)
        opened = lru_cache(maxsize=16)(system.open_input_file)
        for batch in batches:
            for rows in ranges(batch.to_pylist()):
                first, last = rows[0]["offset"], rows[-1]
                size = last["offset"] - first + HEAD_BYTES + last["n_tokens"] * last["width"] + TAIL_BYTES
                held = opened(rows[0]["file"]).read_at(size, first)
                at = [r["offset"] - first + HEAD_BYTES for r in rows]
                data = [held[a:a + r["n_tokens"] * r["width"]] for a, r in zip(at, rows)]
                if b"".join(framed(data)) != held:
                    raise ValueError(f"damaged records in {last['file']} from byte {first}")
                wide = [np.frombuffer(d, f"<u{r['width']}").astype("<u4").tobytes() for d, r in zip(data, rows)]
                column = lambda name: pa.array([r[name] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [column("doc_id"), column("start"), column("n_tokens"), pa.array(wide, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and list what the files hold."""
    path = run_dir(spark, "token-records")
    index = write_records(read_table(spark, root, "documents"), path)
    return read_records(index, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
