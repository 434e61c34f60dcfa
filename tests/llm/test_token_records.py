"""Token record files: framing, order, places and byte-range reads."""

import itertools
import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm import token_records as tr

TEXTS = ["Plain words, and more.", "", None, "tabs\there  two  spaces\n\n\nlines \n end ", "É l'été — «ça» 漢字 don't they're",
         "a\nb\nC3PO 3.14...", " lead", "x" * 5000 + " " + "ab, " * 3000, "end <|endoftext|> inside", "\n", "   "]


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tr.TOKENIZER_FILE))


def _bitwise_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_match_the_bitwise_definition():
    rng = np.random.default_rng(1)
    pieces = [rng.bytes(2 * n) for n in (1, 2, 31, 32, 33, 500, 1)]
    got = tr.masked_checksums(np.frombuffer(b"".join(pieces), "<u2"), np.array([len(p) // 2 for p in pieces]))
    assert got.tolist() == [_bitwise_checksum(p) for p in pieces]
    # Published value of CRC-32C over 32 bytes of zeros.
    zeros = tr.masked_checksums(np.zeros(16, np.uint16), np.array([16]))
    assert zeros[0] == ((0x8A9136AA >> 15 | 0x8A9136AA << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_ids_of_pieces_equal_the_full_tokenizer():
    full, words = _tokenizer(), tr.PieceIds(_tokenizer().to_str())
    parts = ["a", "Bé", " ", "\n", ".", "'s", "12", "\t", "-", "漢"]
    made = ["".join(p) for n in range(1, 5) for p in itertools.product(parts, repeat=n)]
    for text in [t for t in TEXTS if t] + made:
        want = full.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), "<u2").tolist() == want, repr(text)


def _written(spark, tmp_dir, rows, schema="doc_id long, text string"):
    path = os.path.join(tmp_dir, "out")
    return tr.write_records(spark.createDataFrame(rows, schema), path), path


def test_documents_come_back_in_order_with_their_places(spark, tmp_dir):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)] + [(95, "again"), (None, "no id")]
    index, path = _written(spark, tmp_dir, rows)
    full = _tokenizer()
    wanted, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = tr.read_records(index, path).select("doc_id", "start", "n_tokens", F.crc32("ids"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == wanted
    shuffled = tr.read_records(index, path, seed=3).select("doc_id", "start", "n_tokens", F.crc32("ids")).collect()
    assert sorted(map(tuple, shuffled), key=lambda r: r[1]) == wanted
    assert [r.start for r in shuffled] != [w[1] for w in wanted]


def test_files_follow_the_published_framing(spark, tmp_dir):
    index, _ = _written(spark, tmp_dir, [(1, "one two"), (2, "three")])
    row = index.where("doc_id = 2").first()
    with open(row.file, "rb") as file:
        file.seek(row.offset)
        size, head = struct.unpack("<QI", file.read(12))
        data, tail = file.read(size), struct.unpack("<I", file.read(4))[0]
    assert size == row.n_tokens * row.width
    assert (head, tail) == (_bitwise_checksum(struct.pack("<Q", size)), _bitwise_checksum(data))


def test_damage_is_noticed(spark, tmp_dir):
    index, path = _written(spark, tmp_dir, [(1, "some words to damage")])
    name = index.first().file
    with open(name, "r+b") as file:
        file.seek(14)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged"):
        tr.read_records(index, path).collect()


def test_empty_table_and_clashing_columns(spark, tmp_dir):
    index, path = _written(spark, tmp_dir, [], "doc_id long, text string, offset int, file string")
    assert tr.read_records(index, path).collect() == []
    index, path = _written(spark, f"{tmp_dir}/more", [(1, "a", 7, "f", "p")],
                           "doc_id long, text string, offset int, file string, place string")
    assert [r.doc_id for r in tr.read_records(index, path).collect()] == [1]


def test_every_stored_document_is_written(spark, sf):
    full = _tokenizer()
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    wanted, start = set(), 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs):
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert set(map(tuple, tr.document_token_records(spark, sf).collect())) == wanted
