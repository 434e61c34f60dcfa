"""Web archives packaged in ZIP files, written by tasks and read by byte ranges.

An archive is a ZIP file whose members are stored as they are: the WARC
records, each compressed on its own, and an index with the place of every
record. A reader parses the ZIP directory (ZIP64 too) from the file's end,
finds the members, and fetches records from the middle of the file without
unpacking anything else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.files import materialize
from ..sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20  # an archive is closed at this size, and the task opens the next one
RANGE_BYTES = 8 << 20  # about as much is read at once
_ID = "urn:page:"

# Layouts of the ZIP structures, little-endian, after their four-byte signatures.
_END = struct.Struct("<4s4H2LH")
_END64_PLACE = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, for readers outside the JVM."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()
    return re.sub("^file:/+", "file:///", uri)


def warc_record(kind: str, page_id: int | None, url: str | None, digest: str, size: int,
                payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP head of its page, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name(page_id)}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(http) + len(payload)}"]
    if kind == "revisit":
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one record, its payload included."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][1 + len(_ID):-1] or -1) if name in fields else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": None if fields["WARC-Record-ID"] == f"<{_ID}>" else number("WARC-Record-ID"),
            "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": number("WARC-Refers-To"), "payload": payload}


class ArchiveWriter:
    """Writes records and their index to one archive."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.path, self.index, self.size = path, [], 0
        self.stream = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record: bytes) -> None:
        record = gzip.compress(record, 1, mtime=0)
        self.member.write(record)
        self.index.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> None:
        self.member.close()
        lines = (json.dumps({"filename": RECORDS, "offset": o, "length": n}) + "\n" for o, n in self.index)
        self.zip.writestr(INDEX, "".join(lines))
        self.zip.close()
        self.stream.close()


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(start, size) of every stored member, from the ZIP file's directory."""
    size = file.size()
    tail_at = max(0, size - 65_535 - _END.size - _END64_PLACE.size)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    *_, length, start, _ = _END.unpack_from(tail, end)
    if end >= _END64_PLACE.size and tail[end - _END64_PLACE.size:].startswith(b"PK\6\7"):
        at = _END64_PLACE.unpack_from(tail, end - _END64_PLACE.size)[2]
        *_, length, start = _END64.unpack(file.read_at(_END64.size, at))
    directory, at, found = file.read_at(length, start), 0, {}
    while at < length:
        entry = _ENTRY.unpack_from(directory, at)
        method, packed, whole, name_size, extra_size, note_size, local = (
            entry[4], entry[8], entry[9], entry[10], entry[11], entry[12], entry[16])
        at += _ENTRY.size
        name, extra = directory[at:at + name_size].decode(), directory[at + name_size:at + name_size + extra_size]
        at += name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values stand in for those that are all ones
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                whole, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (whole, packed, local))
            extra = extra[4 + width:]
        if method == 0:
            skipped = _LOCAL.unpack(file.read_at(_LOCAL.size, local))[-2:]
            found[name] = (local + _LOCAL.size + sum(skipped), packed)
    return found


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write records as archives under ``path``; one row (path, records) for each.

    ``records`` has page_id, url, payload, payload_digest, payload_bytes,
    record_type and refers_to. Every attempt of a task writes files of its own
    names, and only those of the attempt that succeeded are listed.
    """
    target = qualified(records.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(target)
        files.create_dir(folder)
        open_writer = None

        def closed(writer: ArchiveWriter) -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"path": [writer.path], "records": [len(writer.index)]})

        for batch in batches:
            for r in batch.to_pylist():
                open_writer = open_writer or ArchiveWriter(files, f"{folder}/{uuid.uuid4().hex}.zip")
                open_writer.add(warc_record(r["record_type"], r["page_id"], r["url"], r["payload_digest"],
                                            r["payload_bytes"], r["payload"], r["refers_to"]))
                if open_writer.size >= ARCHIVE_BYTES:
                    yield closed(open_writer)
                    open_writer = None
        if open_writer:
            yield closed(open_writer)

    columns = ["page_id", "url", "payload", "payload_digest", "payload_bytes", "record_type", "refers_to"]
    records.select(*columns).mapInArrow(run, "path string, records long").write.parquet(f"{path}-list")
    return records.sparkSession.read.parquet(f"{path}-list")


def read_archives(archives: DataFrame, store: str) -> DataFrame:
    """All records of the archives (``path`` on the file system of ``store``), read in ranges spread over the tasks."""
    spark = archives.sparkSession
    target = qualified(spark, store)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(target)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_file(path) as file:
                    inside = members(file)
                    start, size = inside[INDEX]
                    places = [json.loads(line) for line in file.read_at(size, start).splitlines()]
                rows: dict[tuple[str, int], list[int]] = {}
                for p in places:
                    rows.setdefault((p["filename"], p["offset"] // RANGE_BYTES), []).extend((p["offset"], p["length"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(rows), pa.string()), pa.array([inside[n][0] for n, _ in rows], pa.int64()),
                     pa.array(rows.values(), pa.list_(pa.int64()))], names=["path", "start", "places"])

    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(target)
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                places = list(zip(row["places"][::2], row["places"][1::2]))
                first, last = places[0][0], sum(places[-1])
                with files.open_input_file(row["path"]) as file:
                    data = file.read_at(last - first, row["start"] + first)
                found = [parse_record(gzip.decompress(data[o - first:o - first + n])) for o, n in places]
                for r in found:
                    if r["record_type"] == "response" and r["payload_digest"] != sha1_base32(r["payload"]):
                        raise ValueError(f"record of page {r['page_id']} in {row['path']} is damaged")
                yield pa.RecordBatch.from_pylist(found, schema=types)

    parts = spark.sparkContext.defaultParallelism
    return archives.select("path").mapInArrow(
        ranges, "path string, start long, places array<long>").repartition(parts).mapInArrow(records, schema)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def base32(hexadecimal: str):
    """A column of 40 hexadecimal digits in base 32 (upper case), 5 digits to 4 letters."""
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda g: F.lpad(
        F.conv(F.substr(F.col(hexadecimal), g * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.upper(F.array_join(groups, "")), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Record of every page: of equal payloads of at least ``least_bytes`` the largest page_id has the response.

    The revisits are written to the new folder ``path`` first.

    A null html is an empty payload. Pages without a page_id are responses of
    their own, and so are all rows that repeat the largest page_id.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    digests = pages.where("page_id IS NOT NULL").select(
        "page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")).where(
        F.col("size") >= least_bytes)
    firsts = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(firsts, "digest").where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    # Read back, so that their size decides how the pages are joined to them.
    revisits = materialize(revisits, path)
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        base32("digest").alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        kind.alias("record_type"), "refers_to")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    path = run_dir(spark, "web-archives")
    written = write_archives(page_records(read_table(spark, root, "pages"), f"{path}-revisits"), path)
    return read_archives(written, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
