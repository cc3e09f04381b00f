"""WARC records in ZIP packages: write pages as stored members, read single records by range.

A package holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.cdx``, a line with offset, length and type for each.  Both are stored
without further compression, so the ZIP's directory gives each record's place.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import text_slices
from saletide.session import materialize_table, shared_dir
from saletide.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
# A package is closed once it holds so many bytes; a reader fetches about as many at a time as RANGE_BYTES.
PACKAGE_BYTES = 256_000_000
RANGE_BYTES = 4_000_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of each uncompressed member, from the ZIP's central directory.

    ``file`` has ``seek`` and ``read``.  Packages and members beyond 4 GB have their sizes in ZIP64 records.
    """
    def read(at: int, count: int) -> bytes:
        file.seek(at)
        return file.read(count)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack("<HLL", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        wide = read(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, name_size, extra_size, note_size = struct.unpack("<LLHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<L", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Only fields that are full in the entry itself follow, in this order.
                values = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + width:]
        if method == 0:
            found[name] = header + 30 + sum(struct.unpack("<HH", read(header + 26, 4))), packed
        at += 46 + name_size + extra_size + note_size
    return found


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the response's headers but no payload."""
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = headers if revisit else headers + payload
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def _packed(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (row for batch in text_slices(batches, "html") for row in batch.to_pylist())
        row = next(slices, None)
        while row is not None:
            # A repeated task writes packages of its own; only those that are returned are read.
            path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            system, local = _open(path)
            with system.open_output_stream(local) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        digest = base64.b32encode(binascii.unhexlify(row["sha1"])).decode()
                        record = gzip.compress(_record(row["page_id"], row["url"], (row["html"] or "").encode(), digest,
                                                       row["refers_to"], row["revisit"]), 1, mtime=0)
                        data.write(record)
                        index.append(f"{at} {len(record)} {'revisit' if row['revisit'] else 'response'}\n")
                        at += len(record)
                        row = next(slices, None)
                package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
            yield pa.RecordBatch.from_pydict({"package": [path], "records": [len(index)]})
    return run


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` and return the packages: path and number of records.

    Of the rows whose ``html`` is equal, that with the largest ``page_id`` is a response and the
    others revisit it, unless the payload has fewer than ``least_bytes`` bytes.  Null is an empty
    payload.  Rows repeated with the same id are all responses, and so are rows without
    an id if no equal one has an id.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    latest = pages.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("refers_to")) & (F.octet_length("html") >= least_bytes)
    rows = pages.join(latest, "sha1").withColumn("revisit", revisit)
    return materialize_table(rows.mapInArrow(_packed(folder), "package string, records long"), "packages")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring records of each package as ranges of its file."""
    for batch in batches:
        for path in batch.column("package").to_pylist():
            system, local = _open(path)
            with system.open_input_file(local) as file:
                members = stored_members(file, file.size())
                start, _ = members[DATA]
                file.seek(members[INDEX][0])
                lines = [line.split() for line in file.read(members[INDEX][1]).splitlines()]
            first, end, ranges = 0, 0, []
            for offset, length, _ in lines:
                if int(offset) - first >= RANGE_BYTES:
                    ranges.append((start + first, end - first))
                    first = int(offset)
                end = int(offset) + int(length)
            ranges += [(start + first, end - first)] if lines else []
            yield pa.RecordBatch.from_pydict({"package": [path] * len(ranges), "start": [r[0] for r in ranges], "length": [r[1] for r in ranges]},
                                             schema=pa.schema([("package", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record; a revisit's length is that of the payload it stands for."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if (value := fields.get(name, "<urn:page:None>")[10:-1]) == "None" else int(value)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest, "payload": payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            system, local = _open(part["package"])
            with system.open_input_file(local) as file:
                left, records = file.read_at(part["length"], part["start"]), []
            while left:
                one = zlib.decompressobj(31)
                records.append(parse_record(one.decompress(left)))
                left = one.unused_data
                if len(records) == 200 or not left:
                    yield pa.RecordBatch.from_pylist(records, RECORD)
                    records = []


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose paths are in column ``package``, by range reads of their files."""
    ranges = materialize_table(packages.select("package").mapInArrow(_ranges, "package string, start long, length long"), "ranges")
    # The rows are tiny but stand for megabytes each, so their number decides on the tasks.
    return ranges.repartition(max(1, min(ranges.count(), 20_000))).mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary, payload_bytes long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in the cluster's shared folder, and list the records as read back."""
    packages = write_packages(read_table(spark, root, "pages"), shared_dir(spark, "archives", uuid.uuid4().hex))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
