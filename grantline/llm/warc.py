"""Web archives (WARC) that many tasks write and read side by side.

Each record is compressed on its own, so an archive can be read from any record
on. A reading task scans its byte range for the first bytes of a gzip member,
accepts a place if what is compressed there begins like a record, and owns the
records that begin in its range. The few records cut by the end of a range are
put together from the ranges that hold their parts.

Archives are read and written by Spark's own text files, cut at a single byte,
so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a gzip member begins, and how a record does.
MAGIC, VERSION = b"\x1f\x8b\x08", b"WARC/"
#: zlib's name for the gzip format.
GZIP = 31
#: Bytes a member holds at most. Its last byte is then zero (its size has four bytes, the highest last).
MEMBER = 1 << 23
CHUNK = 1 << 15
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
RECORD = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _fields(lines: list[tuple[str, str | None]]) -> str:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)


def record_bytes(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed record: the payload as an HTTP response, or a revisit of page ``refers_to`` without it."""
    http = "HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]) + "\r\n"
    revisit = refers_to is not None
    body = http.encode() + (b"" if revisit else payload)
    head = "WARC/1.1\r\n" + _fields(
        [
            ("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<{PAGE}{'' if key is None else key}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", None if url is None else quote(url, safe=punctuation)),
            ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("WARC-Profile", PROFILE if revisit else None),
            ("WARC-Refers-To", f"<{PAGE}{refers_to}>" if revisit else None),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", str(len(body))),
        ]
    )
    record = head.encode() + b"\r\n" + body + b"\r\n\r\n"
    members = []
    for at in range(0, len(record), MEMBER):
        member = zlib.compressobj(wbits=GZIP)
        members += [member.compress(record[at : at + MEMBER]), member.flush()]
    return b"".join(members)


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one record per page to the archives of ``folder``, replacing what is there.

    Pages with equal payloads of at least ``least`` bytes are stored once, in
    the record of the largest ``key``; the others are revisits that refer to
    it. Rows that repeat that largest key all hold the payload. NULL payloads
    count as empty; a NULL key is the smallest and gives a record without a
    number; a NULL address is left out, and characters that an address cannot
    have are percent-encoded. An empty table gives archives without records.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.length("payload") >= least).groupBy("digest").agg(F.max("key").alias("holder"), F.count("*").alias("n"))
    # what many pages share is one row here; adaptive execution deals out the pages of a large group
    found = rows.join(copies.where("n > 1").select("digest", "holder"), "digest", "left")
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("holder")), F.col("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                columns = [column.to_pylist() for column in batch.slice(at, 64).columns]
                # the zero that ends a record is written by Spark, as its line separator
                yield pa.RecordBatch.from_arrays([pa.array([record_bytes(*row, stamp)[:-1] for row in zip(*columns)], pa.binary())], ["record"])

    records = found.select("key", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.mode("overwrite").option("lineSep", "\0").option("compression", "none").text(folder)


def parse_record(record: bytes, payloads: bool = True) -> dict:
    """The columns of :func:`read_warc` from an uncompressed record."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = block[: int(fields["content-length"])]
    size = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else None
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else sha1(block).hexdigest(),
        "payload_bytes": size if revisit else len(block),
        "payload": None if revisit or not payloads else block,
    }


def first_record(data: bytes) -> int:
    """Where the first record begins in part of an archive, -1 if none can be told."""
    at = data.find(MAGIC)
    while at >= 0:
        try:
            if zlib.decompressobj(GZIP).decompress(data[at : at + CHUNK], len(VERSION)) == VERSION:
                return at
        except zlib.error:
            pass  # compressed data can look like the beginning of a member
        at = data.find(MAGIC, at + 1)
    return -1


def next_record(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The record that begins at ``at``, uncompressed, and where it ends; None if ``data`` ends before."""
    found, needed = bytearray(), None
    while needed is None or len(found) < needed:
        member = zlib.decompressobj(GZIP)
        while not member.eof:
            chunk = data[at : at + CHUNK]
            if not chunk:
                return None
            found += member.decompress(chunk)
            at += len(chunk) - len(member.unused_data)
        if needed is None and (end := found.find(b"\r\n\r\n")) >= 0:
            length = [line for line in found[:end].split(b"\r\n") if line.lower().startswith(b"content-length:")]
            needed = end + 4 + int(length[0].partition(b":")[2])
    return bytes(found), at


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    """The byte ranges ``(file, begin, bytes)`` that a task has, put together from their pieces."""
    place, pieces = None, []
    for batch in batches:
        files, begins, values = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(begins) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(files)]):
            if start == end:
                continue
            if place != (files[start], begins[start]):
                if place:
                    yield *place, MAGIC[:1].join(pieces)
                place = files[start], begins[start]
                pieces = [b""] if begins[start] else []  # all but the first range begin behind a separator
            pieces += values[start:end]
    if place:
        yield *place, MAGIC[:1].join(pieces)


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record["payload"] or b"") + 500
        if size > 1 << 23:
            yield pa.RecordBatch.from_pylist(held, schema=RECORDS)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=RECORDS)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, in no order.

    ``payload`` is the content without its HTTP headers, ``payload_digest`` its
    SHA-1 as lower-case hex and ``payload_bytes`` its length; revisits have no
    payload and tell those of the page they refer to. ``payloads=False`` leaves
    all payloads NULL. Archives from elsewhere can be read as well if their
    names do not end in ``.gz``, which Spark would unpack in one task. Archives
    that are damaged or end within a record raise an error.
    """
    pieces = spark.read.option("lineSep", MAGIC[:1].decode()).text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"),
        F.col("value").cast("binary").alias("piece"),
    )

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for _, _, data in _ranges(batches):
                at = first_record(data)
                while at >= 0 and (found := next_record(data, at)):
                    yield parse_record(found[0], payloads)
                    at = found[1]

        return _batches(records())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, begin, data in _ranges(batches):
            at = first = first_record(data)
            while at >= 0 and (found := next_record(data, at)):
                at = found[1]
            row = {"file": file, "begin": begin, "before": data[:first] if first >= 0 else data, "after": data[at:] if at >= 0 else None}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema({"file": pa.int64(), "begin": pa.int64(), "before": pa.binary(), "after": pa.binary()}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(data: bytes) -> Iterator[dict]:
            at = 0
            while at < len(data):
                found = next_record(data, at)
                if not found:
                    raise ValueError("an archive ends within a record")
                yield parse_record(found[0], payloads)
                at = found[1]

        def records() -> Iterator[dict]:
            file, open_record = None, []
            for batch in batches:
                for row in batch.to_pylist():
                    if row["file"] != file:
                        yield from whole(b"".join(open_record))
                        file, open_record = row["file"], []
                    open_record.append(row["before"])
                    if row["after"] is not None:  # a record begins in this range, so earlier ones end in it
                        yield from whole(b"".join(open_record))
                        open_record = [row["after"]]
            yield from whole(b"".join(open_record))

        return _batches(records())

    ends = pieces.mapInArrow(edges, "file long, begin long, before binary, after binary")
    ends = ends.where("length(before) > 0 OR length(after) > 0 OR after IS NOT NULL").repartition("file").sortWithinPartitions("file", "begin")
    return pieces.mapInArrow(own, RECORD).unionByName(ends.mapInArrow(cut, RECORD))


def archived_pages(pages: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and list their records as read back, without payloads."""
    write_warc(pages, folder, key)
    number = lambda name: F.substring(name, len(PAGE) + 1, 20).try_cast("long")
    return read_warc(pages.sparkSession, folder, payloads=False).select(
        number("record_id").alias(key), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url"
    )
