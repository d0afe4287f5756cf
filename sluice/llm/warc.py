"""WARC archives: records with revisits for repeated payloads, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared_files import read_shared, write_shared
from sluice.session import new_run_dir, shuffle_partitions

log = logging.getLogger(__name__)

RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A file is closed once it holds this many bytes.
FILE_BYTES = 32 << 20
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_ID = "urn:page:"
_READ = ("path string, page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, gap_start long, gap_end long, reason string")
#: Bytes unpacked at a time when a damaged member is read again.
_STEP = 1024


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]


class Gap(NamedTuple):
    """Bytes ``start`` to ``end`` of a file that hold no valid record, or a damaged gzip member, and the first failed check."""

    start: int
    end: int
    reason: str


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit of another page's record without the payload.

    A page without an id gets a random record id.
    """
    own_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{_ID}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": RESPONSE if refers_to is None else REVISIT, "WARC-Record-ID": f"<{own_id}>", "WARC-Date": date,
               "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url:
        headers["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record at ``at`` and where it ends; ``ValueError`` if any check fails."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("headers don't end")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("Content-Length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    block = data[end + 4 : end + 4 + int(size)]
    if len(block) != int(size) or data[end + 4 + int(size) : end + 8 + int(size)] != b"\r\n\r\n":
        raise ValueError("block is cut or has another length")
    if headers.get("WARC-Block-Digest", (found := f"sha1:{digest(block)}")) != found:
        raise ValueError("block digest differs")
    return Record(headers, block), end + 8 + int(size)


def _unpack(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """What the gzip member at ``at`` holds, where it ends, and what is wrong with it; a damaged one gives all bytes before the error."""
    unpacker = zlib.decompressobj(31)
    try:
        plain = unpacker.decompress(memoryview(data)[at:])
        return (plain, len(data) - len(unpacker.unused_data), None) if unpacker.eof else (plain, None, "member is cut")
    except zlib.error as e:
        reason = str(e)
    unpacker, parts = zlib.decompressobj(31), []
    for start in range(at, len(data), _STEP):
        piece, before = data[start : start + _STEP], unpacker.copy()
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            break
    try:  # byte by byte up to the error, which would take the rest of its piece along
        for i in range(len(piece)):
            rest = piece[i : i + 1]
            while found := before.decompress(rest, 1):
                parts.append(found)
                rest = before.unconsumed_tail
    except zlib.error:
        pass
    return b"".join(parts), None, reason


def _read_at(data: bytes, at: int) -> tuple[list[Record], int | None, str | None]:
    """The valid records of the gzip member at ``at``, or the plain record there, where they end if known, and the first failed check."""
    if data[at : at + 2] != b"\x1f\x8b":
        try:
            record, end = _parse(data, at)
            return [record], end, None
        except ValueError as e:
            return [], None, str(e)
    plain, end, reason = _unpack(data, at)
    records, inner = [], 0
    while inner < len(plain):
        try:
            record, inner = _parse(plain, inner)
            records.append(record)
        except ValueError as e:
            reason = reason or str(e)
            m = _VERSION.search(plain, inner + 1)
            inner = m.start() if m else len(plain)
    return records, end, reason


def read_records(data: bytes) -> Iterator[Record | Gap]:
    """Every valid record of a file, compressed or plain, and the gaps between them.

    After a failed check, reading goes on at the next version line, also inside a gzip member, or at
    the next member.  A damaged member gives its valid records first and then a gap from its start.
    """
    at, gap = 0, None
    while at < len(data):
        records, end, reason = _read_at(data, at)
        if gap and (records or not reason):
            yield gap
            gap = None
        yield from records
        if end is None:
            m = _START.search(data, at + 1)
            end = m.start() if m else len(data)
        if reason:
            gap = gap._replace(end=end) if gap else Gap(at, end, reason)
        at = end
    if gap:
        yield gap


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; returns the files (path).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id
    is a response and the others revisit it.  A null html is an empty payload, a null url is left
    out, and a page without an id is always a response.  Payloads of any length are written whole.  An
    empty table gives no files.  Files are named after the attempt that wrote them, so a task that runs
    twice can't mix its records.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    repeated = keyed.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    joined = keyed.join(repeated.where("n > 1").select("sha1", "first"), "sha1", "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt, files, size = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId(), 0, 0
        members: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal files, size
            path = f"{folder}/archives/{part:06d}-{attempt}-{files:06d}.warc.gz"
            write_shared(path, b"".join(members))
            members.clear()
            files, size = files + 1, 0
            return pa.RecordBatch.from_pylist([{"path": path}])

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4)), strict=True):
                members.append(record_bytes(*(v.as_py() for v in row), date))
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield close()
        if members:
            yield close()

    joined.select("page_id", "url", "payload", refers).mapInArrow(run, "path string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of the files (path), one row each.

    Records have page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type
    and refers_to.  Gaps have path, gap_start, gap_end and reason, and no record columns.
    """
    schema = pa.schema([("path", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("gap_start", pa.int64()), ("gap_end", pa.int64()), ("reason", pa.string())])
    number = lambda text: int(text.strip("<>").removeprefix(_ID)) if text and _ID in text else None

    def row(path: str, found: Record | Gap) -> dict:
        if isinstance(found, Gap):
            return {"path": path, "gap_start": found.start, "gap_end": found.end, "reason": found.reason}
        h, whole = found.headers, found.headers["WARC-Type"] == RESPONSE
        length = re.search(rb"\r\nContent-Length: (\d+)\r\n", found.block)
        return {"path": path, "page_id": number(h["WARC-Record-ID"]), "url": h.get("WARC-Target-URI"), "payload": found.payload if whole else None,
                "payload_bytes": len(found.payload) if whole else int(length[1]), "record_type": h["WARC-Type"], "refers_to": number(h.get("WARC-Refers-To")),
                "payload_digest": digest(found.payload) if whole else h["WARC-Payload-Digest"].removeprefix("sha1:")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for found in read_records(read_shared(path)):
                    rows.append(row(path, found))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.select("path").repartition(shuffle_partitions(files.sparkSession), "path").mapInArrow(run, _READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as archives and read back; byte gaps are kept beside the result and logged."""
    run = new_run_dir(spark, "archives")
    found = read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), run)).drop("payload", "url")
    found.withColumn("is_gap", F.col("reason").isNotNull()).write.partitionBy("is_gap").parquet(f"{run}/found")
    found = spark.read.schema(f"{_READ}, is_gap boolean").parquet(f"{run}/found")
    gaps = found.where("is_gap").count()
    if gaps:
        log.warning("%d byte gaps without a valid record; see %s/found/is_gap=true", gaps, run)
    return found.where("NOT is_gap").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
