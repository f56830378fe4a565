"""WARC archives: write pages as records, and read archives back even where they are damaged.

Every record is written as a gzip member of its own; archives that pack many
records in a member, or none, are read as well. The reader checks each
member's sum, each record's length and each payload's digest. Where a check
fails it searches for the next valid member or version line, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
STEP = 1 << 16
LARGEST = 1 << 23  # bytes of a record in one gzip member; longer records take several
LONGEST_HEAD = 1 << 20  # bytes that a record's headers may take
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SCHEMA = ("archive string, start long, end long, problem string, record_type string, record_id string, target_uri string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")


@dataclass
class Record:
    """A record, or a gap if `problem` says what was wrong with the bytes from start to end."""

    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record; a revisit names an earlier record instead of repeating its payload."""
    block = HTTP + (payload if kind == "response" else b"")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": str(len(payload)), "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """gzip members of at most LARGEST bytes each."""
    out = b""
    for at in range(0, len(data), LARGEST):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += pack.compress(data[at:at + LARGEST]) + pack.flush()
    return out


def _extent(data: bytes, at: int) -> tuple[dict[str, str], int, int] | str:
    """Of the record that starts at a place its headers, and where its block starts and ends by them; else what is wrong."""
    if not VERSION.match(data, at):
        begun = any(v.startswith(data[at:at + len(v)]) for v in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"))
        return "headers do not end" if begun else "no version line"
    head = data.find(b"\r\n\r\n", at, at + LONGEST_HEAD)
    if head < 0:
        return "headers do not end"
    pairs = [line.split(":", 1) for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:] if ":" in line]
    headers = {k.strip().lower(): v.strip() for k, v in pairs}
    length = headers.get("content-length", "")
    return (headers, head + 4, head + 4 + int(length)) if length.isascii() and length.isdigit() else "no length"


def _records(data: bytes) -> Iterator[Record]:
    """All valid records in order, and a gap for what lies between them."""
    at = 0
    while at < len(data):
        found, end = _extent(data, at), 0
        if isinstance(found, str):
            problem = found
        else:
            headers, start, end = found
            block, problem = data[start:end], None
            if data[end:end + 4] != b"\r\n\r\n":
                problem, end = "length does not fit", 0
            elif headers.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            said = headers.get("warc-payload-digest", "")
            if not problem and headers.get("warc-type") == "response" and said.startswith("sha1:") and said[5:] != digest(block):
                problem = "digest does not fit"
        if not problem:
            yield Record(at, end + 4, None, headers, block)
            at = end + 4
            continue
        # A record whose length fits ends where it says; else the next version line starts the next one.
        following = None if end else VERSION.search(data, at + 1)
        stop = end + 4 if end else following.start() if following else len(data)
        yield Record(at, stop, problem)
        at = stop


def _tail(data: bytes) -> tuple[int, int]:
    """Where the record starts that runs past the data, if the last one does, and how many more bytes to read before looking again."""
    at = 0
    while at < len(data):
        found = _extent(data, at)
        if found == "headers do not end" and len(data) - at < LONGEST_HEAD:
            return at, len(data) - at  # as many again, so that tiny members are not looked through each time
        if isinstance(found, str):
            at = following.start() if (following := VERSION.search(data, at + 1)) else len(data)
        elif (end := found[2] + 4) > len(data):
            return at, end - len(data)
        else:
            at = end
    return at, 0


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at a place and where it ends; None if it is damaged."""
    unpack, parts = zlib.decompressobj(31), []
    try:
        while not unpack.eof:
            if at >= len(data):
                return None
            parts.append(unpack.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error:
        return None
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def _members(data: bytes) -> Iterator[Record]:
    """The records of gzip members. A member may hold many, and a record may go on in the next members."""
    def placed(parts: list[bytes], start: int, end: int) -> Iterator[Record]:
        for record in _records(b"".join(parts)):
            record.start, record.end = start, end
            yield record

    at, begun, missing = 0, 0, 0
    pending: list[bytes] = []  # of a record that has begun, but not ended
    while at < len(data):
        found = _member(data, at)
        if pending and (not found or VERSION.match(found[0])):
            yield from placed(pending, begun, at)
            pending, missing = [], 0
        if found:
            content, end = found
            begun = begun if pending else at
            pending.append(content)
            missing -= len(content)
            if missing <= 0:
                whole = b"".join(pending)
                stop, missing = _tail(whole)
                yield from placed([whole[:stop]], begun, end)
                begun = at if stop else begun
                pending = [whole[stop:]] if missing else []
        else:
            following = data.find(MEMBER, at + 1)
            end = following if following > 0 else len(data)
            yield Record(at, end, "damaged member")
        at = end
    yield from placed(pending, begun, at)


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, and a gap for each run of bytes that gives none.

    Places are those of the archive's own bytes. Records that share a gzip member
    have its place; what is damaged between them is a gap there, too.
    """
    packed = data.startswith(MEMBER[:2]) or (MEMBER in data and not VERSION.search(data))
    gap = None
    for record in _members(data) if packed else _records(data):
        if not record.problem:
            if gap:
                yield gap
            gap = None
            yield record
        elif gap:
            gap.end = record.end
        else:
            gap = record
    if gap:
        yield gap


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", archive_bytes: int = 1 << 28) -> None:
    """Write a record for each page to archives in a new folder that Spark can reach.

    An archive closes with the record that brings it to `archive_bytes`, so that
    one task can read it back.

    Of pages with equal payloads of at least `revisit_from` bytes the one with
    the smallest id is a response and the others revisit it. A null payload is
    empty, a null address too.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.when(F.length("payload") >= revisit_from, F.sha1("payload")).otherwise(F.concat_ws(" ", F.lit("page"), "id")))
    firsts = rows.where(F.length("payload") >= revisit_from).groupBy("sha1").agg(F.min("id").alias("first")).checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        for batch in batches:
            out, archives = [], []
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = first is not None and first != page
                out.append(compress(record("revisit" if revisit else "response", f"urn:page:{page}", url, payload,
                                           f"urn:page:{first}" if revisit else None)))
                archives.append(size // archive_bytes)
                size += len(out[-1])
            yield pa.RecordBatch.from_arrays([pa.array(archives, pa.int32()), pa.array(out, pa.binary())], ["archive", "member"])

    members = rows.join(firsts, "sha1", "left").select("id", "url", "payload", "first").mapInArrow(pack, "archive int, member binary")
    # Spark's text sink writes bytes as they are. A gzip member ends with the high byte of its length, which is zero
    # below 16 MB: that byte is the separator, and what the files hold are plain members in a row.
    members.select("archive", F.expr("substring(member, 1, length(member) - 1)").cast("string").alias("value")).write.partitionBy(
        "archive").option("lineSep", "\0").text(path)


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """Read a folder's archives: a row for each record and for each gap, in the columns of SCHEMA.

    Gaps have a problem and no record. Digest and length describe the full
    payload, also for revisits, which hold none. An archive is read whole by a
    task, so archives should stay below some hundred MB. An empty file has no
    records, and neither has a folder without files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows: list[tuple] = []
                size = 0
                for r in salvage(content.as_py()):
                    h = r.headers
                    named = {k: (h.get(k) or "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to")}
                    rows.append((name.as_py(), r.start, r.end, r.problem, h.get("warc-type"), named["warc-record-id"],
                                 h.get("warc-target-uri"), named["warc-refers-to"], h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(h.get("x-payload-length", len(r.payload))) if not r.problem else None,
                                 r.payload if payloads and not r.problem else None))
                    size += len(r.payload)
                    if size > LARGEST:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
