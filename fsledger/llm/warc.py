"""WARC archives: writing pages, and reading compressed archives in parallel.

Each record is a gzip member of its own, so an archive can be read from any
member on.  A reading task gets a range of bytes, looks for gzip's magic number,
and takes a place for a member only if a WARC header can be decoded there.  It
then reads the records that start inside its range, the last one to its end.
"""

from __future__ import annotations

import gzip
import os
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import mounted_path, stored
from fsledger.workspace import scratch_path

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 14
#: A new archive is begun beyond so many bytes.
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 1 << 24
MOST_TASKS = 50_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, bytes long, records long"
RECORDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string"


def with_responses(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest ``key`` of those with an equal payload, null for that one itself.

    Payloads under ``least_bytes`` refer to none.  A null payload equals an
    empty one; rows that repeat the smallest key are responses too.
    """
    value = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    digest = F.when(F.octet_length(value) >= least_bytes, F.sha1(value))
    firsts = stored(
        pages.select(F.col(key).alias("first_key"), digest.alias("digest")).where("digest is not null")
        .groupBy("digest").agg(F.min("first_key").alias("first_key"), F.count("*").alias("many")).where("many > 1").drop("many"),
        "responses",
    )
    joined = pages.select(F.struct("*").alias("page"), digest.alias("own_digest")).join(firsts, F.col("own_digest") == F.col("digest"), "left")
    refers_to = F.when(~F.col(f"page.{key}").eqNullSafe(F.col("first_key")), F.col("first_key"))
    return joined.select("page", refers_to.alias("refers_to"))


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``record_id``, ``url``, ``payload`` and ``refers_to`` of all pages; returns the archives.

    Each task writes its own files into ``folder``, by default a new one in the
    shared folder.  Only files in the result count: what a lost task left isn't
    among them.
    """
    folder = mounted_path(folder or scratch_path(pages.sparkSession, "warc"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        out, done, records = None, [], 0
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                record_id, url, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    out, records = open(os.path.join(folder, f"{uuid.uuid4().hex}.warc.gz"), "wb"), 0
                out.write(record(record_id, url, payload or b"", refers_to, date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    done.append((out.name, out.tell(), records))
                    out = out.close()
        if out is not None:
            done.append((out.name, out.tell(), records))
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "bytes", "records"])

    columns = [F.col("record_id").cast("string"), F.col("url").cast("string"), F.col("payload").cast("binary"), F.col("refers_to").cast("string")]
    return stored(pages.select(*columns).mapInArrow(write, ARCHIVES), "archives")


def is_record(file: BinaryIO, at: int) -> bool:
    """Whether a compressed WARC record starts here."""
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(CHUNK), 8).startswith(b"WARC/1.")
    except zlib.error:
        return False


def next_record(file: BinaryIO, at: int, end: int) -> int | None:
    """The first place from ``at`` on and before ``end`` where a record starts."""
    while at < end:
        file.seek(at)
        read = file.read(min(1 << 20, end - at) + len(MAGIC) - 1)
        found = read.find(MAGIC)
        while found >= 0:
            if is_record(file, at + found):
                return at + found
            found = read.find(MAGIC, found + 1)
        at += 1 << 20
    return None


def member(file: BinaryIO, at: int) -> tuple[bytes, int]:
    """A whole gzip member, and where the next one starts."""
    file.seek(at)
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        read = file.read(CHUNK)
        if not read:
            raise EOFError(f"the archive ends within the record at byte {at}")
        at += len(read)
        parts.append(unpack.decompress(read))
    return b"".join(parts), at - len(unpack.unused_data)


def fields_of(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def parsed(data: bytes) -> dict:
    """A record's fields and payload; sizes and digests are taken from the payload where it is there."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = fields_of(head)
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    size = int(fields_of(http).get("content-length", 0)) if revisit else len(payload)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] if revisit else b32encode(sha1(payload).digest()).decode()
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
    }


def records_within(path: str, start: int, end: int) -> Iterator[dict]:
    """All records that start in this range of bytes."""
    with open(path, "rb", buffering=0) as file:
        at = next_record(file, start, end)
        while at is not None and at < end:
            data, at = member(file, at)
            yield parsed(data)
            if at < end and not is_record(file, at):
                at = next_record(file, at, end)


def read_archives(archives: DataFrame, payload: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of ``archives`` (``path`` and ``bytes``), with their ``payload`` if asked for.

    Each range of ``split_bytes`` is a task of its own, up to ``MOST_TASKS``.  No
    archives, or empty ones, give no records; repeated records all come back.
    """
    splits = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = splits.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    names = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * payload
    types = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                held, size = [], 0
                for found in records_within(path, start, end):
                    held.append(found)
                    size += 500 + len(found["payload"] or b"") * payload
                    if size > SPLIT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], t) for n, t in zip(names, types)], names)
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], t) for n, t in zip(names, types)], names)

    # The rows are tiny, so Spark would read all ranges in one task if it weren't told their number.
    return ranges.repartition(min(max(1, ranges.count()), MOST_TASKS)).mapInArrow(read, RECORDS + ", payload binary" * payload)
