"""Write web pages as WARC archives and read such archives in parallel.

Every record is a gzip member of its own, so a reader can start at any record.
Archives are read in byte ranges: a task looks for the gzip magic number from
the start of its range, accepts a candidate only if it decodes to a WARC
header, and owns the records that start inside the range, however far the last
one reaches.

Records with equal payloads are stored once: the page with the greatest id has
the response, the others are ``revisit`` records that refer to it.

Defined cases: a null html is an empty payload; pages repeated with the same id
and payload are all responses; a null page id or url stays null when read back;
an empty table gives no archive and no rows.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import SLICE_BYTES, file_system, new_folder, stored

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:page:"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long,"
    " payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member.  A revisit keeps the HTTP header, which tells the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{RECORD_PREFIX}{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one archive per partition; returns their paths and sizes.

    Only archives of finished attempts are listed, so a task that is run again
    leaves no double records.
    """
    folder, date = new_folder(pages.sparkSession, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(path, compression=None)
            for page_id, url, html, first in zip(*batch.columns, strict=True):
                page_id, first = page_id.as_py(), first.as_py()
                revisit = first is not None and first != page_id
                out.write(_record(page_id, url.as_py(), html.as_py(), first, revisit, date))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    )
    # Only payloads that occur more than once need a look-up, and they are few
    # enough to be written first, so that Spark knows their size when it joins.
    repeated = stored(
        rows.groupBy(F.sha1("payload").alias("digest"))
        .agg(F.max("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "repeated-payloads",
    )
    placed = rows.join(repeated, F.sha1("payload") == F.col("digest"), "left")
    listed = stored(placed.select("id", "url", "payload", "first_id").mapInArrow(write, "path string, size long"), "warc-list")
    scheme = folder[: folder.index(file_system(folder)[1])]
    return listed.withColumn("path", F.concat(F.lit(scheme), "path"))


def members(source, start: int, end: int) -> Iterator[bytes]:
    """Contents of the WARC records whose gzip members start in ``[start, end)``."""
    data, at = b"", start  # data lies at offset ``at`` of the file

    def more() -> bool:
        nonlocal data
        source.seek(at + len(data))
        got = source.read(READ_BYTES)
        data += got
        return bool(got)

    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            keep = min(len(data), len(MAGIC) - 1)
            at, data = at + len(data) - keep, data[len(data) - keep :]
            if not more():
                return
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        record = _member(data, more, lambda: data)
        if record is None:
            at, data = at + 1, data[1:]
            continue
        content, length = record
        at, data = at + length, data[length:]
        yield content


def _member(data: bytes, more, current) -> tuple[bytes, int] | None:
    """Decode the gzip member at the start of ``data``: its content and length, or None if it is no WARC record."""
    unpacker, parts, used = zlib.decompressobj(31), [], 0
    try:
        while True:
            parts.append(unpacker.decompress(current()[used:]))
            used = len(current())
            if parts and len(head := b"".join(parts[:2])[:6]) == 6 and head != b"WARC/1":
                return None
            if unpacker.eof:
                content = b"".join(parts)
                return (content, used - len(unpacker.unused_data)) if content.startswith(b"WARC/1") else None
            if not more():
                return None
    except zlib.error:
        return None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_PREFIX)
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(content: bytes, *, payloads: bool = True) -> tuple | None:
    """A row of ``RECORDS``, or None for records that are neither response nor revisit."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    if kind == "response":
        digest, length = payload_digest(payload), len(payload)
    else:
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        length = int(_fields(http).get("content-length", 0))
    return (
        _page_id(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind, _page_id(fields.get("warc-refers-to")),
        digest, length, payload if payloads and kind == "response" else None,
    )


def read_warc(archives: DataFrame, *, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Read archives (columns ``path`` and ``size``) in byte ranges; one row per page record.

    ``payload_digest`` and ``payload_bytes`` are worked out from the payload
    itself for responses and taken from the headers for revisits.
    """
    splits = archives.select(
        "path", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                system, path = file_system(split["path"])
                with system.open_input_file(path) as source:
                    for content in members(source, split["start"], min(split["size"], split["start"] + split_bytes)):
                        if row := parse_record(content, payloads=payloads):
                            rows.append(row)
                            size += len(content)
                        if size >= SLICE_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
        if rows:
            yield _batch(rows)

    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
    )
