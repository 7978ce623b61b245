"""Exact deduplication by Grace hashing.

A task puts records into an open-addressing table that compares complete
contents.  Once the table is full, records it does not know are spread over
spill files by their hash, and each file is then treated the same way with
another hash, until what it holds fits a table.

This runs twice: over each input partition, so that a text with very many
copies leaves at most one record per task, and then over those records,
shuffled by content.  Only ids and digests are joined back to the documents.
"""

from __future__ import annotations

import struct
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import SLICE_BYTES

TABLE_BYTES = 64 << 20  # contents that one table may hold before records spill
SPILL_FILES = 16
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Content, greatest id (or null), number of rows.
Record = tuple[bytes, int | None, int]


class ContentTable:
    """Open addressing with linear probing; a slot points to a record with its whole content."""

    def __init__(self, level: int):
        self.level, self.size = level, 0
        self.slots, self.hashes = [-1] * 1024, []
        self.records: list[list] = []

    def _slot(self, key: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        slot = key & mask
        while (at := self.slots[slot]) >= 0 and not (self.hashes[at] == key and self.records[at][0] == content):
            slot = (slot + 1) & mask
        return slot

    def merge(self, record: Record, *, may_grow: bool) -> bool:
        """Add the record to its equal; else keep it if it may grow the table."""
        content, last_id, count = record
        key = xxhash.xxh3_64_intdigest(content, self.level)
        slot = self._slot(key, content)
        if (at := self.slots[slot]) >= 0:
            known = self.records[at]
            known[1] = max((i for i in (known[1], last_id) if i is not None), default=None)
            known[2] += count
            return True
        if may_grow:
            self.slots[slot] = len(self.records)
            self.hashes.append(key)
            self.records.append([content, last_id, count])
            self.size += len(content) + 200
            if 2 * len(self.records) > len(self.slots):
                self._double()
        return may_grow

    def _double(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for at, key in enumerate(self.hashes):
            slot = key & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = at


def distinct_records(records: Iterable[Record], level: int = 0, table_bytes: int = TABLE_BYTES) -> Iterator[Record]:
    """Merge records with equal contents in bounded memory.

    Spill files are this task's own scratch, gone when it ends; no other task
    reads them.  ``level`` seeds the hash, so a spill file divides further.
    """
    table = ContentTable(level)
    with tempfile.TemporaryDirectory() as folder:
        spilled = {}
        for record in records:
            # Once anything has spilled the table only takes copies of what it holds.
            if not table.merge(record, may_grow=not spilled and (table.size < table_bytes or not table.records)):
                part = xxhash.xxh3_64_intdigest(record[0], level + 1) % SPILL_FILES
                if part not in spilled:
                    spilled[part] = (Path(folder) / str(part)).open("wb")
                _write(spilled[part], record)
        for file in spilled.values():
            file.close()
        yield from map(tuple, table.records)
        del table
        for part in spilled:
            yield from distinct_records(_read(Path(folder) / str(part)), level + 2, table_bytes)


def _write(file, record: Record) -> None:
    content, last_id, count = record
    file.write(struct.pack("<?qqq", last_id is not None, last_id or 0, count, len(content)) + content)


def _read(path: Path) -> Iterator[Record]:
    with path.open("rb") as file:
        while head := file.read(25):
            known, last_id, count, length = struct.unpack("<?qqq", head)
            yield file.read(length), last_id if known else None, count


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct contents of a task's rows, with their digest, greatest id and number of rows."""

    def records() -> Iterator[Record]:
        for batch in batches:
            columns = (batch.column(name) for name in ("content", "keep_id", "group_size"))
            for content, last_id, count in zip(*columns, strict=True):
                yield content.as_py(), last_id.as_py(), count.as_py()

    rows, size = [], 0
    for record in distinct_records(records()):
        rows.append(record)
        size += len(record[0])
        if size >= SLICE_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[Record]) -> pa.RecordBatch:
    contents, ids, counts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(contents, pa.binary()), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())],
        names=["content", "keep_id", "group_size"],
    )


def normal_text(column: str):
    """A text as it is compared: A-Z lower-cased, null as empty, nothing else changed."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), *LETTERS)


def exact_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts: digest, id of the document that stays, number of rows."""
    merged = "content binary, keep_id long, group_size long"
    rows = docs.select(
        normal_text(text_col).cast("binary").alias("content"),
        F.col(id_col).cast("long").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    partial = rows.mapInArrow(_merged, merged)
    whole = partial.repartition(F.xxhash64("content")).mapInArrow(_merged, merged)
    return whole.select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")


def deduplicate_exact(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when identical after lower-casing A-Z.  The document with
    the greatest id stays.  Defined cases: a null text counts as empty; a row
    repeated with the same id and text stays once, its repeats go; rows without
    an id go if their group has any id, and else one of them stays; an empty
    table gives no rows.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.sha2(normal_text(text_col), 256).alias("text_sha256")
    )
    repeats = rows.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("repeats"))
    placed = repeats.join(exact_groups(docs, id_col=id_col, text_col=text_col), "text_sha256")
    return placed.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repeat"),
        "text_sha256",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    row = "_row"
    while row in docs.columns:
        row = f"_{row}"
    groups = exact_groups(docs, id_col=id_col, text_col=text_col)
    kept = groups.select(F.concat_ws(":", "keep_id", "text_sha256").alias(row))
    keyed = docs.withColumn(row, F.concat_ws(":", F.col(id_col).cast("long"), F.sha2(normal_text(text_col), 256)))
    # The join and the removal of repeated rows share one partitioning.
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
