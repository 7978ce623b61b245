"""Token files with random access: directly addressable codes.

Each id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every id
and a bitmap that says which ids continue; level 1 holds the next chunk of only
those, and so on.  A rank directory counts the set bits before every block of
the bitmap, so the position of an id's next chunk is one look-up plus a count
inside one block: any token can be read without decoding the ones before it.

A file is a row of segments (whole documents each), then a table of documents
and segments, then the table's position and a magic number.

Defined cases: a null text counts as empty; an empty text still has its end id;
rows with the same id all get written, next to each other; null ids come first.
An empty table gives no file and no rows.  Other columns are ignored.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.common import file_system, new_folder, stored, text_slices, texts_of
from ridecast.llm.word_ids import word_ids

MAGIC = b"DACTOK01"
BLOCK_BYTES = 64  # of bitmap per rank entry: 512 ids
MANIFEST = "path string, partition int, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, ids binary"


def write_segment(ids: np.ndarray) -> bytes:
    """Encode ids (unsigned 32-bit) as chunk levels with bitmaps and rank directories."""
    levels, rest = [], ids
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % BLOCK_BYTES))
        per_block = np.bitwise_count(bits.reshape(-1, BLOCK_BYTES)).sum(axis=1, dtype=np.uint32)
        ranks = np.cumsum(per_block, dtype=np.uint32) - per_block
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()))
        rest = rest[more] >> 8
    head = struct.pack("<I", len(levels)) + b"".join(struct.pack("<I", level[0]) for level in levels)
    return head + b"".join(part for level in levels for part in level[1:])


class Segment:
    """Reads ids out of one encoded segment; ``fetch(offset, length)`` supplies its bytes."""

    def __init__(self, fetch: Callable[[int, int], bytes]):
        self.fetch = fetch
        (count,) = struct.unpack("<I", fetch(0, 4))
        at = 4 + 4 * count
        self.levels = []
        for size in struct.unpack(f"<{count}I", fetch(4, 4 * count)):
            blocks = -(-size // (8 * BLOCK_BYTES))
            self.levels.append((at, at + size, at + size + blocks * BLOCK_BYTES))
            at += size + blocks * (BLOCK_BYTES + 4)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the segment, touching only the blocks they need."""
        ids = np.zeros(stop - start, dtype=np.uint32)
        left = np.arange(stop - start)
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            if start >= stop:
                break
            ids[left] |= np.frombuffer(self.fetch(chunks + start, stop - start), np.uint8).astype(np.uint32) << (8 * level)
            block = start // (8 * BLOCK_BYTES)
            first = block * BLOCK_BYTES
            raw = np.frombuffer(self.fetch(bitmap + first, -(-stop // 8) - first), np.uint8)
            bits = np.unpackbits(raw, bitorder="little")
            inside = start - 8 * first
            more = bits[inside : inside + stop - start].astype(bool)
            (before,) = struct.unpack("<I", self.fetch(ranks + 4 * block, 4))
            start = before + int(bits[:inside].sum())
            left = left[more]
            stop = start + len(left)
        return ids


class TokenFile:
    """An open token file: its documents, and any token by position."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, io.SEEK_END)
        length, magic = struct.unpack("<Q8s", self._fetch(size - 16, 16))
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        table = io.BytesIO(self._fetch(size - 16 - length, length))
        self.doc_ids, self.known, self.doc_starts, self.segment_starts, self.segment_at = (
            np.load(table, allow_pickle=False) for _ in range(5)
        )

    def _fetch(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def segment(self, index: int, *, whole: bool = False) -> Segment:
        at, end = int(self.segment_at[index]), int(self.segment_at[index + 1])
        if whole:
            data = memoryview(self._fetch(at, end - at))
            return Segment(lambda offset, length: data[offset : offset + length])
        return Segment(lambda offset, length: self._fetch(at + offset, length))

    def token(self, position: int) -> int:
        """The id at a position of the file, by direct addressing."""
        index = int(np.searchsorted(self.segment_starts, position, side="right")) - 1
        inside = position - int(self.segment_starts[index])
        return int(self.segment(index).read(inside, inside + 1)[0])


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write token files in ascending id order.

    Returns one row per file written (``MANIFEST``).  Each attempt of a task
    writes a file of its own name, and only finished attempts are listed, so a
    task that is run again leaves no double tokens.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_file), struct.pack("<I", end_id)
        files, root = file_system(folder)
        partition = TaskContext.get().partitionId()
        path = f"{root}/part-{partition:06d}-{uuid.uuid4().hex}.tokens"
        out, doc_ids, lengths, segment_starts, segment_at = None, [], [], [0], [0]
        for batch in text_slices(batches, "text"):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(path, compression=None)
            encoded = [encoder.encode(text) + end for text in texts_of(batch, "text")]
            doc_ids += batch.column("id").to_pylist()
            lengths += [len(ids) // 4 for ids in encoded]
            data = write_segment(np.frombuffer(b"".join(encoded), "<u4"))
            out.write(data)
            segment_at.append(segment_at[-1] + len(data))
            segment_starts.append(segment_starts[-1] + sum(map(len, encoded)) // 4)
        if out is None:
            return
        table = io.BytesIO()
        known = np.array([doc_id is not None for doc_id in doc_ids])
        for column in (
            np.array([doc_id or 0 for doc_id in doc_ids], np.int64), known,
            np.cumsum([0, *lengths], dtype=np.int64),
            np.array(segment_starts, np.int64), np.array(segment_at, np.int64),
        ):
            np.save(table, column)
        out.write(table.getvalue() + struct.pack("<Q8s", table.tell(), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {
                "path": [path],
                "partition": pa.array([partition], pa.int32()),
                "n_docs": [len(doc_ids)],
                "n_tokens": [segment_starts[-1]],
            }
        )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    listed = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    return listed.withColumn("path", F.concat(F.lit(_scheme(folder)), "path"))


def _scheme(folder: str) -> str:
    """What to put before a path inside the folder's file system to get its URI back."""
    return folder[: folder.index(file_system(folder)[1])]


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read token files back: per document its id, start among all tokens, and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  Files are read one
    segment at a time; the running total is over the list of files, not of rows.
    """
    before = Window.orderBy("partition", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as source:
                    yield from _documents(TokenFile(source), row["base"])

    return files.select("path", "base").repartition(max(1, manifest.count())).mapInArrow(read, TOKENS)


def _documents(tokens: TokenFile, base: int) -> Iterator[pa.RecordBatch]:
    """Rows of one file, a segment at a time."""
    bounds = np.searchsorted(tokens.doc_starts[:-1], tokens.segment_starts)
    for index, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        start, stop = tokens.segment_starts[index : index + 2]
        ids = tokens.segment(index, whole=True).read(0, int(stop - start))
        ends = (4 * (tokens.doc_starts[first : last + 1] - start)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(tokens.doc_ids[first:last], mask=~tokens.known[first:last]),
                pa.array(base + tokens.doc_starts[first:last]),
                pa.BinaryArray.from_buffers(pa.binary(), int(last - first), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
            ],
            names=["doc_id", "start", "ids"],
        )
