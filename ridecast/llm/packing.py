"""Pack tokenized documents into fixed-length training sequences.

Bounded-space online packing: each partition keeps a fixed number of sequences
open.  A document goes to the open sequence that it fills best.  When none has
room, the fullest one is emitted; if more than a small gap were left in it, the
start of the document fills the gap first.  At the end of the partition the
sequences still open are merged, so that at most one of them is not full.
Nothing is shuffled, and memory holds the open sequences and one slice of text.

Defined cases: a null text counts as empty; an empty text still has its end id;
repeated rows are packed once each; an empty table gives no rows.  Other
columns are ignored.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import SLICE_BYTES, text_slices, texts_of
from ridecast.llm.word_ids import word_ids

OPEN_SEQUENCES = 64
LARGEST_GAP = 0.01  # of a sequence, that may stay empty rather than cut a document
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A piece: document id, ids, first token, token after the last.
Piece = tuple[object, bytes, int, int]


class OpenSequences:
    """The sequences of one partition that are still being filled."""

    def __init__(self, length: int, most_open: int = OPEN_SEQUENCES, gap: float = LARGEST_GAP):
        self.length, self.most_open, self.gap = length, most_open, int(length * gap)
        self.open: list[tuple[int, int]] = []  # free tokens and key, fullest first
        self.pieces: dict[int, list[Piece]] = {}
        self.made = 0

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that this completes."""
        start, end = 0, len(ids) // 4
        while end - start >= self.length:
            yield [(doc_id, ids, start, start + self.length)]
            start += self.length
        while start < end:
            at = bisect_left(self.open, (end - start, -1))
            if at == len(self.open) and at < self.most_open:
                self.made += 1
                self.open.append((self.length, self.made))
                self.pieces[self.made] = []
            cut = at == len(self.open)
            free, key = self.open.pop(0 if cut else at)
            stop = end if not cut else start + free if free > self.gap else start
            if stop > start:
                self.pieces[key].append((doc_id, ids, start, stop))
            free, start = free - (stop - start), stop
            if cut or not free:
                yield self.pieces.pop(key)
            else:
                insort(self.open, (free, key))

    def close(self) -> Iterator[list[Piece]]:
        """Merge what is still open into full sequences and at most one that is not."""
        merged, free = [], self.length
        for _, key in self.open:
            for doc_id, ids, start, end in self.pieces.pop(key):
                while start < end:
                    stop = min(end, start + free)
                    merged.append((doc_id, ids, start, stop))
                    free, start = free - (stop - start), stop
                    if not free:
                        yield merged
                        merged, free = [], self.length
        self.open = []
        if merged:
            yield merged


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece (``PIECES``): where it starts in its document,
    its ids as little-endian unsigned 32-bit integers, and its place in its
    sequence.  Sequence ids are unique; pieces fill a sequence from 0 on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_file), struct.pack("<I", end_id)
        sequence = TaskContext.get().partitionId() << 40
        rows, size, packer = [], 0, OpenSequences(length)

        def finished() -> Iterator[list[Piece]]:
            for batch in text_slices(batches, "text"):
                for doc_id, text in zip(batch.column("id").to_pylist(), texts_of(batch, "text"), strict=True):
                    yield from packer.add(doc_id, encoder.encode(text) + end)
            yield from packer.close()

        for pieces in finished():
            offset = 0
            for doc_id, ids, start, stop in pieces:
                rows.append((doc_id, start, stop - start, ids[4 * start : 4 * stop], len(ids) // 4, sequence, offset))
                offset += stop - start
            sequence += 1
            size += 4 * offset
            if size >= SLICE_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
    )
