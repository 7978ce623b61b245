"""Find periodic runs of words: lists, boilerplate and loops that repeat the same words over and over.

A run is a stretch in which words one period apart are the same, over at least
``MIN_WORDS`` words and ``MIN_PERIODS`` periods, and that no neighbouring word
extends.  Runs are found by internal pattern matching:

1. The words of many documents form one sequence.  Sorting its suffixes by
   their first 1, 2, 4, ... words ranks every dyadic block, so two blocks are
   compared at once, and the common extension of two places in a few steps.
2. A run with a period of more than b and up to 2b words holds a block of b
   words that starts at a multiple of b and occurs again one period later.  The
   suffix array lists all occurrences of a block in one interval; a wavelet tree
   over it gives the next occurrence after any place (its range successor).
3. Occurrences in the window of b to 2b words after a block form arithmetic
   progressions.  Their members are the candidate periods, and extending both
   places as far as they agree gives the exact run.

Only documents in which some eight words in a row occur three times can hold a
run; others are passed through.  A document lies in one row, so there is no
shuffle, and documents are handled in slices of bounded size.

Defined cases: a null or empty text has no runs; repeated rows each get a
result; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import text_slices
from ridecast.llm.word_arrays import split_words, suffix_orders

WHITE_SPACE = b" \t\n\x0b\f\r"
MIN_WORDS = 24
MIN_PERIODS = 3
SMALLEST_BLOCK = 8  # a run of 24 words holds an aligned block of 8 that recurs
RUN = "struct<start: long, length: long, period: long>"


class WaveletTree:
    """Range successor over a list of numbers: one level per bit, the highest first."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            is_zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query the smallest value of at least ``least`` in the places low to high, or -1."""
        below = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            zero_a, zero_b = zeros[a], zeros[b]
            one = (least >> bit) & 1 == 1
            below += np.where(one, zero_b - zero_a, 0)
            a = np.where(one, zeros[-1] + a - zero_a, zero_a)
            b = np.where(one, zeros[-1] + b - zero_b, zero_b)
        found = below < high - low
        # The number of smaller values is the rank of the successor.
        a, b, nth, value = low[found], high[found], below[found], np.zeros(found.sum(), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            zero_a, zero_b = zeros[a], zeros[b]
            one = nth >= zero_b - zero_a
            nth = np.where(one, nth - (zero_b - zero_a), nth)
            value += one.astype(np.int64) << bit
            a = np.where(one, zeros[-1] + a - zero_a, zero_a)
            b = np.where(one, zeros[-1] + b - zero_b, zero_b)
        result = np.full(len(low), -1)
        result[found] = value
        return result


def _common(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two places on, forwards (step 1) or backwards before them (step -1)."""
    total = np.zeros(len(left), np.int64)
    size = len(ranks[0])

    def advance(level: int) -> np.ndarray:
        a, b = left + step * total, right + step * total
        if step < 0:
            a, b = a - (1 << level), b - (1 << level)
        inside = (a >= 0) & (b < size)
        same = inside & (ranks[level][a * inside] == ranks[level][b * inside])
        total[same] += 1 << level
        return same

    top = len(ranks) - 1
    while advance(top).any():
        pass
    for level in range(top - 1, -1, -1):
        advance(level)
    return total


def find_periodic(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, in order of start and period.

    ``ids`` holds sequences of up to ``longest`` words, each followed by an id
    that occurs only once.
    """
    ranks, order = [], np.arange(len(ids))
    for order, level in suffix_orders(ids):
        ranks.append(level.astype(np.int32))
        if 3 << (len(ranks) - 1) > longest:
            break
    tree = WaveletTree(order)
    found = [np.zeros((3, 0), np.int64)]
    for level in range(SMALLEST_BLOCK.bit_length() - 1, len(ranks)):
        block = 1 << level
        sizes = np.bincount(ranks[level], minlength=len(ids))
        places = np.arange(0, len(ids), block)
        places = places[sizes[ranks[level][places]] > 1]
        low = ranks[level][places].astype(np.int64)
        high = low + sizes[low]
        after = places + (1 if block == SMALLEST_BLOCK else block + 1)
        while len(places):
            first = tree.successor(low, high, after)
            near = (first >= 0) & (first <= places + 2 * block)
            places, low, high, first = places[near], low[near], high[near], first[near]
            if not len(places):
                break
            second = tree.successor(low, high, first + 1)
            apart = np.where((second >= 0) & (second - first <= block), second - first, 0)
            # Overlapping occurrences go on at the same distance as far as the text stays periodic.
            going = apart > 0
            more = np.zeros(len(places), np.int64)
            more[going] = (_common(ranks, first[going], second[going], 1) + apart[going] - block) // apart[going]
            more = np.minimum(more, (places + 2 * block - first) // np.maximum(apart, 1))
            members = np.arange((more + 1).sum()) - np.repeat(np.cumsum(more + 1) - (more + 1), more + 1)
            place = np.repeat(places, more + 1)
            period = np.repeat(first - places, more + 1) + members * np.repeat(apart, more + 1)
            before = _common(ranks, place, place + period, -1)
            length = before + period + _common(ranks, place, place + period, 1)
            enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([place - before, length, period])[:, enough])
            after = first + more * apart + 1
    start, length, period = np.concatenate(found, axis=1)
    by_run = np.lexsort([period, length, start])
    start, length, period = start[by_run], length[by_run], period[by_run]
    # The same stretch also repeats after multiples of its smallest period.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    in_order = np.lexsort([period, start])
    return start[in_order], length[in_order], period[in_order]


def _may_repeat(ids: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Which texts may hold a run: those in which a block of eight words occurs three times."""
    result = np.zeros(texts, bool)
    starts = len(ids) - SMALLEST_BLOCK + 1
    if starts > 0:
        keys = text[:starts].astype(np.uint64)
        for k in range(SMALLEST_BLOCK):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + starts].astype(np.uint64) + np.uint64(1)
            keys ^= keys >> np.uint64(29)
        inside = text[:starts] == text[SMALLEST_BLOCK - 1 :]
        keys, owner = keys[inside], text[:starts][inside]
        by_key = np.argsort(keys)
        keys = keys[by_key]
        result[owner[by_key[2:]][keys[2:] == keys[:-2]]] = True
    return result


def _runs_of(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without their repeats."""
    found = split_words(texts, WHITE_SPACE)
    counts = np.bincount(found.text, minlength=len(texts))
    ids = found.words.dictionary_encode().indices.to_numpy().astype(np.int64)
    chosen = _may_repeat(ids, found.text, len(texts))
    words = np.flatnonzero(chosen[found.text])
    owners = np.flatnonzero(chosen)

    # Each text is followed by an id of its own.
    last = np.cumsum(counts[owners])
    sequence = np.insert(ids[words], last, ids.max(initial=0) + 1 + np.arange(len(owners)))
    start, length, period = find_periodic(sequence, int(counts.max(initial=0)))
    opening = last - counts[owners] + np.arange(len(owners))
    number = np.searchsorted(opening, start, side="right") - 1

    # Words after the first period of a run are its repeats.
    firsts = np.cumsum(counts) - counts
    begin = firsts[owners][number] + start - opening[number]
    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, begin + period, 1)
    np.add.at(repeats, begin + length, -1)
    kept = np.cumsum(repeats)[:-1] == 0

    values = pa.StructArray.from_arrays([start - opening[number], length, period], ["start", "length", "period"])
    per_text = np.bincount(owners[number], minlength=len(texts))
    runs = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32), values)
    ends = np.concatenate([[0], np.cumsum(np.bincount(found.text[kept], minlength=len(texts)))])
    lists = pa.LargeListArray.from_arrays(ends, found.words.filter(pa.array(kept)))
    collapsed = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
    return runs, collapsed.cast(pa.binary()).cast(pa.string())


def _handled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        runs, collapsed = _runs_of(batch.column("text"))
        counts = pc.list_value_length(runs).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, runs, collapsed], ["doc_id", "n_runs", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its periodic runs, and its text with each run cut to one period.

    ``runs`` is ordered by start, then period, counted in words from 0.
    ``collapsed`` holds the words that stay, joined by one space.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_handled, f"doc_id long, n_runs long, runs array<{RUN}>, collapsed string")
