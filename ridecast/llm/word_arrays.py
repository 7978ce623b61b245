"""Texts as arrays of words, and suffix orders over them, for numpy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)


@dataclass
class Words:
    """The words of several texts in order."""

    words: pa.Array  # as bytes
    text: np.ndarray  # number of the text that each word is from
    opens: np.ndarray  # whether a word is the first of its text or follows a break


def split_words(texts: pa.Array, blanks: bytes, breaks: bytes = b"", letters: np.ndarray = AS_WRITTEN) -> Words:
    """Cut texts at ASCII ``blanks`` and ``breaks``; null counts as empty; ``letters`` maps every byte."""
    whole = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    ends = np.frombuffer(whole.buffers()[1], np.int64, len(whole) + 1, 8 * whole.offset)
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    is_blank, is_break = np.zeros(256, bool), np.zeros(256, bool)
    is_blank[list(blanks + breaks)] = True
    is_break[list(breaks)] = True

    inside = ~is_blank[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = ends[:-1] < ends[1:]
    for marks, places in ((first, ends[:-1][filled]), (last, ends[1:][filled] - 1)):
        marks[places] = inside[places]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[data[inside]])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    text = np.searchsorted(ends, starts, side="right") - 1
    opens = np.ones(len(starts), bool)
    opens[1:] = text[1:] != text[:-1]
    if breaks:
        passed = np.searchsorted(np.flatnonzero(is_break[data]), starts)
        opens[1:] |= passed[1:] != passed[:-1]
    return Words(words, text, opens)


def suffix_orders(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Orders of all suffixes by their first 1, 2, 4, ... ids, until all differ.

    Yields the suffix array and each suffix's rank: the place of the first
    suffix with the same beginning.  Only groups that are still equal are sorted
    again.  Both arrays change in the next step, so keep copies.  ``ids`` should
    end with an id that occurs once.
    """
    size = len(ids)
    order = np.argsort(ids).astype(np.int32)
    ranks = np.empty(size, np.int32)

    def group(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes in these slots by their sorted keys; returns the slots of those that share one."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        ranks[order[slots]] = slots[new][np.cumsum(new, dtype=np.int32) - 1]
        alone = new.copy()
        alone[:-1] &= new[1:]
        return slots[~alone]

    slots = group(np.arange(size, dtype=np.int32), ids[order])
    length = 1
    while True:
        yield order, ranks
        if not len(slots):
            return
        suffixes = order[slots]
        following = suffixes.astype(np.int64) + length
        after = np.where(following < size, ranks[np.minimum(following, size - 1)] + 1, 0)
        keys = ranks[suffixes].astype(np.int64) * (size + 1) + after
        by_key = np.argsort(keys)
        order[slots] = suffixes[by_key]
        slots = group(slots, keys[by_key])
        length *= 2
