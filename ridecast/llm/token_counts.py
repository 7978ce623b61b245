"""Exact token counts at every prefix of a text.

For byte-pair pieces, the last token of a prefix and the prefix before it
determine the encoding: a token may follow another only if the two, encoded
together, stay as they are, and at each position exactly one token fits.  So
counts come from dynamic programming over positions instead of encoding every
prefix.  Pieces never reach across the start of a word, which lets a text's
counts be added up from those of its words; each word is worked out once.

With the counts at hand, "how many tokens has the text up to here" and "what is
the longest start that fits a budget" need no further encoding.

Defined cases: a null text counts as empty and has no tokens; repeated rows get
a row each; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridecast.llm.common import text_slices, texts_of
from ridecast.llm.word_ids import ENTRY_BYTES, LONGEST_KEPT

SPACE = "▁"  # how the model writes a space
TABLE_BYTES = 256 << 20  # memory of the table of token counts; when full it is emptied, which costs time only
MOST_PAIRS = 500_000  # the table of token pairs is emptied at this size; costs time only
# Words as the model sees them: spaces belong to the word after them, and a line end stands alone.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PrefixCounts(dict):
    """Maps a word to the token counts of all its prefixes, the empty one left out."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        model = self.model
        plain = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        self.pieces = {model.id_to_piece(i) for i in plain}
        self.longest = max(map(len, self.pieces))
        self.follows: dict[tuple[str, str], bool] = {}
        self.totals = Totals(self)
        self.held = 0

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        if len(self.follows) >= MOST_PAIRS:
            self.follows.clear()
        # The model puts a space before a text; a line end keeps it apart from the pair.
        pieces = self.model.encode("\n" + before + token, out_type=str)[2:]
        self.follows[before, token] = fits = pieces == ([before, token] if before else [token])
        return fits

    def _count(self, word: str) -> array:
        """Token counts of the word's prefixes, from the first character to the whole."""
        counts, last = [0], [""]
        pieces, follows, longest = self.pieces, self.follows, self.longest
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = word[start:end]
                if token in pieces:
                    fits = follows.get((last[start], token))
                    if fits is None:
                        fits = self._may_follow(last[start], token)
                    if fits:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:  # a character without a piece: one token for each of its bytes
                counts.append(counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
                last.append("")
        return array("I", counts[1:])

    def __missing__(self, word: str) -> array:
        counts = self._count(word)
        if len(word) <= LONGEST_KEPT:
            self.held += getsizeof(word) + getsizeof(counts) + ENTRY_BYTES
            if self.held > TABLE_BYTES:
                self.clear()
                self.held = 0
            self[word] = counts
        return counts

    def words(self, text: str) -> list[str]:
        """The text's words with the spaces before them; the first one has one space more."""
        return WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def total(self, text: str) -> int:
        """Token count of the whole text: the last entry of each of its words."""
        return sum(map(self.totals.__getitem__, self.words(text)))

    def all_prefixes(self, text: str) -> np.ndarray:
        """Token count of every prefix of the text, from the empty one to the whole."""
        counts, before = [np.zeros(1, np.int64)], 0
        for word in self.words(text):
            inside = np.array(self[word])
            counts.append(before + inside)
            before += inside[-1]
        # The space in front of the text is no character of its own.
        return np.delete(np.concatenate(counts), 1) if text else counts[0]

    def longest_within(self, text: str, budget: int) -> int:
        """Characters in the longest start of the text that has at most ``budget`` tokens."""
        tokens, characters = 0, -1  # the space in front of the text is no character of its own
        for word in self.words(text):
            if tokens + self.totals[word] > budget:
                fitting = np.flatnonzero(np.array(self[word]) <= budget - tokens)
                return max(0, characters + (int(fitting[-1]) + 1 if len(fitting) else 0))
            tokens += self.totals[word]
            characters += len(word)
        return len(text)


class Totals(dict):
    """Maps a word to its token count, kept apart as whole texts ask only for this."""

    def __init__(self, prefixes: PrefixCounts):
        super().__init__()
        self.prefixes = prefixes
        self.held = 0

    def __missing__(self, word: str) -> int:
        total = self.prefixes._count(word)[-1]
        if len(word) <= LONGEST_KEPT:
            self.held += getsizeof(word) + getsizeof(total) + ENTRY_BYTES
            if self.held > TABLE_BYTES:
                self.clear()
                self.held = 0
            self[word] = total
        return total


@cache
def prefix_counts(model_file: str) -> PrefixCounts:
    """One table per Python worker, kept between its tasks."""
    return PrefixCounts(model_file)


def count_tokens(
    docs: DataFrame, model_file: str, budget: int = 4096, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and how many characters fit a budget of tokens.

    ``chars_in_budget`` is the length of the longest start of the text whose own
    encoding has at most ``budget`` tokens.  Tokens are those of the whole text,
    without begin, end or other added ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(model_file)
        for batch in text_slices(batches, "text"):
            texts = texts_of(batch, "text")
            totals = list(map(counts.total, texts))
            fitting = [
                len(text) if total <= budget else counts.longest_within(text, budget)
                for text, total in zip(texts, totals, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(text.encode("utf-8")) for text in texts], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(fitting, pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "chars_in_budget"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, chars_in_budget long")


def prefix_token_counts(
    docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document the token count of each prefix: entry k is that of the first k characters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(model_file)
        for batch in text_slices(batches, "text", 1 << 20):
            prefixes = [counts.all_prefixes(text) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prefixes, pa.list_(pa.int64()))], names=["doc_id", "prefix_tokens"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, prefix_tokens array<long>")
