"""Token ids of whole texts, encoding each distinct word once.

Invented, rare and long words make byte-pair encoding slow, yet most words of a
corpus are repeats.  Tokenizers that drop white space before they merge give
each word the same ids wherever it stands, so a text's ids are its words' ids
in a row.  ``WordIds`` looks words up in a bounded table and asks the tokenizer
only for those it has not met.  For other tokenizers it encodes whole texts.
"""

from __future__ import annotations

import string
from array import array
from functools import cache
from sys import getsizeof

from tokenizers import Tokenizer

# Memory of one generation of the table.  When it is full the generation before
# it is forgotten; that costs time, never ids.
TABLE_BYTES = 80 << 20
ENTRY_BYTES = 100  # an entry's place in the table, beside its word and its ids
# Longer ones, such as paragraphs of languages without spaces, hardly come back.
LONGEST_KEPT = 64


class WordIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.held = 0
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.by_word = self._whole("to be, or!!") == b"".join(map(self._whole, ("to", "be", ",", "or", "!!")))
        self.letters = self._letter_forms() if self.by_word else {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letter_forms(self) -> dict[int, str]:
        """Latin letters as the model sees them, where one letter stays one unit."""
        forms = {}
        for code in range(ord("A"), 0x100):
            if chr(code).isalpha():
                normal = self.tokenizer.normalizer.normalize_str(chr(code))
                ((forms[code], _),) = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return forms

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KEPT:
            return self._word(word)
        ids = self.before.get(word)
        if ids is None:
            ids = self._word(word)
        self.held += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
        if self.held > TABLE_BYTES:
            self.before, self.held = dict(self), 0
            self.clear()
        self[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word: Latin letters, then marks, go to the model one by one; others whole."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha() or not letters.isascii() and max(letters) > "ÿ":
            return self._whole(word)
        units = letters.lower() if letters.isascii() else letters.translate(self.letters)
        ids = array("I", [token.id for token in self.model.tokenize(units)])
        return ids.tobytes() + (self[word[len(letters):]] if len(letters) < len(word) else b"")

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, without added special tokens."""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One table per Python worker, kept between its tasks."""
    return WordIds(tokenizer_file)
