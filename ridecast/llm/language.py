"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector: the elementwise product of their vectors, each permuted
(rotated) by its place.  A text's vector is the bundle, that is the sum, of its
letter triples; a language's prototype is the bundle of its texts, each scaled
to length one.  A text gets the language whose prototype has the greatest
cosine with it.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
repeated rows get a row each; ties go to the language first in the alphabet; an
empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import text_slices, texts_of

DIMENSIONS = 512
UNKNOWN = "und"
SPACE = 32
TRIPLES_AT_ONCE = 4096


class LetterVectors:
    """Random vectors by letter, made when a letter is first met and the same in every task."""

    def __init__(self):
        self.row = np.full(sys.maxunicode + 1, -1, np.int32)
        self.is_letter = np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])
        self.rotated = [np.empty((0, DIMENSIONS), np.int8) for _ in range(3)]

    def rows(self, letters: np.ndarray) -> np.ndarray:
        rows = self.row[letters]
        if (rows < 0).any():
            new = np.unique(letters[rows < 0])
            self.row[new] = len(self.rotated[0]) + np.arange(len(new))
            vectors = np.array([np.random.default_rng(int(code)).integers(0, 2, DIMENSIONS) * 2 - 1 for code in new], np.int8)
            self.rotated = [np.concatenate([old, np.roll(vectors, by, axis=1)]) for by, old in enumerate(self.rotated)]
            rows = self.row[letters]
        return rows

    def profile(self, text: str) -> np.ndarray | None:
        """The text's vector scaled to length one; None without letters."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        letters = self.is_letter[codes]
        if not letters.any():
            return None
        codes = np.where(letters, codes, SPACE)
        # One space between words and at both ends.
        codes = np.concatenate([[SPACE], codes, [SPACE]])
        codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
        rows = self.rows(codes).astype(np.int64)
        triples, counts = np.unique(rows[:-2] | rows[1:-1] << 20 | rows[2:] << 40, return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(triples), TRIPLES_AT_ONCE):
            part = triples[at : at + TRIPLES_AT_ONCE]
            bound = self.rotated[0][part & 0xFFFFF] * self.rotated[1][part >> 20 & 0xFFFFF] * self.rotated[2][part >> 40]
            total += counts[at : at + TRIPLES_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
        return total / max(np.linalg.norm(total), 1e-9)


@cache
def letter_vectors() -> LetterVectors:
    """One table per Python worker, kept between its tasks."""
    return LetterVectors()


def learn_prototypes(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language, from every text that names its language.

    Tasks send one partial bundle per language; the driver gets
    ``DIMENSIONS`` numbers for each language, whatever the number of texts.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, totals = letter_vectors(), {}
        for batch in text_slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text"), strict=True):
                if (profile := vectors.profile(text)) is not None:
                    totals[lang] = totals.get(lang, 0) + profile
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "bundle": pa.array([total], pa.list_(pa.float32()))})

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    parts = labelled.mapInArrow(bundle, "lang string, bundle array<float>")
    sums = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, pos, total in sums.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[pos] = total
    return {lang: prototypes[lang] / max(np.linalg.norm(prototypes[lang]), 1e-9) for lang in sorted(prototypes)}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document the language with the nearest prototype and their cosine (0 to 1)."""
    names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = letter_vectors()
        for batch in text_slices(batches, "text"):
            found, scores = [], []
            for text in texts_of(batch, "text"):
                profile = vectors.profile(text) if names else None
                cosines = np.zeros(1) if profile is None else matrix @ profile
                best = int(cosines.argmax())
                found.append(UNKNOWN if profile is None else names[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number for a document: crc32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
