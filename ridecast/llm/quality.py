"""A quality classifier: gradient-boosted trees over document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
The trees are grown from histograms of binned statistics, fitted to a bounded
sample of labelled documents, and flattened into arrays, so that a batch of
texts walks down all trees in a few numpy steps.

Defined cases: a null text counts as empty and gets a score like any other;
repeated rows get a row each; without any labels every score is 0.5; an empty
table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import text_slices, texts_of

SAMPLE_ROWS = 20_000  # labelled documents that a model is fitted to, at most
BINS = 64
TREES = 60
DEPTH = 4
RATE = 0.2
SMOOTHING = 5.0  # added to the weight of every leaf

CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "symbol", "other")
STATISTICS = (
    *(f"share_{name}" for name in CLASSES),
    "log_bytes", "log_words", "bytes_per_word", "distinct_words", "distinct_lines", "bytes_per_line",
    "capital_words", "ends_in_stop",
)


def _character_classes() -> np.ndarray:
    """The class of every byte of UTF-8; bytes beyond ASCII are ``other``."""
    table = np.full(256, CLASSES.index("other"), np.uint8)
    for code in range(128):
        char = chr(code)
        kind = (
            "lower" if char.islower() else "upper" if char.isupper() else "digit" if char.isdigit()
            else "line" if char == "\n" else "space" if char.isspace() else "stop" if char in ".,;:?'" else "symbol"
        )
        table[code] = CLASSES.index(kind)
    return table


CHARACTER_CLASSES = _character_classes()


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text."""
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    classes = np.bincount(CHARACTER_CLASSES[np.frombuffer(data, np.uint8)], minlength=len(CLASSES)) / size
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    return [
        *classes,
        np.log1p(len(data)), np.log1p(len(words)), size / count, len(set(words)) / count,
        len(set(lines)) / len(lines), size / len(lines),
        sum(map(str.istitle, words)) / count, sum(line.endswith((".", "?", "!")) for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class Forest:
    """All trees as arrays; the children of node k are 2k+1 and 2k+2, so every tree is complete."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node: greater values go right
    leaf: np.ndarray  # tree, leaf
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of statistics."""
        rows, trees = np.arange(len(values))[:, None], np.arange(len(self.feature))[None, :]
        node = np.zeros((len(values), len(self.feature)), np.int64)
        for _ in range(DEPTH):
            right = values[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        margin = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def grow_forest(values: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit trees to the gradient of the logistic loss, splitting on histograms of binned values."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    if not len(labels):
        return Forest(feature, threshold, leaf, 0.0)
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    columns = range(values.shape[1])
    bins = np.stack([np.searchsorted(edges[:, f], values[:, f], side="left") for f in columns], axis=1)
    mean = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(mean / (1 - mean)))
    margin = np.full(len(labels), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-6)
            cut = np.full(width, BINS)
            for f in columns:
                cell = (node - first) * BINS + bins[:, f]
                slopes = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                weights = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_slope, all_weight = slopes[:, -1:], weights[:, -1:]
                gain = (
                    slopes**2 / (weights + SMOOTHING)
                    + (all_slope - slopes) ** 2 / (all_weight - weights + SMOOTHING)
                    - all_slope**2 / (all_weight + SMOOTHING)
                )[:, :-1]
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[better, at[better]]
                cut[better] = at[better]
                feature[tree, first : first + width][better] = f
                threshold[tree, first : first + width][better] = edges[at[better], f]
            right = bins[np.arange(len(bins)), feature[tree, node]] > cut[node - first]
            node = 2 * node + 1 + right
        node -= inner
        leaf[tree] = RATE * np.bincount(node, slope, leaves) / (np.bincount(node, weight, leaves) + SMOOTHING)
        margin += leaf[tree, node]
    return Forest(feature, threshold, leaf, start)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Forest:
    """Fit a forest to at most ``sample_rows`` labelled documents, drawn by a hash of their ids."""
    drawn = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = [list(map(float, statistics(text))) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(values, pa.list_(pa.float64()))],
                names=["id", "label", "values"],
            )

    sample = texts.join(F.broadcast(drawn), "id").select("id", "label", "text")  # bounded by sample_rows
    rows = sorted(sample.mapInArrow(measure, "id long, label double, values array<double>").collect())
    values = np.array([row["values"] for row in rows]).reshape(-1, len(STATISTICS))
    return grow_forest(values, np.array([row["label"] for row in rows]))


def score_quality(docs: DataFrame, forest: Forest, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the probability that its label is 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = np.array([statistics(text) for text in texts_of(batch, "text")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(forest.score(values), pa.float64())], names=["doc_id", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
