"""Document quality by histogram gradient-boosted trees over statistics of the text.

Trees are fitted in numpy on a bounded sample of labelled documents and kept as flat arrays:
node ``i`` of a complete binary tree has its children at ``2 i + 1`` and ``2 i + 2``, so a batch
of documents walks all trees level by level without a loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import bounded_sample

SAMPLE_DOCUMENTS = 20_000
KEEP_SCORE = 0.7
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, SHRINKAGE, LEAF_WEIGHT = 0.15, 1.0, 2.0

# Byte classes of UTF-8 text: small letters, capitals, digits, blanks, line ends, sentence
# marks, other punctuation, bytes of characters beyond ASCII, control bytes.
_CLASSES = 9
_CLASS = np.full(256, 6, np.uint8)
_CLASS[ord("a"):ord("z") + 1], _CLASS[ord("A"):ord("Z") + 1], _CLASS[ord("0"):ord("9") + 1] = 0, 1, 2
_CLASS[[32, 9]], _CLASS[[10, 13]], _CLASS[[ord(c) for c in ".,;:!?'\"-()"]] = 3, 4, 5
_CLASS[128:] = 7
_CLASS[[i for i in range(32) if i not in (9, 10, 13)] + [127]] = 8


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe the whole of ``text``: its length, the shares of kinds of
    characters, how long its words are and how they end, and how much of it repeats."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(_CLASS, weights=counts, minlength=_CLASSES) / max(1, len(data))
    words = data.split()
    number = max(1, len(words))
    lines = data.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    distinct, distinct_lines = len(set(words)), len(set(lines))
    pairs = len(set(zip(words, words[1:])))
    marks = counts[[33, 42, 35, 36, 37, 38, 124, 60, 64, 95]] / number
    return [np.log1p(len(data)), *shares, lengths.mean(), lengths.std(), lengths.max(), (lengths == 1).mean(),
            distinct / number, distinct / number ** 0.75, pairs / number, distinct_lines / len(lines),
            number / len(lines), *marks, counts.max() / max(1, len(data))]


N_STATISTICS = len(text_statistics(""))


@dataclass
class TreeModel:
    """``feature``, ``threshold``: (trees, inner nodes); ``leaf``: (trees, leaves); log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.start + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> TreeModel:
    """Boosted trees for the log-loss of 0/1 ``labels``; each split is sought over histograms."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = TreeModel(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                      np.zeros((TREES, leaves)), float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(labels), model.start)
    offset = np.arange(rows.shape[1]) * BINS
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (rows.shape[1] * BINS) + offset + bins).ravel()
            size = width * rows.shape[1] * BINS
            slopes, weights = (np.bincount(cell, np.repeat(x, rows.shape[1]), size).reshape(width, -1, BINS).cumsum(axis=2)
                               for x in (slope, weight))
            other_slopes, other_weights = slopes[:, :, -1:] - slopes, weights[:, :, -1:] - weights
            gain = (slopes ** 2 / (weights + SHRINKAGE) + other_slopes ** 2 / (other_weights + SHRINKAGE)
                    - slopes[:, :, -1:] ** 2 / (weights[:, :, -1:] + SHRINKAGE))
            gain[(weights < LEAF_WEIGHT) | (other_weights < LEAF_WEIGHT)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, place in enumerate(best):
                feature, cut = divmod(int(place), BINS)
                if gain[k, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.feature[tree, first + k], model.threshold[tree, first + k] = feature, edges[feature][cut]
            own = model.feature[tree, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), own] > model.threshold[tree, node])
        leaf = node - inner
        model.leaf[tree] = LEARNING_RATE * (np.bincount(leaf, slope, leaves)
                                            / (np.bincount(leaf, weight, leaves) + SHRINKAGE))
        total += model.leaf[tree, leaf]
    return model


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts], np.float64).reshape(-1, N_STATISTICS)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TreeModel:
    """Fit on at most ``sample`` of ``labels`` (``doc_id``, ``quality`` 0 or 1; null is skipped),
    chosen by hashed ``doc_id``.  Without labels of both kinds every text gets the same score."""
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", sample)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "row": [row.tobytes() for row in _statistics(batch["text"])]})

    # The join's small side has at most ``sample`` rows of two numbers.
    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(describe, "doc_id long, quality int, row binary").orderBy("doc_id").collect())
    rows = np.frombuffer(b"".join(r["row"] for r in found), np.float64).reshape(-1, N_STATISTICS)
    return fit_trees(rows, np.array([r["quality"] for r in found], np.float64))


def quality_score(text: Column, model: TreeModel) -> Column:
    """Chance from 0 to 1 that ``text`` is of good quality; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(_statistics(texts)))

    return F.pandas_udf(score, "double")(text)


def good_documents(documents: DataFrame, model: TreeModel, keep: float = KEEP_SCORE) -> DataFrame:
    """``documents``, all columns kept, whose text scores at least ``keep``."""
    scored = documents.select(F.struct(*documents.columns).alias("document"), quality_score(F.col("text"), model).alias("score"))
    return scored.where(F.col("score") >= keep).select("document.*")
