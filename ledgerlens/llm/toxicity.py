"""Toxicity of texts by a small convolutional network.

A word's embedding is the sum of rows of three hash tables: one for the word and two for its
first letters, so that inflected forms are known by their stem and strangers that share a row
in one table differ in the others.  Filters over one, two and three words run along the whole text, the largest
response of each is kept, and a logistic layer weighs them.  The network is trained in numpy
on a bounded sample of labelled documents.  A threshold for each language, which is told from
the text's own common words, is set on labelled documents kept out of training; scores are
shifted so that it always lies at the same value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import bounded_sample
from .words import hash_strings, text_chunks

SAMPLE_DOCUMENTS = 12_000
TOXIC_SCORE = 0.7
ROWS = 1 << 17
TABLES, STEM_LETTERS = 3, 4
DIMENSIONS, FILTERS, WIDTHS = 6, 6, (1, 2, 3)
EPOCHS, BATCH, RATE = 6, 64, 0.02
_PAD = max(WIDTHS)
_WORD = re.compile(r"\w+")

# Common words that tell languages apart.
LANGUAGE_WORDS = {
    "en": "the and of to that was with for is it".split(),
    "fr": "les des est une dans pour qui que et du".split(),
    "de": "der die und das ist nicht ein den von mit".split(),
    "es": "los las por con una para del como el y".split(),
}
LANGUAGES = [*LANGUAGE_WORDS, "other"]
_OF_LANGUAGE = np.array([k for k, words in enumerate(LANGUAGE_WORDS.values()) for _ in words])
_COMMON = hash_strings([word for words in LANGUAGE_WORDS.values() for word in words])
_COMMON_ORDER = np.argsort(_COMMON)


def _language(hashes: np.ndarray) -> int:
    """Number in LANGUAGES of the language most of whose common words occur."""
    hashes = hashes[:, 0]
    place = np.searchsorted(_COMMON[_COMMON_ORDER], hashes).clip(max=len(_COMMON) - 1)
    hit = _COMMON_ORDER[place[_COMMON[_COMMON_ORDER][place] == hashes]]
    return int(np.bincount(_OF_LANGUAGE[hit], minlength=len(LANGUAGE_WORDS)).argmax()) if len(hit) else len(LANGUAGES) - 1


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """For each text the hashes of its lower-cased words and of their first letters, a row each."""
    words, counts = [], []
    for text in texts:
        own = _WORD.findall(text.lower())
        words += own
        counts.append(len(own))
    hashes = np.stack([hash_strings(words), hash_strings([word[:STEM_LETTERS] for word in words])], axis=1)
    return np.split(hashes, np.cumsum(counts)[:-1])


def _rows(hashes: np.ndarray) -> np.ndarray:
    """Each word's row in every table."""
    word, stem = hashes.T
    rows = np.stack([word, stem, stem >> np.uint64(32)]) % np.uint64(ROWS)
    return rows.astype(np.int64) + ROWS * np.arange(TABLES)[:, None]


@dataclass
class TextNetwork:
    embedding: np.ndarray = field(default_factory=lambda: np.zeros((TABLES * ROWS, DIMENSIONS), np.float32))
    filters: list[np.ndarray] = field(default_factory=list)
    biases: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS), np.float32))
    bias: float = 0.0
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def pooled(self, texts: list[np.ndarray], where: bool = False) -> tuple:
        """Largest response of every filter for each text; with ``where`` also at which word it
        stands and what the filters saw."""
        counts = np.array([len(text) for text in texts])
        starts = np.concatenate([[0], np.cumsum(counts + _PAD)[:-1]])
        total = int((counts + _PAD).sum())
        real = np.ones(total + _PAD, bool)
        for k in range(_PAD):
            real[starts + counts + k] = False
        real[total:] = False
        rows = _rows(np.concatenate(texts))
        seen = np.zeros((total + _PAD, DIMENSIONS), np.float32)
        seen[real] = sum(self.embedding[own] for own in rows)
        # A text's responses lie between its start and its last word; one without words has one.
        bounds = np.stack([starts, starts + np.maximum(counts, 1)], axis=1).ravel()
        largest, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = sum(seen[k:total + k] @ weights[k] for k in range(width))
            most = np.maximum.reduceat(response, bounds, axis=0)[::2]
            largest.append(most)
            if where:
                owner = np.repeat(np.arange(len(texts)), counts + _PAD)
                at, number = np.nonzero(response == most[owner])
                inside = at < (starts + np.maximum(counts, 1))[owner[at]]
                place = np.zeros((len(texts), FILTERS), np.int64)
                place[owner[at[inside]][::-1], number[inside][::-1]] = at[inside][::-1]
                places.append(place)
        features = np.concatenate(largest, axis=1) + self.biases
        return (features, places, seen, real, rows) if where else (features,)

    def log_odds(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self.pooled(texts)[0], 0) @ self.weights + self.bias

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        odds = self.log_odds(texts) + self.shift[[_language(text) for text in texts]]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each table row a careful estimate of how far its words speak for a toxic text."""
    held = np.zeros((2, TABLES * ROWS))
    for text, label in zip(texts, labels):
        held[int(label), np.unique(_rows(text))] += 1
    with_toxic, with_clean = held[1] + 0.5, held[0] + 0.5
    odds = np.log(with_toxic / (labels.sum() + 1)) - np.log(with_clean / ((1 - labels).sum() + 1))
    return np.maximum(0, odds - 1.5 * np.sqrt(1 / with_toxic + 1 / with_clean))


def _step(network: TextNetwork, texts: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
    features, places, seen, real, rows = network.pooled(texts, where=True)
    active = np.maximum(features, 0)
    error = 1 / (1 + np.exp(-np.clip(active @ network.weights + network.bias, -30, 30))) - labels
    slope = error[:, None] * network.weights * (features > 0) / len(texts)
    network.weights -= rate * (active.T @ error / len(texts) + 1e-4 * network.weights)
    network.bias -= rate * float(error.mean())
    network.biases -= rate * slope.sum(axis=0)
    word = np.cumsum(real) - 1
    change = np.zeros_like(seen)
    for k, (width, weights) in enumerate(zip(WIDTHS, network.filters)):
        own = slope[:, k * FILTERS:(k + 1) * FILTERS]
        for offset in range(width):
            at = places[k] + offset
            np.add.at(change, at.ravel(), (own[:, :, None] * weights[offset].T[None]).reshape(-1, DIMENSIONS))
            weights[offset] -= rate * np.einsum("tfd,tf->df", seen[at], own)
    touched = np.flatnonzero(real & change.any(axis=1))
    for table in rows:
        np.add.at(network.embedding, table[word[touched]], -rate * change[touched])


def fit_network(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> TextNetwork:
    """Train on four fifths of ``texts`` (word hashes) and set thresholds on the rest."""
    random = np.random.default_rng(seed)
    network = TextNetwork(filters=[random.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32)
                                   for width in WIDTHS])
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    network.bias = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return network
    aside = np.arange(len(labels)) % 5 == 4
    train = np.flatnonzero(~aside)
    # The first dimension starts as evidence from counts, which the first filters read.
    network.embedding[:, 0] = _evidence([texts[i] for i in train], labels[train])
    network.embedding[:, 1:] = random.normal(0, 0.05, (TABLES * ROWS, DIMENSIONS - 1))
    for weights in network.filters:
        weights[:, 0, 0] = 0.5
    network.weights[:] = random.normal(0, 0.1, len(network.weights))
    network.weights[::FILTERS] = 1.0
    network.bias -= 1.0
    for epoch in range(EPOCHS):
        order = random.permutation(train)
        for at in range(0, len(order), BATCH):
            own = order[at:at + BATCH]
            _step(network, [texts[i] for i in own], labels[own], RATE * 4 / (1 + epoch))
    _set_thresholds(network, [texts[i] for i in np.flatnonzero(aside)], labels[aside])
    return network


def _best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1 of the toxic class, of equal ones that which flags least."""
    order = np.argsort(-odds)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(odds) + 1) + labels.sum())
    last = int(f1.argmax())
    below = odds[order[last + 1]] if last + 1 < len(odds) else odds[order[last]] - 1
    return float((odds[order[last]] + below) / 2)


def _set_thresholds(network: TextNetwork, texts: list[np.ndarray], labels: np.ndarray, least: int = 10) -> None:
    target = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
    if not labels.sum():
        return
    odds, languages = network.log_odds(texts), np.array([_language(text) for text in texts])
    network.shift[:] = target - _best_cut(odds, labels)
    for k in range(len(LANGUAGES)):
        own = languages == k
        if labels[own].sum() >= least:  # with fewer toxic texts the common threshold is surer
            network.shift[k] = target - _best_cut(odds[own], labels[own])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TextNetwork:
    """Fit on at most ``sample`` of ``labels`` (``doc_id``, ``toxic`` 0 or 1; null is skipped),
    chosen by hashed ``doc_id``.  Without labels of both kinds every text gets the same score."""
    chosen = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", sample)

    def hash_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [own.tobytes() for chunk in text_chunks(batch["text"]) for own in word_hashes(chunk)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": words})

    # The join's small side has at most ``sample`` rows of two numbers.
    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(hash_words, "doc_id long, toxic int, words binary").orderBy(F.xxhash64("doc_id")).collect())
    return fit_network([np.frombuffer(r["words"], np.uint64).reshape(-1, 2) for r in found],
                       np.array([r["toxic"] for r in found], np.float64))


def toxicity_score(text: Column, network: TextNetwork) -> Column:
    """Score from 0 to 1 of the whole ``text``, toxic from TOXIC_SCORE on; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(network)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.scores(word_hashes(chunk)) for chunk in text_chunks(texts)]
                                           or [np.empty(0)]))

    return F.pandas_udf(score, "double")(text)
