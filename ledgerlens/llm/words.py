"""Words and word shingles of texts, hashed in bulk inside Spark tasks.

Words are what ``[^\\x20\\x09-\\x0D]+`` matches after lower-casing A-Z: exactly what
``bytes.lower().split()`` gives on UTF-8.  A text's shingles are its runs of five words; a
text of one to four words has one shingle, all its words; an empty or null text has none.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
CHUNK_CHARS = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


def text_chunks(texts: Iterable[str | None], max_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Runs of consecutive texts of about ``max_chars`` characters in all, so that word lists
    of a batch of long documents never stand in memory together.  Null becomes empty."""
    chunk, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if chunk and size + len(text) > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def hash_strings(values: list) -> np.ndarray:
    """64-bit hashes of strings or bytes, the same in every process."""
    if not values:
        return np.empty(0, np.uint64)
    array = np.empty(len(values), dtype=object)
    array[:] = values
    return pd.util.hash_array(array, categorize=False)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence extended by one more item."""
    mixed = (left ^ (left >> np.uint64(29))) * _FACTOR
    return mixed ^ (right + (mixed >> np.uint64(32)))


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items."""
    count = len(items) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    acc = items[:count]
    for k in range(1, length):
        acc = join_hashes(acc, items[k:k + count])
    acc = (acc ^ (acc >> np.uint64(31))) * _FINAL
    return acc ^ (acc >> np.uint64(30))


def shingle_sets(texts: Iterable[str | None], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles, as signed 64-bit integers."""
    for chunk in text_chunks(texts):
        words: list[bytes] = []
        counts = []
        for text in chunk:
            own = split_words(text)
            counts.append(len(own))
            words += own
        hashes = hash_strings(words)
        runs = run_hashes(hashes, length)
        start = 0
        for count in counts:
            if count >= length:
                own = runs[start:start + count - length + 1]
            else:
                own = run_hashes(hashes[start:start + count], count) if count else hashes[:0]
            yield np.unique(own.view(np.int64))
            start += count
