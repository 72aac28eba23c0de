"""Fast tokenising with a byte-level BPE vocabulary inside Spark tasks.

A single space after a visible character always starts a new pre-token in byte-level BPE, so
a text can be cut there and every distinct word encoded once.  Words repeat, so most of a
text comes from a table of words already encoded; the ids are those of encoding whole texts.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from .words import text_chunks

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
KEPT_WORDS = 400_000
_LOOSE_SPACE = re.compile(r"\s ")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordTable(dict):
    """Row of each word already met; a new word gets the next row and is noted in ``new``.
    A text's first word, which has no space before it, is looked up as a tuple."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word):
        row = self[word] = len(self)
        self.new.append(word)
        return row


class TextEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # The library takes special tokens out of a text first and encodes what lies between.
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        vocabulary = self._tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known = _WordTable()
        self._ids = np.empty(0, np.uint32)
        self._begin = np.zeros(1, np.int64)

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return (np.fromiter(itertools.chain.from_iterable(found), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words without blanks, each taken with a space before it."""
        lines = [" " + " ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
        ids, _ = self._encode_each(lines)
        starts = np.flatnonzero(self._starts_word[ids])
        if len(starts) != len(words):  # some character is a blank to the tokenizer only
            return self._encode_each([" " + w for w in words])
        return ids, np.diff(np.append(starts, len(ids)))

    def _learn(self) -> None:
        """Encode the words the table has met for the first time, in the order of their rows."""
        new, self._known.new = self._known.new, []
        odd = [i for i, w in enumerate(new) if w.__class__ is tuple or w.split() != [w]]
        odd_pieces = [new[i][0] if new[i].__class__ is tuple else " " + new[i] for i in odd]
        is_odd = np.zeros(len(new), bool)
        is_odd[odd] = True
        words = list(itertools.compress(new, ~is_odd)) if odd else new
        ids, lengths = self._encode_words(words)
        if odd:
            odd_ids, odd_lengths = self._encode_each(odd_pieces)
            merged = np.empty(len(new), np.int64)
            merged[is_odd], merged[~is_odd] = odd_lengths, lengths
            all_ids, from_odd = np.empty(merged.sum(), np.uint32), np.repeat(is_odd, merged)
            all_ids[from_odd], all_ids[~from_odd] = odd_ids, ids
            ids, lengths = all_ids, merged
        self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])

    def _words(self, text: str) -> list:
        """The keys under which the words of ``text`` stand in the table."""
        pieces = [piece for piece in self._special.split(text) if piece] if self._special else [text]
        words = []
        for piece in pieces or [""]:
            parts = _SINGLE_SPACE.split(piece) if _LOOSE_SPACE.search(piece) else piece.split(" ")
            parts[0] = (parts[0],)
            words += parts
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, each text closed by END_OF_DOCUMENT, and the
        number of ids of each text with that one."""
        if len(self._known) > KEPT_WORDS:
            self._forget()
        words, counts = [], np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self._words(text)
            counts[i] = len(own)
            words += own
        rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        if self._known.new:
            self._learn()
        begin = self._begin[rows]
        size = self._begin[rows + 1] - begin
        last = np.cumsum(counts) - 1
        size[last] += 1  # the closing id takes the place after a text's last word
        ends = np.cumsum(size)
        place = np.repeat(begin - ends + size, size)
        place += np.arange(len(place))
        closing = ends[last]
        place[closing - 1] = 0
        ids = self._ids[place] if len(self._ids) else np.zeros(len(place), np.uint32)
        ids[closing - 1] = END_OF_DOCUMENT
        return ids, np.diff(closing, prepend=0)


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, which keeps its words between tasks."""
    return TextEncoder(path)


def encoded_texts(texts: Iterable[str | None], path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``TextEncoder.encode`` over consecutive chunks of ``texts``."""
    encoder = text_encoder(path)
    for chunk in text_chunks(texts):
        yield encoder.encode(chunk)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
