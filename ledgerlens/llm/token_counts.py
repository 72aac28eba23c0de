"""Token counts of whole texts, without keeping any ids.

Texts reach Python in Arrow batches.  Long ones are cut at single spaces between two word
characters, where every supported vocabulary starts a new word anyway, and the pieces go to the
tokenizer in batches of about the same number of bytes, so that neither a very long text nor a
run of long ones stands in memory as tokens.  Only lengths leave the workers.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 50_000
BATCH_BYTES = 500_000
TOKEN_LIMIT = 2048
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> Callable[[list[tuple[bool, str]]], list[int]]:
    """The number of tokens of each piece by the library that reads ``path``: tokenizers for
    ``.json``, sentencepiece for ``.model``.  Special tokens are recognised in a text as the
    library does by default; none are added."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        # This library puts a space of its own before every text.
        return lambda pieces: [len(ids) for ids in processor.encode([p.removeprefix(" ") if cut else p for cut, p in pieces],
                                                                    num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [len(e) for e in tokenizer.encode_batch_fast([p for _, p in pieces], add_special_tokens=False)]


def text_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[bool, str]]:
    """``text`` in pieces of about ``piece_chars`` characters, each with whether it follows a cut.
    A piece goes on until the next space between two words, so a text without one stays whole."""
    start = 0
    while len(text) - start > piece_chars and (cut := _BETWEEN_WORDS.search(text, start + piece_chars)):
        yield start > 0, text[start:cut.start()]
        start = cut.start()
    yield start > 0, text[start:]


def count_tokens(texts: list[str], path: str, piece_chars: int = PIECE_CHARS, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """The number of tokens of each text."""
    totals, count = np.zeros(len(texts), np.int64), _counter(path)
    owners: list[int] = []
    pieces: list[tuple[bool, str]] = []
    size = 0

    def finish() -> None:
        np.add.at(totals, owners, count(pieces))
        owners.clear()
        pieces.clear()

    for i, text in enumerate(texts):
        for piece in text_pieces(text, piece_chars):
            owners.append(i)
            pieces.append(piece)
            size += len(piece[1].encode())
            if size >= batch_bytes:
                finish()
                size = 0
    if pieces:
        finish()
    return totals


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of ``text`` by the vocabulary file at ``vocabulary``."""
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), vocabulary))

    return F.arrow_udf(lengths, "long")(text)


def with_token_counts(documents: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    A null text counts as an empty one, which has no bytes and no tokens.  Repeated rows are
    counted each by itself, further columns are ignored, an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                               token_count(text, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
