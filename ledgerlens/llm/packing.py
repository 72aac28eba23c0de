"""Best-two-fit packing of documents into training sequences of a fixed number of tokens.

Each sequence is filled greedily with the longest piece that still fits.  Its smallest piece
then makes way for two waiting ones if together they fill the widened gap better.  Only
lengths matter for that, so texts are tokenised where they lie and a few numbers per piece
are grouped.  Full pieces are sequences of their own.  The others, at most one per document, are
dealt to groups of tens of thousands by a hash; each group is packed by itself, which costs at
most about one unfilled sequence per group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .tokens import encoded_texts, ids_crc32

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 50_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every text (null: empty) and cut those of more than ``capacity`` tokens, the
    closing one included, into full pieces, of which the first may be shorter."""
    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for ids, lengths in encoded_texts(batch["text"], vocabulary):
                numbers = -(-lengths // capacity)
                owner = np.repeat(np.arange(len(lengths)), numbers)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
                short = lengths - (numbers - 1) * capacity
                length = np.where(piece == 0, short[owner], capacity)
                start = np.where(piece == 0, 0, short[owner] + (piece - 1) * capacity)
                ends = np.cumsum(length)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[done + owner], "piece": piece,
                                    "start": start, "length": length,
                                    "ids_crc32": [ids_crc32(ids[e - n:e]) for e, n in zip(ends, length)]})
                done += len(lengths)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut_up, PIECE_SCHEMA)


def _two_that_fit(sizes: list[int], left: list[int], gap: int, more_than: int) -> tuple[int, int] | None:
    """The two waiting sizes with the largest sum of at most ``gap`` and over ``more_than``."""
    best, most = None, more_than
    i = bisect_right(sizes, gap - 1) - 1
    while i >= 0 and 2 * sizes[i] > most and most < gap:
        larger = sizes[i]
        j = bisect_right(sizes, min(gap - larger, larger)) - 1
        if j == i and left[larger] < 2:
            j -= 1
        if j >= 0 and larger + sizes[j] > most:
            best, most = (larger, sizes[j]), larger + sizes[j]
        i -= 1
    return best


def best_two_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``lengths`` the number of its sequence and its place there."""
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    sizes = [size for size, count in enumerate(left) if count]
    packed: list[list[int]] = []

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            del sizes[bisect_right(sizes, size) - 1]

    while sizes:
        own, gap = [], capacity
        while (i := bisect_right(sizes, gap) - 1) >= 0:
            own.append(sizes[i])
            gap -= sizes[i]
            take(sizes[i])
        if gap and (two := _two_that_fit(sizes, left, gap + own[-1], own[-1])):
            back = own.pop()
            for size in two:
                own.append(size)
                take(size)
            if not left[back]:
                sizes.insert(bisect_right(sizes, back), back)
            left[back] += 1
        packed.append(own)

    slot_size = np.array([size for own in packed for size in own], np.int64)
    slot_bin = np.repeat(np.arange(len(packed)), [len(own) for own in packed])
    slot_offset = np.array([at for own in packed for at in np.cumsum([0, *own[:-1]])], np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    pieces, slots = np.argsort(lengths, kind="stable"), np.argsort(slot_size, kind="stable")
    bins[pieces], offsets[pieces] = slot_bin[slots], slot_offset[slots]
    return bins, offsets


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Per piece of every document ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    and its ``sequence_id`` and ``offset`` there.  No row is dropped: empty texts are pieces
    of one token, repeated rows are packed each by itself, an empty table gives no rows.
    Sequences of one full piece have odd numbers, the others even ones."""
    groups = max(1, round(documents.count() / group_documents))

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets = best_two_fit(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns="pack_group").assign(sequence_id=2 * (bins * groups + key[0]), offset=offsets)

    pieces = stored(document_pieces(documents, vocabulary, capacity), "pieces")
    full = F.col("length") == capacity
    alone = pieces.where(full).withColumns({"sequence_id": 2 * F.monotonically_increasing_id() + 1,
                                            "offset": F.lit(0).cast("long")})
    grouped = pieces.where(~full).withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = grouped.groupBy("pack_group").applyInPandas(pack, PIECE_SCHEMA + ", sequence_id long, offset long")
    return packed.unionByName(alone)
