"""Simple-8b coding of unsigned integers into 64-bit words, vectorised both ways.

A word's top four bits name a layout of ``60 // width`` values of ``width`` bits each in the
other sixty.  A value that needs more than sixty bits leaves a marked word and stands in a
list of escapes.  Values are coded in blocks that start on a word of their own, whose places
are kept, so a block can be read alone and all blocks at once.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.uint64)
ESCAPE = 14
BLOCK = 4096
_LIMITS = np.left_shift(np.uint64(1), WIDTHS[:ESCAPE])
_SHORT_LAYOUT = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)


def _layouts(values: np.ndarray) -> np.ndarray:
    """For each place the layout that takes the most values from there on."""
    short = len(values) and values.max() < len(_SHORT_LAYOUT)
    need = _SHORT_LAYOUT[values] if short else np.searchsorted(_LIMITS, values, side="right").astype(np.uint8)
    widest = {1: np.concatenate([need, np.zeros(64, np.uint8)])}
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[:-(size // 2)], half[size // 2:])
    layout = np.full(len(values), ESCAPE, np.uint8)
    for number in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[number])
        size = 1 << (count.bit_length() - 1)
        window = widest[size]
        fits = np.maximum(window[:len(values)], window[count - size:count - size + len(values)]) <= number
        layout[fits] = number
    return layout


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block of BLOCK values, and escaped values."""
    values = np.asarray(values, np.uint64)
    layout = _layouts(values)
    at = np.arange(0, len(values), BLOCK)
    ends, begun = np.minimum(at + BLOCK, len(values)), []
    while len(at):
        begun.append(at)
        at = at + COUNTS[layout[at]]
        open_blocks = at < ends
        at, ends = at[open_blocks], ends[open_blocks]
    starts = np.sort(np.concatenate(begun)) if begun else np.empty(0, np.int64)
    layout = layout[starts]
    words = layout.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(64, np.uint64)])
    for number in np.unique(layout):
        if number == ESCAPE:
            continue
        own = np.flatnonzero(layout == number)
        for k in range(COUNTS[number]):
            words[own] |= padded[starts[own] + k] << (WIDTHS[number] * np.uint64(k))
    blocks = np.searchsorted(starts, np.arange(0, len(values), BLOCK))
    return words, blocks, values[starts[layout == ESCAPE]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values that ``pack`` coded."""
    if not length:
        return np.empty(0, np.uint64)
    layout = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[layout]) - COUNTS[layout]
    own_words = np.diff(np.append(blocks, len(words)))
    # A block's last word may run on into the next block; it then holds that block's values.
    starts = before + np.repeat(np.arange(len(blocks)) * BLOCK - before[blocks], own_words)
    values = np.zeros(length + 64, np.uint64)
    for number in np.unique(layout):
        own = np.flatnonzero(layout == number)
        if number == ESCAPE:
            values[starts[own]] = escapes
            continue
        mask = np.uint64((1 << int(WIDTHS[number])) - 1)
        for k in range(COUNTS[number]):
            values[starts[own] + k] = (words[own] >> (WIDTHS[number] * np.uint64(k))) & mask
    return values[:length]
