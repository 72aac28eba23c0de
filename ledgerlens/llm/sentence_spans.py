"""Substring deduplication by sliding spans of sentences.

From every sentence a span runs over the next ones, and another over the ones before, until it
holds enough words; so spans cover a repeated passage from its first sentence to its last.  They are
hashed and joined over the whole corpus; the sentences of each repeated span are removed
everywhere but where it stands first, by document and place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import cut, join_side
from .words import hash_strings, join_hashes, text_chunks

SPAN_SENTENCES = 2
SPAN_WORDS = 15
LONG_SENTENCE = 20
CUT_REACH = 4
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*")
_WORD = re.compile(r"\s*\S+\s*")


def _piece_ends(words: np.ndarray, sizes: list[int]) -> list[int]:
    """Where to cut sentences of ``sizes`` words with these hashes: after each word whose hash is
    the least among CUT_REACH words on either side, so a passage is cut alike wherever it starts.

    Only where few words recur without end would pieces be longer than 20 words; these are cut
    after the last least hash of the second ten.
    """
    places = np.arange(len(words)) + CUT_REACH * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    near = np.zeros(len(words) + CUT_REACH * (len(sizes) + 1), np.uint64)
    near[places] = words
    least = np.ones(len(words), bool)
    for k in range(1, CUT_REACH + 1):
        least &= (words < near[places - k]) & (words <= near[places + k])
    ends, start = [], 0
    for end in np.union1d(np.flatnonzero(least) + 1, np.cumsum(sizes)).tolist():
        while end - start > LONG_SENTENCE:
            start += LONG_SENTENCE - int(words[start + LONG_SENTENCE // 2:start + LONG_SENTENCE][::-1].argmin())
            ends.append(start)
        ends.append(end)
        start = end
    return ends


def sentences(text: str) -> list[str]:
    """``text`` cut after sentence ends and line breaks, with the white space that follows, so
    that the parts joined again are the text.  Sentences of over 20 words are cut by content."""
    parts, start, long = [], 0, {}
    for end in [m.end() for m in _SENTENCE_END.finditer(text)] + [len(text)]:
        if end > start:
            part = text[start:end]
            if part.count(" ") >= LONG_SENTENCE and len(words := _WORD.findall(part)) > LONG_SENTENCE:
                long[len(parts)] = words
            parts.append(part)
            start = end
    if not long:
        return parts
    words = [word for own in long.values() for word in own]
    ends = _piece_ends(hash_strings(" ".join(parts[i] for i in long).lower().split()), [len(own) for own in long.values()])
    pieces = iter(["".join(words[a:b]) for a, b in zip([0, *ends], ends)])
    whole = []
    for i, part in enumerate(parts):
        left = len(part) if i in long else 0
        if not left:
            whole.append(part)
        while left:
            whole.append(next(pieces))
            left -= len(whole[-1])
    return whole


def _spans(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Hash, text number, first sentence and sentence after the last of every span of ``texts``."""
    keys, words, counts = [], [], []
    for text in texts:
        own = [part.lower().split() for part in sentences(text)]
        counts.append(len(own))
        keys += [" ".join(part) for part in own]
        words += [len(part) for part in own]
    item, size = hash_strings(keys), np.array(words, np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    end_of_text = np.repeat(np.cumsum(counts), counts)

    at = np.arange(len(item))
    acc, held, length = item.copy(), size.copy(), 1
    done = []
    while True:
        at_end = at + length
        at, acc, held = (x[at_end < end_of_text[at]] for x in (at, acc, held))
        if not len(at):
            break
        acc, held = join_hashes(acc, item[at + length]), held + size[at + length]
        length += 1
        # A span is hashed if it is full, and no longer so without its last or its first sentence.
        full = (held >= SPAN_WORDS) & (length >= SPAN_SENTENCES)
        without_last, without_first = ((held - size[end] >= SPAN_WORDS) & (length > SPAN_SENTENCES)
                                       for end in (at + length - 1, at))
        wanted = full & ~(without_last & without_first)
        done.append((acc[wanted], at[wanted], np.full(wanted.sum(), length)))
        at, acc, held = at[~without_first], acc[~without_first], held[~without_first]
    if not done:
        return (np.empty(0, np.int64),) * 4
    hashes, starts, lengths = (np.concatenate(x) for x in zip(*done))
    place = starts - first[owner[starts]]
    return hashes.view(np.int64), owner[starts], place, place + lengths


def repeated_sentences(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the (start, end) sentence ranges to remove, for every document
    that holds a span which stands earlier in the corpus."""
    def hash_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch["text"]):
                hashes, owner, start, end = _spans(chunk)
                yield pd.DataFrame({"span": hashes, "doc_id": batch["doc_id"].to_numpy()[done + owner],
                                    "start": start, "end": end})
                done += len(chunk)

    spans = (documents.select(F.col("doc_id").cast("long"), "text")
             .mapInPandas(hash_spans, "span long, doc_id long, start int, end int"))
    # Kept apart from the join, so that Spark can split the rows of a very common span there.
    firsts = cut(spans.groupBy("span").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    later = spans.join(join_side(firsts), "span").where("doc_id != first.doc_id or start != first.start")
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents``, all columns kept, with repeated sentences cut out of ``text``, and
    ``removed_sentences``, their number, unless a column of that name is there already.

    Documents without repeats keep their text to the letter.  A copy of an earlier document is
    left empty; null and empty texts stay as they are.  Case and spacing do not count.  Exact
    repeats of a row are one document and stay alike.  An empty table gives no rows.
    """
    def cut_out(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            kept, removed = texts.tolist(), np.zeros(len(texts), np.int32)
            for i, ranges in enumerate(spans):
                if ranges is not None and isinstance(kept[i], str):
                    parts = sentences(kept[i])
                    drop = np.zeros(len(parts), bool)
                    for span in ranges:
                        drop[span["start"]:span["end"]] = True
                    removed[i] = drop.sum()
                    kept[i] = "".join(part for part, gone in zip(parts, drop) if not gone)
            yield pd.DataFrame({"text": pd.Series(kept, dtype=object), "removed": removed})

    clean = F.pandas_udf(cut_out, "text string, removed int")
    repeats = repeated_sentences(documents).select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    cleaned = (documents.join(repeats, F.col("doc_id") == F.col("__id"), "left")
               .withColumn("__cleaned", clean("text", "__spans")))
    kept = [F.col("__cleaned.text").alias("text") if c == "text" else F.col(c) for c in documents.columns]
    if "removed_sentences" not in map(str.lower, documents.columns):
        kept.append(F.col("__cleaned.removed").alias("removed_sentences"))
    return cleaned.select(*kept)
