"""Token files: a corpus as token ids in document order, packed into 64-bit words.

A token file is a Parquet folder, so Spark's committer keeps it whole when executors are
lost and any store can hold it.  Each row is a segment of consecutive documents: their ids
are replaced by their rank of frequency within the segment, which needs fewer bits, and
coded by :mod:`packed_words`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed_words import pack, unpack
from .tokens import encoded_texts

SEGMENT_SCHEMA = ("shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                  "ids_by_rank binary, words binary, blocks binary, escapes binary")
DOCUMENT_SCHEMA = "shard int, doc_id long, first_token long, n_tokens long, ids binary"


def _segment(ids: np.ndarray) -> dict[str, bytes]:
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint64)
    rank[by_rank] = np.arange(len(by_rank))
    words, blocks, escapes = pack(rank[ids])
    return {"ids_by_rank": by_rank.astype("<u4").tobytes(), "words": words.astype("<u8").tobytes(),
            "blocks": blocks.astype("<u4").tobytes(), "escapes": escapes.astype("<u8").tobytes()}


def write_token_files(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Write ``doc_id``, ``text`` of every document to the new folder ``path``.

    Documents are in ascending order of ``doc_id`` (null first) from one shard to the next.  A
    null text is an empty one, whose only id is the closing one.  Further columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for ids, lengths in encoded_texts(batch["text"], vocabulary):
                doc_ids = batch["doc_id"].iloc[done:done + len(lengths)].tolist()
                done += len(lengths)
                yield pd.DataFrame([{"shard": shard, "first_token": first, "n_tokens": len(ids),
                                     "doc_ids": doc_ids, "doc_tokens": lengths.tolist(), **_segment(ids)}])
                first += len(ids)

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInPandas(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers), decoded from the files at ``path``."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ranks = unpack(np.frombuffer(row.words, "<u8"), np.frombuffer(row.blocks, "<u4").astype(np.int64),
                               np.frombuffer(row.escapes, "<u8"), row.n_tokens)
                ids = np.frombuffer(row.ids_by_rank, "<u4")[ranks.astype(np.int64)]
                ends = np.cumsum(row.doc_tokens)
                yield pd.DataFrame({"shard": row.shard, "doc_id": row.doc_ids,
                                    "first_token": row.first_token + ends - row.doc_tokens,
                                    "n_tokens": row.doc_tokens,
                                    "ids": [part.tobytes() for part in np.split(ids, ends[:-1])]})

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # One row for each task that wrote, so the running total and the broadcast stay small.
    before = totals.selectExpr("shard", "sum(total) over (order by shard) - total as before")
    return (segments.mapInPandas(decode, DOCUMENT_SCHEMA).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids"))
