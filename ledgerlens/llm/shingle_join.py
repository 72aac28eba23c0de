"""Grouped prefix join: documents whose word shingles overlap by a Jaccard similarity.

Two sets that overlap enough share one of their first few shingles in any common order.  The
order puts frequent shingles last, by counts of all shingles in a fixed number of buckets, so
passages that many documents hold seldom make candidates.

* Equal sets are one class, and classes with the same prefix and size are one group.
* Groups meet where they share shingles of their prefixes; sizes and the number of those
  shingles rule out most pairs.  Only classes in surviving pairs of groups are verified.
* First every group meets one leader: of the most typical groups that hold each of its prefix
  shingles, the one it shares most with.
  What that links is one component, and from then on only pairs of different components are
  verified: each further pair that could join two components, and no pair inside one.  So a
  family of thousands of near copies costs about one comparison each, and no link between
  components is missed.
* A sketch of each set, one parity bit per bucket of shingles, never differs in more places than
  the sets do.  Pairs whose sketches differ too much are left out while they are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import cut, join_side, stored
from .words import shingle_sets

SIMILARITY_PERCENT = 80
COUNT_BUCKETS = 1 << 18
# Document ids are broadcast, to pick texts before they are shuffled, up to this number.
ID_ROWS = 1_000_000
SKETCH_LONGS = 16
_SLICE = 1 << 12


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) % np.uint64(COUNT_BUCKETS)


def _bucket_counts(documents: DataFrame) -> np.ndarray:
    """Documents holding a shingle of each bucket, over the whole table: a fixed number of
    counts, added up in slices."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for shingles in shingle_sets(batch["text"]):
                waiting.append(shingles)
                size += len(shingles)
                if size > 1_000_000:
                    total += np.bincount(_bucket(np.concatenate(waiting)).astype(np.int64), minlength=COUNT_BUCKETS)
                    waiting, size = [], 0
            if waiting:
                total += np.bincount(_bucket(np.concatenate(waiting)).astype(np.int64), minlength=COUNT_BUCKETS)
        if total.any():
            yield pd.DataFrame({"slice": range(COUNT_BUCKETS // _SLICE), "counts": list(total.reshape(-1, _SLICE))})

    parts = documents.select("text").mapInPandas(count, "slice int, counts array<long>")
    sums = (parts.select("slice", F.posexplode("counts").alias("place", "n")).groupBy("slice", "place")
            .agg(F.sum("n").alias("n"))
            .groupBy("slice").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "n"))),
                                              lambda x: x["n"]).alias("counts")))
    counts = np.zeros((COUNT_BUCKETS // _SLICE, _SLICE), np.int64)
    for row in sums.collect():
        counts[row["slice"]] = row["counts"]
    return counts.ravel()


def _described(documents: DataFrame, percent: int) -> DataFrame:
    """Per document its set's size, signature, sketch and prefix, and ``head``, which is the same
    for sets of the same size and prefix."""
    counts = documents.sparkSession.sparkContext.broadcast(_bucket_counts(documents))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"]):
                size = len(shingles)
                order = np.lexsort((shingles, counts.value[_bucket(shingles)]))
                prefix = shingles[order[:size - -(-size * percent // 100) + 1]] if size else shingles
                rows.append((size, _digest(shingles), _digest(np.append(prefix, size))[:8], _sketch(shingles),
                             prefix))
            yield pd.DataFrame(rows, columns=["size", "signature", "head", "sketch", "prefix"]).assign(
                doc_id=batch["doc_id"].to_numpy())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        describe, "doc_id long, size int, signature binary, head binary, sketch array<long>, prefix array<long>")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a fixed number of buckets, whether it holds an odd number of the shingles."""
    places = (shingles.view(np.uint64) >> np.uint64(32)) % np.uint64(64 * SKETCH_LONGS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1).view(np.int64)


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values, digest_size=16).digest()


def _verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Of ``a``, ``b`` pairs of documents those whose whole shingle sets overlap enough."""
    def overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            sets = zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"]))
            for a, b, (left, right) in zip(batch["a"], batch["b"], sets):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * shared >= percent * (len(left) + len(right) - shared):
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(join_side(wanted, ID_ROWS), "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.mapInPandas(overlap, "a long, b long")


def _could_match(a: str, b: str, common: str, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shingles in both prefixes can overlap
    enough.  What they share up to the end of the first prefix to end is among the common ones;
    all else they share follows that prefix in its set.  Nor do they share more than either has."""
    after = F.ceil(F.greatest(a, b) * percent / 100) - 1
    return (100 + percent) * F.least(F.col(a), F.col(b), F.col(common) + after) >= percent * (F.col(a) + F.col(b))


def _sketches_allow(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` can overlap enough: each bucket in which their sketches differ
    holds a shingle that only one of them has."""
    apart = sum((F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(1, SKETCH_LONGS)),
                F.bit_count(F.col("x.bits0").bitwiseXOR(F.col("y.bits0"))))
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.size") + F.col("y.size"))


def similar_documents(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to.

    Two documents link when the shared shingles are at least ``percent`` per cent of all
    distinct ones of both.  Null, empty and blank texts have no shingles and link with nothing,
    not even with each other.  Rows with the same ``doc_id`` and text count once each.
    """
    described = stored(_described(documents, percent), "shingle_sets")
    members = cut(described.where("size > 0").groupBy("signature", "head").agg(F.min("doc_id").alias("doc_id")))
    groups = members.groupBy("head").agg(F.min("doc_id").alias("group"))
    group_of = cut(members.join(groups, "head").select("group", "doc_id"))

    postings = (described.join(groups.select(F.col("group").alias("doc_id")), "doc_id", "left_semi")
                .select(F.col("doc_id").alias("group"), "size", F.explode("prefix").alias("shingle")))
    holders = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = cut(postings.join(holders, "shingle").select("shingle", "group", "size", "holders"))
    # Copies of one text differ from each other about twice as much as from that text.  Its
    # shingles are the ones most others hold, so it leads.
    weights = shared.groupBy("group", "size").agg(F.sum("holders").alias("weight"))
    rated = shared.join(weights.select("group", "weight"), "group")
    leaders = (rated.groupBy("shingle").agg(F.max(F.struct("weight", "group", "size")).alias("top"))
               .select("shingle", F.col("top.group").alias("leader"), F.col("top.size").alias("leader_size")))
    led = (shared.join(leaders, "shingle").where("group != leader")
           .groupBy("group", "size", "leader", "leader_size").agg(F.count(F.lit(1)).alias("common"))
           .where(_could_match("size", "leader_size", "common", percent))
           .groupBy("group").agg(F.max_by("leader", F.struct("common", "leader")).alias("leader")))
    inside = group_of.where("group != doc_id").select(F.col("group").alias("a"), F.col("doc_id").alias("b"))
    to_leaders = cut(led.select(F.col("leader").alias("a"), F.col("group").alias("b")).unionByName(inside))
    first = stored(_verified(to_leaders, documents, percent), "links_to_leaders")
    joined = connected_components(first, "a", "b")

    # Everything else that could still join two components, classes of a group among them.
    placed = cut(group_of.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .select("group", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    sketches = described.select("doc_id", "size", *[F.col("sketch")[i].alias(f"bits{i}") for i in range(SKETCH_LONGS)])
    rows = _of_several_components(shared.select("shingle", "group").join(placed, "group"), "shingle").join(sketches, "doc_id")
    across = (rows.alias("x").join(rows.alias("y"), "shingle")
              .where((F.col("x.component") < F.col("y.component")) & _sketches_allow(percent))
              .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                       F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b"))
              .agg(F.count(F.lit(1)).alias("common"))
              .where(_could_match("size_a", "size_b", "common", percent)).select("a", "b"))
    rows = _of_several_components(placed, "group").join(sketches, "doc_id")
    within = (rows.alias("x").join(rows.alias("y"), "group")
              .where((F.col("x.component") < F.col("y.component")) & _sketches_allow(percent))
              .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    second = _verified(cut(across.unionByName(within).distinct()), documents, percent)

    found = connected_components(first.unionByName(second), "a", "b")
    signed = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("signature", F.coalesce("component", "doc_id").alias("component")))
    return (described.select("doc_id", "size", F.when(F.col("size") > 0, F.col("signature")).alias("signature"))
            .join(signed, "signature", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def _of_several_components(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one component."""
    mixed = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return cut(rows.join(mixed.where("low < high").select(key), key))


def one_of_each_group(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``documents``, all columns kept, without those that links lead to a smaller ``doc_id``
    from.  Rows without a ``doc_id`` stay."""
    copies = similar_documents(documents, percent).where("component_id != doc_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
