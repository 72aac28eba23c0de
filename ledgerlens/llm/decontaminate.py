"""Benchmark decontamination by size-partitioned MinHash containment search.

A MinHash signature of fixed length loses a short test item inside a long document.  Here a
document's hash space is cut into bins whose number follows its size class, and the smallest
shingle hash of each bin is kept: signatures grow with documents, so a shingle of an item
shows in a signature about as surely in a book as in a note.  Documents with any such match
are verified by exact containment of the item's shingles.  All of it is DataFrame functions.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut, join_side
from .words import SHINGLE_WORDS

CONTAINMENT = 0.8
MISS_CHANCE = 1e-9


def _shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Sorted hashes of the word runs of ``text``, repeats included; null if it has no word."""
    split = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    # Arrays of one element bind each step to a name, so that no step is computed twice.
    hashed = F.transform(F.array(split), lambda own: F.when(F.size(own) > 0, F.sort_array(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - (words - 1), F.lit(1))),
        lambda at: F.xxhash64(F.slice(own, at, words))))))
    return hashed[0]


def _bin_bits(smallest_item: int, containment: float) -> int:
    """Bins to a shingle, as a power of two, at which an item of the smallest size shows in a
    signature but for MISS_CHANCE.  A shingle is hidden by another one in its bin with about
    half the chance that a bin is taken."""
    present = max(1, ceil(containment * smallest_item))
    hidden = MISS_CHANCE ** (1 / present)
    return max(1, ceil(-log2(hidden)))


def _signature(shingles: Column, bits: int) -> Column:
    """The least shingle of each bin; a bin is the hashes with the same leading bits."""
    def least(own: Column) -> Column:
        width = F.greatest(F.lit(0), F.lit(64 - bits) - F.ceil(F.log2(F.size(own).cast("double"))).cast("int"))
        return F.transform(F.array(width), lambda w: F.filter(own, lambda x, i: (i == 0) | (
            F.call_function("shiftright", x, w) != F.call_function("shiftright", F.get(own, i - 1), w))))[0]

    return F.transform(F.array(shingles), least)[0]


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and test item that it holds: ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``, at least the given one.

    Shingles are five words; an item of fewer words counts as one shingle and shows only in a
    document of the same words.  Items or documents that are null, empty or blank match nothing.
    """
    items = (benchmark.select("item_id", F.array_distinct(_shingles(F.col("text"))).alias("item"))
             .where("item is not null").distinct())
    items = cut(items)
    smallest = items.agg(F.min(F.size("item"))).first()[0] or 1
    bits = _bin_bits(smallest, containment)
    wanted = items.select("item_id", F.explode("item").alias("shingle"))

    texts = documents.select("doc_id", "text")
    signed = (texts.select("doc_id", _signature(_shingles(F.col("text")), bits).alias("signature"))
              .select("doc_id", F.explode("signature").alias("shingle")))
    candidates = cut(signed.join(join_side(wanted), "shingle").select("doc_id", "item_id").distinct())
    found = (texts.join(join_side(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))), "doc_id")
             .select("doc_id", "items", _shingles(F.col("text")).alias("shingles"))
             .select("doc_id", "shingles", F.explode("items").alias("item_id"))
             .join(join_side(items), "item_id")
             .select("doc_id", "item_id", F.size("item").alias("item_shingles"),
                     F.size(F.array_intersect("item", "shingles")).alias("shared_shingles")))
    return (found.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
            .where(F.col("containment") >= containment))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``documents``, all columns kept, without those that hold a test item."""
    found = cut(contaminated_documents(documents, benchmark, containment).select("doc_id").distinct())
    return documents.join(join_side(found), "doc_id", "left_anti").select(documents.columns)
