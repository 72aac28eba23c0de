"""Vendors whose names nearly match: rare names one or two characters away from established ones.

Two names within two edits become equal once at most two characters are deleted from each, so
names meet by an equality join on what such deletions leave.  A long name leaves too much; it is
cut into three pieces instead, one of which two edits must leave whole.  Pairs that meet are then
measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RARE_VENDOR_THRESHOLD

EDITS = 2
SHORT_NAME = 32


def _deletions(name: Column) -> Column:
    """Hashes of ``name`` with none, one or two of its characters deleted."""
    size = F.length(name)

    def without(first, second):
        # ``second`` counts in the name that the first deletion leaves; one past its end deletes nothing.
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), first - 1), F.substring(name, first + 1, second - first),
                                   F.substring(name, second + 2, size)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.transform(
        F.sequence(i, F.greatest(i, size)), lambda j: without(i, j)))))


def _piece(name: Column, size: Column, number: int, shift: Column) -> Column:
    """Hash of the piece that has the given number in names of length ``size``, read ``shift``
    characters further on in ``name``."""
    start, end = F.floor(size * number / 3).cast("int"), F.floor(size * (number + 1) / 3).cast("int")
    return F.xxhash64(size, F.lit(number), F.substring(name, start + 1 + shift, end - start))


def _shifted_pieces(name: Column) -> Column:
    """Hashes under which a long name within two edits of ``name`` may have one of its pieces."""
    size, shifts = F.length(name), F.sequence(F.lit(-EDITS), F.lit(EDITS))
    return F.array_distinct(F.flatten(F.transform(
        F.filter(F.transform(shifts, lambda s: size + s), lambda long: long > SHORT_NAME),
        lambda long: F.flatten(F.transform(shifts, lambda s: F.array(*[_piece(name, long, n, s) for n in range(3)]))))))


def lookalike_vendors(orders: DataFrame, rare_below: int = RARE_VENDOR_THRESHOLD) -> DataFrame:
    """Pairs of a vendor with fewer than ``rare_below`` orders and an established one whose names
    differ by one or two characters, case and outer blanks apart, with the orders of each."""
    names = (orders.filter(F.col("vendor").isNotNull()).groupBy(F.trim(F.lower("vendor")).alias("vendor"))
             .agg(F.count(F.lit(1)).alias("vendor_orders")))
    name, is_rare, size = F.col("vendor"), F.col("vendor_orders") < rare_below, F.length("vendor")
    nothing = F.array().cast("array<bigint>")
    rare = names.filter(is_rare).select("vendor", "vendor_orders", F.explode(F.concat(
        F.when(size <= SHORT_NAME + EDITS, _deletions(name)).otherwise(nothing), _shifted_pieces(name))).alias("key"))
    known = names.filter(~is_rare).select(name.alias("similar_vendor"), F.col("vendor_orders").alias("similar_vendor_orders"), F.explode(
        F.when(size <= SHORT_NAME, _deletions(name))
        .otherwise(F.array(*[_piece(name, size, n, F.lit(0)) for n in range(3)]))).alias("key"))
    pairs = rare.join(known, "key").drop("key").distinct()
    return (pairs.withColumn("distance", F.levenshtein("vendor", "similar_vendor", EDITS)).filter(F.col("distance") > 0)
            .select("vendor", "similar_vendor", "distance", "vendor_orders", "similar_vendor_orders"))
