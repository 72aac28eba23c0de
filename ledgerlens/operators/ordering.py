"""Positions over a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Here the rows are range-partitioned and sorted instead, the sorted result is checkpointed
to the shared checkpoint folder, each partition's row count is taken, and a position is
the count of all earlier partitions plus the row's place within its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def global_positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Attach ``name`` = 1, 2, ... following ``order_cols`` (which must give a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_cols)
    tagged = ordered.select("*", F.spark_partition_id().alias("__p"),
                            F.monotonically_increasing_id().alias("__m")).checkpoint(eager=True)
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off"))
    local = F.col("__m") - F.shiftleft(F.col("__p").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "__p").withColumn(name, F.col("__off") + local + 1)
    return out.drop("__p", "__m", "__off")


def running_totals(df: DataFrame, order_cols: list, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its total over the rows up to this one,
    following ``order_cols`` (which must give a total order)."""
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).select("*", F.spark_partition_id().alias("__p")).checkpoint(eager=True)
    sums = tagged.groupBy("__p").agg(*[F.sum(c).alias(f"__s_{c}") for c in columns])
    earlier = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("__p", *[F.coalesce(F.sum(f"__s_{c}").over(earlier), F.lit(0)).alias(f"__b_{c}") for c in columns])
    within = Window.partitionBy("__p").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.join(F.broadcast(before), "__p").select(*[
        (F.sum(c).over(within) + F.col(f"__b_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])


def grouped_medians(df: DataFrame, keys: list[str], value: str, name: str = "median", count: str = "rows") -> DataFrame:
    """Per group of ``keys`` the exact median of the non-null ``value`` and the number of rows.

    Equal values are counted first and the counts summed up in order over all groups, so that a
    group of any size is spread over many tasks."""
    values = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.asc_nulls_first(c) for c in (*keys, value)]
    placed = running_totals(values.withColumn("__end", F.col("__n")), order, ["__end"]).withColumn("__start", F.col("__end") - F.col("__n"))
    groups = placed.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.min("__start").alias("__first"), F.max("__end").alias("__last"))
    same = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    rows = F.col("__last") - F.col("__first")

    def at(rank):
        place = F.col("__first") + F.floor(rank / 2)
        return F.max(F.when((F.col("__start") <= place) & (place < F.col("__end")), F.col(value)))

    return (placed.join(groups, same).groupBy(*keys)
            .agg(((at(rows - 1) + at(rows)) / 2).alias(name), F.max(rows).alias(count)))


def top_positions(df: DataFrame, order_cols: list, limit: int, name: str = "position") -> DataFrame:
    """The first ``limit`` rows by ``order_cols`` with ``name`` = 1..limit.  The limit is
    taken map-side first (top-k), so the numbering window sees at most ``limit`` rows."""
    top = df.orderBy(*order_cols).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))
