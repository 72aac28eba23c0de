"""Lookups joined onto large tables without skew.

Two rules hold throughout the package:

* A table is broadcast only after its size has been checked against a hard bound.
  :func:`attach_lookup` joins a larger one by a shuffle; :func:`collect_bounded` and
  :func:`bounded_broadcast` are for tables whose size is bounded by their meaning.
* A per-key statistic whose table grows with the data (one row per vendor, say) is, once
  it is too large for that, attached with :func:`split_lookup_join`: the heaviest keys, a bounded top-k, are
  served by a broadcast join, so that their rows stay where they are; only rows of the many
  light keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_MAX_LOOKUP_ROWS = 100_000
DEFAULT_HOT_KEYS = 10_000


class LookupTooLarge(RuntimeError):
    """A table expected to be model-sized exceeded its bound."""


def collect_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS, what: str = "lookup") -> list[Row]:
    """Collect ``df`` to the driver, failing instead of collecting more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS, what: str = "lookup") -> DataFrame:
    """A broadcast copy of ``df`` after checking it holds at most ``max_rows`` rows."""
    rows = collect_bounded(df, max_rows, what)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def attach_lookup(left: DataFrame, right: DataFrame, key: str,
                  max_rows: int = DEFAULT_MAX_LOOKUP_ROWS, **split) -> DataFrame:
    """Left-join ``right`` (unique on ``key``) onto every row of ``left``, at any size of both.

    ``right`` should be stored or checkpointed: up to ``max_rows`` rows it is broadcast, and a
    larger one is joined by :func:`split_lookup_join` with the settings ``split``.
    """
    if right.limit(max_rows + 1).count() > max_rows:
        return split_lookup_join(left, right, key, **split)
    values = [c for c in right.columns if c != key]
    return left.join(F.broadcast(right), key, "left").select(*left.columns, *values)


def heaviest_keys(df: DataFrame, key: str, number: int) -> DataFrame:
    """The ``number`` non-null values of ``key`` with the most rows."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
            .orderBy(F.desc("__rows")).limit(number).select(key))


def split_lookup_join(left: DataFrame, right: DataFrame, key: str, weight: str | None = None,
                      hot_keys: int = DEFAULT_HOT_KEYS, hot: DataFrame | None = None) -> DataFrame:
    """Left-join ``right`` (unique on ``key``) onto every row of ``left``.

    ``hot`` is a bounded table of the heaviest keys with ``right``'s columns; by default
    the ``hot_keys`` rows of ``right`` with the largest ``weight`` or, without a weight, those
    of the keys that ``left`` holds most often.  Rows of ``left``
    with a hot key get their values from a broadcast of ``hot``, and those with a null key need
    none.  Only the rest meets ``right`` in a shuffle join, where no key is heavy.

    ``left`` is read once for each of the two parts, so it should be stored where it is costly.
    """
    checkpoint_root(left.sparkSession)
    if hot is None:
        hot = (right.orderBy(F.desc(weight)).limit(hot_keys) if weight else
               right.join(F.broadcast(heaviest_keys(left, key, hot_keys)), key, "left_semi"))
    # Stored, so that both parts agree on which of equally heavy keys are hot.
    hot = hot.select(right.columns).checkpoint(eager=True)
    columns = left.columns + [c for c in right.columns if c != key]
    here = (left.join(F.broadcast(hot.withColumn("__hot", F.lit(True))), key, "left")
            .filter(F.col("__hot").isNotNull() | F.col(key).isNull()).select(columns))
    cold = left.filter(F.col(key).isNotNull()).join(F.broadcast(hot.select(key)), key, "left_anti")
    return here.union(cold.join(right, key, "left").select(columns))


def attach_key_counts(df: DataFrame, key: str, out_col: str, hot_keys: int = DEFAULT_HOT_KEYS,
                      max_rows: int = 0) -> DataFrame:
    """Attach to every row the number of rows of ``df`` with the same non-null ``key``.

    The count is a partial-then-final aggregation, so a key holding a third of all
    rows is combined map-side; the counts are attached with :func:`split_lookup_join`.
    Counts of up to ``max_rows`` keys are broadcast instead, so that ``df`` stays where it is.
    A null key gets a null count.
    """
    checkpoint_root(df.sparkSession)
    counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(out_col))).checkpoint(eager=True)
    return attach_lookup(df, counts, key, max_rows, weight=out_col, hot_keys=hot_keys)
