"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, workspace
from ..sources.tables import table_path

BROADCAST_ROWS = 200_000


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, which survives lost
    executors; Spark removes the files when the result is no longer referenced."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared checkpoint folder.  Unlike :func:`cut`
    this runs a last Python step once only, and later reads take just the columns they need."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, already computed, marked for broadcast if it has at most ``max_rows`` rows of a
    few numbers each; a larger one takes an ordinary shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows of a label table, the same ones for the same table: those whose
    hashed key comes first."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
