"""Per-key current-state tables kept up to date by idempotent upserts.

A state table is dealt to a fixed number of parts by a hash of its key.  An upsert reads and
rewrites only the parts that hold keys of the batch, into folders of its own, and then adds a
small version file that names every part's current folder and carries the batch id.  A batch that
already has a version is skipped, so reruns change nothing; what a stopped attempt wrote is never
named, so nobody reads it.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import list_names, read_text, write_text

PART_COLUMN = "part"
DEFAULT_PARTS = 16


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_names(spark, f"{path}/versions") if name[:1].isdigit()]


def _read_parts(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/parts/{folder}" for folder in folders])


def _current(spark: SparkSession, path: str) -> dict | None:
    """Number of parts and folder of each part in the newest version."""
    versions = _versions(spark, path)
    return json.loads(read_text(spark, f"{path}/versions/{versions[-1]}")) if versions else None


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    current = _current(spark, path)
    return current and _read_parts(spark, path, list(current["folders"].values()), schema)


def upsert_state(spark: SparkSession, path: str, batch: DataFrame, batch_id: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], schema: T.StructType,
                 key: str = "order_id", parts: int = DEFAULT_PARTS) -> DataFrame:
    """Fold ``batch`` into the state at ``path`` once per ``batch_id``; returns the state.

    ``parts`` counts for the first version only.  A part should hold what a few tasks can rewrite.
    """
    if "/" in batch_id:
        raise ValueError("batch_id may not contain '/'")
    versions = _versions(spark, path)
    if any(name.partition("-")[2] == batch_id for name in versions):
        return read_state(spark, path, schema)
    current = _current(spark, path) or {"parts": parts, "folders": {}}
    part = F.pmod(F.xxhash64(key), F.lit(current["parts"]))
    touched = batch.select(part).distinct().collect() if current["folders"] else []
    old = [folder for row in touched if (folder := current["folders"].get(str(row[0])))]
    merged = merge(_read_parts(spark, path, old, schema) if old else None, batch)
    attempt = uuid.uuid4().hex
    (merged.select(*schema.names, part.alias(PART_COLUMN)).hint("rebalance", PART_COLUMN)
     .write.partitionBy(PART_COLUMN).parquet(f"{path}/parts/{attempt}"))
    written = [name for name in list_names(spark, f"{path}/parts/{attempt}") if name.startswith(f"{PART_COLUMN}=")]
    current["folders"] |= {name.partition("=")[2]: f"{attempt}/{name}" for name in written}
    number = int(versions[-1].partition("-")[0]) + 1 if versions else 1
    write_text(spark, f"{path}/versions/{number:010d}-{batch_id}", json.dumps(current))
    return read_state(spark, path, schema)
