"""Run reports stored as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .versions import current_version, new_version, publish_version


def write_report(report: DataFrame, path: str) -> None:
    """Write a (one-row) report as JSON, replacing an earlier report at ``path`` once it is complete."""
    version = new_version(path)
    report.coalesce(1).write.json(version)
    publish_version(report.sparkSession, path, version)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current report at ``path``; no row before the first one."""
    version = current_version(spark, path)
    return spark.read.schema(schema).json(version) if version else spark.createDataFrame([], schema)
