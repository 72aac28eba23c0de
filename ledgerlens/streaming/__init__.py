"""Structured Streaming jobs.  Each reads its input folder as a file stream, keeps its
progress (and any aggregation state) in a checkpoint under the shared checkpoint folder,
and writes through ``foreachBatch`` with the micro-batch id as the append's batch id, so a
restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from ..sources.files import is_file, path_exists, read_text, write_text

FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a table's folder, a pattern of folders, or a single
    file, which Spark can watch only through the folder it lies in.  A backlog is read in batches
    of at most ``max_files_per_trigger`` files."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if is_file(spark, source):
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream whose progress is kept at ``checkpoint``.  It stays the same when the
    stream restarts, and differs for every other stream that writes to the same log."""
    path = f"{checkpoint.rstrip('/')}/stream_identity"
    if not path_exists(spark, path):
        write_text(spark, path, uuid.uuid4().hex)
    return read_text(spark, path)


def stop_between_batches(query, poll_seconds: float = 0.2) -> None:
    """Stop a running stream once it has finished the micro-batch it is working on."""
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(poll_seconds)
    query.stop()


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available now and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
