"""Reviewer verdicts as a stream: validate each micro-batch, append valid verdicts to the
feedback log and rejected ones to the quarantine.  Late verdicts are appended like any
other; nothing is dropped for lateness and there is no state beyond the stream offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.feedback import validate_feedback
from ..schemas import FEEDBACK_REQUESTS
from ..sources import logs
from . import file_stream, run_until_caught_up, stream_identity


def run_feedback_intake(spark: SparkSession, source: str, log_path: str, quarantine_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, FEEDBACK_REQUESTS, max_files_per_trigger)

    identity = stream_identity(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, rejected = validate_feedback(batch)
        logs.append_feedback(valid, log_path, f"{identity}-{batch_id}")
        logs.append_quarantine(rejected, quarantine_path, f"{identity}-{batch_id}")
        batch.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
