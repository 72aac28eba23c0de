"""Streaming jobs run until they have caught up with their input, for the input tables
under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import PREDICTION_RESULT
from ..session import workspace
from ..sources import logs
from ..sources.tables import read_table, table_path
from ..streaming.feedback_intake import run_feedback_intake
from ..streaming.request_scoring import run_request_scoring
from ..streaming.risk_counts import read_risk_counts, update_risk_counts


def stream_risk_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running flagged counts per risk level over the prediction log read as a stream."""
    ws = workspace(spark, "risk_counts")
    update_risk_counts(spark, table_path(base, "predictions"), f"{ws}/counts", f"{ws}/checkpoint")
    return read_risk_counts(spark, f"{ws}/counts")


def stream_feedback_intake(spark: SparkSession, base: str) -> DataFrame:
    """The feedback log after reading the submitted verdicts as a stream."""
    ws = workspace(spark, "feedback_stream")
    run_feedback_intake(spark, table_path(base, "feedback_requests"), f"{ws}/feedback", f"{ws}/quarantine",
                        f"{ws}/checkpoint")
    return logs.read_feedback_log(spark, f"{ws}/feedback")


def score_request_stream(spark: SparkSession, base: str) -> DataFrame:
    """Prediction results of the scoring requests read as a stream and scored with the
    saved model; the unrounded predictions go to the prediction log."""
    from .modeling import saved_model
    model = saved_model(spark, base)
    ws = workspace(spark, "request_stream")
    run_request_scoring(spark, model, table_path(base, "order_requests"), read_table(spark, base, "department_risk"),
                        read_table(spark, base, "category_baselines"), f"{ws}/predictions", f"{ws}/results",
                        f"{ws}/rejects", f"{ws}/checkpoint")
    return logs.read_log(spark, f"{ws}/results", PREDICTION_RESULT)
