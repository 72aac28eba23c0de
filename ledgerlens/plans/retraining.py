"""Retraining on reviewers' verdicts: the detector is fitted anew and takes the place of the one
that scoring jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, feedback
from ..sources.reports import read_report, write_report
from ..sources.tables import read_table
from . import detector
from .modeling import model_registry, publish_model


def retrain_with_feedback(spark: SparkSession, base: str, registry: str | None = None) -> DataFrame:
    """Train the detector on all orders with what reviewers have found since, judge it by the
    corrected labels, make it the model that scoring uses, and return the written report.

    An order's current verdict replaces its label, and orders confirmed as fraud no longer serve
    as examples of normal spending.  ``registry`` is the model registry to publish to, by default
    that of the order table.
    """
    registry = registry or model_registry(spark, base)
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    run = detector.train(read_table(spark, base, "purchase_orders"), verdicts=feedback.latest_feedback_per_order(valid))
    publish_model(spark, run.model, registry)
    # One row each.
    report = valid.agg(F.count(F.lit(1)).alias("feedback_count")).crossJoin(evaluation.retraining_report(run.scored))
    write_report(report, f"{registry}/retraining_report")
    return read_report(spark, f"{registry}/retraining_report", report.schema)
