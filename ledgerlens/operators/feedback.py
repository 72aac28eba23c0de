"""Reviewer verdicts: validation, the per-order current verdict, the retraining backlog,
outcomes per risk level and the review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEEDBACK_LABELS
from ..sources.logs import log_exists, read_feedback_log
from .neighbours import nearest_points
from .ordering import global_positions
from .predictions import _micros

VERDICT_COLUMNS = ["order_id", "label", "reviewer_note", "timestamp"]


def _valid_condition():
    return F.col("order_id").isNotNull() & F.col("label").isin(*FEEDBACK_LABELS)


def validate_feedback(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submitted verdicts into valid log rows and rejected rows with a reason.

    Valid: order_id present and label exactly one of the accepted labels (case and blanks
    matter).  A null note becomes empty text; timestamp is the submission time.
    """
    valid_cond = F.coalesce(_valid_condition(), F.lit(False))
    valid = requests.filter(valid_cond).select(
        "order_id", "label", F.coalesce(F.col("reviewer_note"), F.lit("")).alias("reviewer_note"),
        F.col("submitted_at").alias("timestamp"))
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
              .when(F.col("label").isNull(), F.lit("missing label"))
              .otherwise(F.lit("invalid label")))
    rejected = requests.filter(~valid_cond).select("*", reason.alias("reject_reason"))
    return valid, rejected


def verdict_key():
    """Current verdict ordering: latest timestamp, then 'true_fraud', then the
    alphabetically first note."""
    return F.struct(-_micros("timestamp"), (F.col("label") != F.lit("true_fraud")), F.col("reviewer_note"))


def merge_verdict_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*VERDICT_COLUMNS, F.lit(1).cast("bigint").alias("verdicts"))
    if state is not None:
        rows = rows.unionByName(state.select(*VERDICT_COLUMNS, "verdicts"))
    cur = F.min_by(F.struct("label", "reviewer_note", "timestamp"), verdict_key())
    merged = rows.groupBy("order_id").agg(cur.alias("__cur"), F.sum("verdicts").alias("verdicts"))
    return merged.select("order_id", "__cur.label", "__cur.reviewer_note", "__cur.timestamp", "verdicts")


def latest_feedback_per_order(valid: DataFrame) -> DataFrame:
    return merge_verdict_state(None, valid)


GIVEN_LABEL = "given_label"
CONFIRMED_FRAUD = "confirmed_fraud"


def correct_labels(orders: DataFrame, current_verdicts: DataFrame) -> DataFrame:
    """``orders`` with ``is_anomaly`` as reviewers see it: 1 for an order whose current verdict is
    fraud, 0 for a false positive, else as given.  Adds the label that was given and whether fraud
    is confirmed."""
    verdicts = current_verdicts.select("order_id", (F.col("label") == "true_fraud").alias(CONFIRMED_FRAUD))
    given = F.col("is_anomaly")
    return (orders.join(verdicts, "order_id", "left")
            .withColumns({GIVEN_LABEL: given, "is_anomaly": F.coalesce(F.col(CONFIRMED_FRAUD).cast("int"), given),
                          CONFIRMED_FRAUD: F.coalesce(CONFIRMED_FRAUD, F.lit(False))}))


def feedback_backlog(spark: SparkSession, log_path: str) -> DataFrame:
    """Verdicts waiting for the next retraining, with the retrain status message."""
    schema = "status string, feedback_count bigint"
    if not log_exists(spark, log_path):
        return spark.createDataFrame([("no feedback yet", 0)], schema)
    log = read_feedback_log(spark, log_path)
    return log.agg(F.lit("retraining scheduled").alias("status"),
                   F.count(F.lit(1)).alias("feedback_count"))


def feedback_outcomes_by_level(latest_predictions: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Per risk level of currently flagged orders: reviewed, confirmed, dismissed and
    unreviewed counts.  Verdicts on orders that are not flagged are ignored."""
    flagged = latest_predictions.filter(F.col("is_anomaly") == 1).select("order_id", "risk_level")
    verdicts = latest_verdicts.select("order_id", F.col("label").alias("__label"))
    joined = flagged.join(verdicts, "order_id", "left")
    out = joined.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("flagged_orders"),
        F.count("__label").alias("reviewed"),
        F.count_if(F.col("__label") == "true_fraud").alias("true_fraud"),
        F.count_if(F.col("__label") == "false_positive").alias("false_positive"))
    return out.select("risk_level", "flagged_orders", "reviewed", "true_fraud", "false_positive",
                      (F.col("flagged_orders") - F.col("reviewed")).alias("unreviewed"),
                      F.try_divide(F.col("true_fraud").cast("double"), F.col("reviewed")).alias("confirmed_rate"))


def _awaiting_review(latest_predictions: DataFrame, valid_verdicts: DataFrame) -> DataFrame:
    flagged = latest_predictions.filter(F.col("is_anomaly") == 1).select(
        "order_id", "anomaly_score", "risk_level", "timestamp")
    return flagged.join(valid_verdicts.select("order_id"), "order_id", "left_anti")


def similar_reviewed_orders(latest_predictions: DataFrame, valid_verdicts: DataFrame, scaled: DataFrame,
                            number: int = 5) -> DataFrame:
    """For every flagged order without a verdict the ``number`` reviewed orders most like it, with
    their current verdicts and notes.

    ``scaled`` holds the standardised features of order rows; an order with several rows stands at
    the first in ascending order, and one without complete features is left out.
    """
    points = scaled.filter(F.col("scaled").isNotNull()).groupBy("order_id").agg(F.min("scaled").alias("point"))
    verdicts = latest_feedback_per_order(valid_verdicts).select(F.col("order_id").alias("similar_order_id"), "label", "reviewer_note")

    def placed(orders):
        return points.join(orders, "order_id", "left_semi").select(F.col("order_id").alias("id"), "point")

    found = nearest_points(placed(_awaiting_review(latest_predictions, valid_verdicts)), placed(valid_verdicts), number)
    return (found.withColumnsRenamed({"query_id": "order_id", "id": "similar_order_id"}).join(verdicts, "similar_order_id")
            .select("order_id", "rank", "similar_order_id", "distance", "label", "reviewer_note"))


def unreviewed_flagged_orders(latest_predictions: DataFrame, valid_verdicts: DataFrame) -> DataFrame:
    """Currently flagged orders without any valid verdict, numbered from the most anomalous."""
    queue = _awaiting_review(latest_predictions, valid_verdicts)
    ranked = global_positions(queue, [F.asc_nulls_last("anomaly_score"), F.asc("order_id")])
    return ranked.select("position", "order_id", "anomaly_score", "risk_level", "timestamp")
