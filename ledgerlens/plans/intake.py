"""Intake jobs: typing the order export, scoring requests and reviewer verdicts, keeping the
append-only logs and the per-order current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import feedback, features, monitoring, predictions, requests, scaler
from ..operators.state import upsert_state
from ..schemas import PREDICTIONS
from ..session import workspace
from ..sources import logs, orders as order_source
from ..sources.tables import read_table, scan_log, table_path

PREDICTION_STATE = T.StructType(list(PREDICTIONS.fields) + [T.StructField("times_scored", T.LongType())])
VERDICT_STATE = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("reviewer_note", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("verdicts", T.LongType())])


# ---------------------------------------------------------------- orders

def load_purchase_orders(spark: SparkSession, base: str) -> DataFrame:
    """Type the raw export strictly, quarantine rows that fail, replace the order table,
    and return the order table as stored."""
    ws = workspace(spark, "orders")
    return order_source.load_orders(spark, table_path(base, "purchase_orders"),
                                    f"{ws}/orders", f"{ws}/orders_quarantine")


def export_orders_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the typed orders as CSV (twice, the second replacing the first) and return
    the rows read back with the declared schema."""
    typed, _ = order_source.type_orders(order_source.read_raw_orders(spark, table_path(base, "purchase_orders")))
    path = f"{workspace(spark, 'export')}/orders_csv"
    order_source.write_orders_csv(typed, path)
    order_source.write_orders_csv(typed, path)
    return order_source.read_orders_csv(spark, path)


# ---------------------------------------------------------------- scoring requests

def parse_order_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every scoring request typed, or rejected with a reason."""
    parsed = requests.parse_order_requests(read_table(spark, base, "order_requests"))
    return parsed.select(*requests.PARSED_COLUMNS)


def request_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected requests per source and reason."""
    return requests.request_rejects_by_reason(requests.parse_order_requests(read_table(spark, base, "order_requests")))


def _serving_inputs(spark, base):
    orders = read_table(spark, base, "purchase_orders")
    valid = requests.valid_requests(requests.parse_order_requests(read_table(spark, base, "order_requests")))
    return orders, valid


def request_features(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serving feature vectors of valid requests with fixed category baselines, with the request
    columns named in ``keep``."""
    orders, valid = _serving_inputs(spark, base)
    baselines = read_table(spark, base, "category_baselines").select(
        "category", F.col("baseline_amount").alias("baseline"))
    return features.request_features(valid, features.label_vocabulary(orders),
                                     read_table(spark, base, "department_risk"), baselines, keep=keep)


def feature_drift_by_week(spark: SparkSession, base: str) -> DataFrame:
    """How far each week's requests have moved from the orders the model is trained on."""
    fitted = scaler.fit_scaler(features.training_features(read_table(spark, base, "purchase_orders")))
    return monitoring.feature_drift_by_week(request_features(spark, base, keep=("received_at",)), fitted)


def request_features_fitted(spark: SparkSession, base: str) -> DataFrame:
    """Serving feature vectors with fitted category means and real vendor counts."""
    orders, valid = _serving_inputs(spark, base)
    stats = features.fit_feature_stats(orders)
    baselines = stats.category_means.select("category", F.col("mean_amount").alias("baseline"))
    # Finding the vendors of requests may read these several times, and parsing them takes long.
    valid = valid.checkpoint(eager=True)
    return features.request_features(valid, stats.vocabulary, read_table(spark, base, "department_risk"),
                                     baselines, vendor_counts=features.vendor_counts(orders))


# ---------------------------------------------------------------- prediction log

def scan_predictions_log(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log with its declared schema (empty if it does not exist)."""
    return scan_log(spark, table_path(base, "predictions"), PREDICTIONS)


def append_predictions_log(spark: SparkSession, base: str) -> DataFrame:
    """Append the logged predictions as one batch to a new day-partitioned log, repeat the
    append with the same batch id (a restart, which adds nothing), and read the log back."""
    path = f"{workspace(spark, 'prediction_log')}/predictions"
    batch = read_table(spark, base, "predictions")
    logs.append_predictions(batch, path, "batch-1")
    logs.append_predictions(batch, path, "batch-1")
    return logs.read_predictions_log(spark, path, with_day=True)


def latest_prediction_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the prediction log into a per-order current table (a rerun of the same batch
    changes nothing) and return the table."""
    path = f"{workspace(spark, 'prediction_state')}/current"
    batch = read_table(spark, base, "predictions")
    upsert_state(spark, path, batch, "log", predictions.merge_prediction_state, PREDICTION_STATE)
    return upsert_state(spark, path, batch, "log", predictions.merge_prediction_state, PREDICTION_STATE)


# ---------------------------------------------------------------- feedback

def _feedback_log(spark, base):
    """Validate the submitted verdicts into a new feedback log; returns (path, rejected path)."""
    ws = workspace(spark, "feedback")
    valid, rejected = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    logs.append_feedback(valid, f"{ws}/feedback", "intake-1")
    logs.append_quarantine(rejected, f"{ws}/feedback_quarantine", "intake-1")
    return f"{ws}/feedback"


def record_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Validate verdicts, append valid ones to the feedback log (once, even when rerun),
    quarantine the rest, and return the log."""
    path = _feedback_log(spark, base)
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    logs.append_feedback(valid, path, "intake-1")
    return logs.read_feedback_log(spark, path)


def feedback_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts waiting for the next retraining, with the status message."""
    return feedback.feedback_backlog(spark, _feedback_log(spark, base))


def latest_feedback_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the valid verdicts into a per-order current-verdict table and return it."""
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    path = f"{workspace(spark, 'verdict_state')}/current"
    upsert_state(spark, path, valid, "intake", feedback.merge_verdict_state, VERDICT_STATE)
    return upsert_state(spark, path, valid, "intake", feedback.merge_verdict_state, VERDICT_STATE)


def feedback_outcomes_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed, confirmed, dismissed and unreviewed flagged orders per risk level."""
    latest = predictions.latest_prediction_per_order(read_table(spark, base, "predictions"))
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    return feedback.feedback_outcomes_by_level(latest, feedback.latest_feedback_per_order(valid))


def unreviewed_flagged_orders(spark: SparkSession, base: str) -> DataFrame:
    """The review queue: flagged orders without a verdict, most anomalous first."""
    latest = predictions.latest_prediction_per_order(read_table(spark, base, "predictions"))
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    return feedback.unreviewed_flagged_orders(latest, valid)


def similar_reviewed_orders(spark: SparkSession, base: str) -> DataFrame:
    """For every order in the review queue the five most similar reviewed ones, with verdict and note."""
    latest = predictions.latest_prediction_per_order(read_table(spark, base, "predictions"))
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    feats = features.training_features(read_table(spark, base, "purchase_orders")).checkpoint(eager=True)
    means, scales = scaler.scaler_params(scaler.fit_scaler(feats))
    return feedback.similar_reviewed_orders(latest, valid, scaler.standardize(feats, means, scales))
