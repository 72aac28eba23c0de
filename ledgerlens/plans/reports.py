"""Report jobs over the order table, the prediction log and stored explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (evaluation, explanations, features, feedback, monitoring, overview, predictions, quantiles,
                         scaler, vendor_names)
from ..schemas import PREDICTIONS
from ..sources.reports import read_report, write_report
from ..sources.tables import read_table, scan_log, table_path
from ..session import workspace


def _orders(spark, base):
    return read_table(spark, base, "purchase_orders")


def _preds(spark, base):
    return scan_log(spark, table_path(base, "predictions"), PREDICTIONS)


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Order amounts in 60 shared equal-width bins, split into normal and labelled anomalies."""
    return overview.amount_histogram(_orders(spark, base))


def anomaly_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Labelled anomalies per injected reason."""
    return overview.anomaly_type_counts(_orders(spark, base))


def department_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders and labelled anomalies per department."""
    return overview.department_summary(_orders(spark, base))


def vendor_anomaly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, labelled anomalies, anomaly rate and rarity per vendor."""
    return overview.vendor_anomaly_summary(_orders(spark, base))


def approver_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, labelled anomalies, weekend approvals and mean lag per approver."""
    return overview.approver_activity_summary(_orders(spark, base))


def first_labelled_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """The labelled anomaly with the smallest order number, with its reason."""
    return overview.first_labelled_anomaly(_orders(spark, base))


def overview_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Order count, labelled anomalies, anomaly percentage and logged predictions."""
    return overview.overview_metrics(_orders(spark, base), _preds(spark, base))


def category_mean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount and row count per category: the training ratio's baselines."""
    return features.category_mean_amounts(_orders(spark, base))


def vendor_frequency_features(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its vendor's order count and rarity flag."""
    orders = _orders(spark, base).select("order_id", "vendor")
    return features.vendor_frequency(orders).select("order_id", "vendor", "vendor_frequency", "vendor_is_rare")


def weekend_approval_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its strictly parsed approval time, weekday and weekend flag."""
    orders = _orders(spark, base).select("order_id", "approved_at")
    return features.weekend_approval(orders).select("order_id", "approved_at", "approval_dow", "approved_on_weekend")


def label_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Label codes of department and category values."""
    return features.label_vocabulary(_orders(spark, base))


def training_features(spark: SparkSession, base: str) -> DataFrame:
    """The nine training features of every order."""
    return features.training_features(_orders(spark, base))


def fit_feature_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of each feature over the complete training rows."""
    return scaler.fit_scaler(features.training_features(_orders(spark, base)))


def standardize_training_features(spark: SparkSession, base: str) -> DataFrame:
    """Every training row with its standardised feature vector."""
    feats = features.training_features(_orders(spark, base))
    means, scales = scaler.scaler_params(scaler.fit_scaler(feats))
    return scaler.standardize(feats, means, scales).select("order_id", "scaled", "is_anomaly")


# ---------------------------------------------------------------- prediction log

def risk_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Flagged predictions per risk level."""
    return predictions.risk_breakdown(_preds(spark, base))


def recompute_risk_levels(spark: SparkSession, base: str) -> DataFrame:
    """Flag and level recomputed from each logged score, checked against the log."""
    return predictions.recompute_risk_levels(_preds(spark, base))


def review_actions(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer advice for every flagged prediction."""
    return predictions.review_actions(_preds(spark, base))


def flagged_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Flagged predictions at risk level High."""
    return predictions.flagged_predictions(_preds(spark, base), "High")


def list_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The 50 newest flagged predictions."""
    return predictions.newest_anomalies(_preds(spark, base), 50)


def flagged_page_risk_share(spark: SparkSession, base: str) -> DataFrame:
    """Risk level shares on the page of the 200 newest flagged predictions."""
    page = predictions.newest_anomalies(_preds(spark, base), 200)
    return predictions.page_risk_share(page)


def daily_prediction_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, flagged rows and distinct orders per day of the prediction log."""
    return predictions.daily_prediction_counts(_preds(spark, base))


def score_quantile_offset(spark: SparkSession, base: str) -> DataFrame:
    """The interpolated 5% quantile of the logged scores."""
    return quantiles.quantile_offset(_preds(spark, base), "anomaly_score", 0.05)


def approx_score_offset(spark: SparkSession, base: str) -> DataFrame:
    """An approximate 5% quantile of the logged scores within a 0.01% rank error."""
    return quantiles.approx_quantile_offset(_preds(spark, base), "anomaly_score", 0.05)


# ---------------------------------------------------------------- evaluation

def _evaluated(spark, base):
    return evaluation.evaluated_orders(_orders(spark, base), _preds(spark, base))


def detection_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the logged flags against the labels."""
    return evaluation.detection_metrics(_evaluated(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class metrics with accuracy and averages."""
    return evaluation.classification_report(_evaluated(spark, base))


RUN_SUMMARY_SCHEMA = ("precision double, recall double, f1 double, total_orders bigint, "
                      "total_flagged bigint, risk_breakdown map<string,bigint>")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """The run report, written as JSON and read back."""
    from pyspark.sql.types import _parse_datatype_string
    path = workspace(spark, "run_summary")
    write_report(evaluation.run_summary(_evaluated(spark, base)), path)
    return read_report(spark, path, _parse_datatype_string(RUN_SUMMARY_SCHEMA))


def model_metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """The run report together with the latest run's global importance, as one record."""
    summary = evaluation.run_summary(_evaluated(spark, base))
    imp = explanations.importance_map(read_table(spark, base, "order_explanations"))
    left = summary.select("*", F.lit(None).cast("map<string,double>").alias("shap_importance"))
    right = imp.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in summary.schema.fields],
                       "shap_importance")
    both = left.unionByName(right)
    return both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in both.columns])


# ---------------------------------------------------------------- explanations

def global_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute attribution per run and feature, ranked."""
    return explanations.global_importance(read_table(spark, base, "order_explanations"))


def top_shap_reasons(spark: SparkSession, base: str) -> DataFrame:
    """The three strongest reasons of every stored explanation."""
    return explanations.top_shap_reasons(read_table(spark, base, "order_explanations"))


def riskiest_orders_with_reasons(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most anomalous currently flagged orders with their latest reasons."""
    latest = predictions.latest_prediction_per_order(_preds(spark, base))
    return explanations.riskiest_orders_with_reasons(latest, read_table(spark, base, "order_explanations"))


def anomaly_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Weekly histogram of logged scores, flagged and unflagged apart."""
    return monitoring.anomaly_score_distribution(_preds(spark, base))


def vendor_risk_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Logged and flagged predictions per vendor and week."""
    return monitoring.vendor_risk_timeline(_preds(spark, base), _orders(spark, base))


def possible_duplicate_payments(spark: SparkSession, base: str) -> DataFrame:
    """Different orders that bill the same amount for the same vendor."""
    return monitoring.possible_duplicate_payments(_orders(spark, base))


def precision_recall_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the orders' latest scores at every possible cut."""
    return evaluation.precision_recall_curve(predictions.latest_prediction_per_order(_preds(spark, base)),
                                             _orders(spark, base))


def inflated_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Orders that bill at least four times what their vendor usually charges in the category."""
    return monitoring.inflated_invoices(_orders(spark, base))


def split_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases split within a day into orders that are unremarkable one by one."""
    return monitoring.split_purchases(_orders(spark, base), read_table(spark, base, "category_baselines"))


def review_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """How many flagged orders reviewers have answered, and how fast, by week and risk level."""
    valid, _ = feedback.validate_feedback(read_table(spark, base, "feedback_requests"))
    return monitoring.review_turnaround(_preds(spark, base), valid)


def lookalike_vendors(spark: SparkSession, base: str) -> DataFrame:
    """Rare vendors whose names are one or two characters away from an established vendor's."""
    return vendor_names.lookalike_vendors(_orders(spark, base))
