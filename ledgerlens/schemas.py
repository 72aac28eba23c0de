"""Declared schemas, feature order and the fixed parameters of the detector."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine model features, in the fixed order the scaler, forest and explanations use.
FEATURE_NAMES = [
    "amount",
    "amount_to_category_ratio",
    "vendor_frequency",
    "vendor_is_rare",
    "approval_lag_hours",
    "approved_on_weekend",
    "department_risk_score",
    "dept_encoded",
    "cat_encoded",
]

# Serving defaults: risk weight of an unknown department, baseline of an unknown
# category, vendor frequency assumed when a request omits it, and the rarity cut.
DEFAULT_DEPARTMENT_RISK = 0.3
DEFAULT_CATEGORY_BASELINE = 10000.0
DEFAULT_VENDOR_FREQUENCY = 10
RARE_VENDOR_THRESHOLD = 5
UNSEEN_LABEL_CODE = 0

# Risk cut points on the anomaly score (strictly below each cut).
RISK_CUTS = ((-0.15, "Critical"), (-0.10, "High"), (-0.05, "Medium"))
RISK_LEVEL_DEFAULT = "Low"

# Reviewer advice per risk level, as shown next to a scored order.
REVIEW_ACTIONS = {
    "Critical": "Immediate review required. High probability of fraudulent activity.",
    "High": "Elevated risk detected. Flag for senior auditor review.",
    "Medium": "Moderate anomaly signals. Routine audit recommended.",
    "Low": "Minor anomaly. Likely a false positive. Log and monitor.",
}

# Reviewer verdict labels accepted into the feedback log.
FEEDBACK_LABELS = ("true_fraud", "false_positive")

# Direction texts for a signed attribution.
DIRECTION_UP = "increases anomaly score"
DIRECTION_DOWN = "decreases anomaly score"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ORDER_COLUMNS = [
    "order_id", "vendor", "department", "category", "amount", "created_at", "approved_at",
    "approver", "approval_lag_hours", "department_risk_score", "is_anomaly", "anomaly_reason",
]

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("approved_at", T.StringType()),
    T.StructField("approver", T.StringType()),
    T.StructField("approval_lag_hours", T.IntegerType()),
    T.StructField("department_risk_score", T.DoubleType()),
    T.StructField("is_anomaly", T.IntegerType()),
    T.StructField("anomaly_reason", T.StringType()),
])

TYPED_ORDERS = T.StructType([
    f if f.name not in ("created_at", "approved_at") else T.StructField(f.name, T.TimestampNTZType())
    for f in RAW_ORDERS.fields
])

PREDICTIONS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("is_anomaly", T.IntegerType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

FEEDBACK_REQUESTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer_note", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

FEEDBACK = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer_note", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

EXPLANATIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("explained_at", T.TimestampNTZType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("shap_values", T.ArrayType(T.DoubleType())),
])

DEPARTMENT_RISK = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
])

CATEGORY_BASELINES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("low_amount", T.DoubleType()),
    T.StructField("high_amount", T.DoubleType()),
    T.StructField("baseline_amount", T.DoubleType()),
])

REASON = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("contribution", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])
REASONS = T.ArrayType(REASON)

PREDICTION_RESULT = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("is_anomaly", T.IntegerType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("shap_reasons", REASONS),
    T.StructField("timestamp", T.TimestampNTZType()),
])

FOREST_NODES = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("cover", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "purchase_orders": RAW_ORDERS,
    "predictions": PREDICTIONS,
    "order_requests": ORDER_REQUESTS,
    "feedback_requests": FEEDBACK_REQUESTS,
    "order_explanations": EXPLANATIONS,
    "department_risk": DEPARTMENT_RISK,
    "category_baselines": CATEGORY_BASELINES,
}
