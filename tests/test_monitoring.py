"""Monitoring reports on small tables made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.operators import monitoring
from ledgerlens.operators.feedback import validate_feedback
from ledgerlens.operators.ordering import grouped_medians
from ledgerlens.schemas import FEEDBACK_REQUESTS, PREDICTIONS, RAW_ORDERS

MONDAY = dt.datetime(2026, 1, 5)
WEEK = dt.date(2026, 1, 5)


def _orders(spark, *rows):
    """Order rows from order_id, vendor, category, amount, created_at and approver."""
    return spark.createDataFrame([(order, vendor, "IT", category, amount, created, None, approver, 4, 0.3, 0, "none")
                                  for order, vendor, category, amount, created, approver in rows], RAW_ORDERS)


def _predictions(spark, *rows):
    """Logged rows from order_id, flag, score, level and hours after a Monday."""
    return spark.createDataFrame([(*row[:4], MONDAY + dt.timedelta(hours=row[4])) for row in rows], PREDICTIONS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_medians_of_groups(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", None), ("b", 2.0), ("b", 2.0), ("b", 2.0), ("b", 9.0), (None, 5.0), (None, 7.0), ("c", None)]
    rows += [("d", float(i % 10)) for i in range(1000)]
    found = grouped_medians(spark.createDataFrame(rows, "k string, x double").repartition(5), ["k"], "x")
    assert _rows(found) == sorted([("a", 2.0, 2), ("b", 2.0, 4), (None, 6.0, 2), ("d", 4.5, 1000)], key=repr)


def test_duplicate_payments(spark):
    orders = _orders(
        spark, ("PO-2", " Acme ", "Travel", 10.0, "2025-01-02 00:00:00", "A"), ("PO-1", "ACME", "Travel", 10.0, "2025-01-03 00:00:00", "A"),
        ("PO-1", "acme", "Travel", 10.0, "bad", "A"), ("PO-3", "acme", "Travel", 10.0, None, "A"), ("PO-4", "acme", "Travel", 11.0, None, "A"),
        ("PO-4", "acme", "Travel", 11.0, None, "A"), ("PO-5", None, "Travel", 10.0, None, "A"), ("PO-6", "Ácme", "Travel", 10.0, None, "A"))
    assert [(r["order_id"], r["orders"], r["position"]) for r in monitoring.possible_duplicate_payments(orders).orderBy("position").collect()] \
        == [("PO-2", 3, 1), ("PO-1", 3, 2), ("PO-3", 3, 3)]


def test_one_large_group_of_duplicates_is_numbered_by_several_tasks(spark):
    orders = _orders(spark, *[(f"PO-{i:05d}", "V", "Travel", 9999.99, f"2025-01-01 {i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d}", "A")
                              for i in range(3000)])
    found = monitoring.possible_duplicate_payments(orders).collect()
    assert {r["order_id"]: r["position"] for r in found} == {f"PO-{i:05d}": i + 1 for i in range(3000)}


def test_inflated_invoices(spark):
    usual = [(f"PO-{i}", "Acme", "Travel", 100.0 + i, None, "A") for i in range(5)]
    orders = _orders(spark, *usual, ("PO-8", " ACME", "Travel", 410.0, None, "A"), ("PO-8", "acme", "Travel", 410.0, None, "A"),
                     ("PO-8", "acme", "Travel", 405.0, None, "A"), ("PO-9", "New", "Travel", 420.0, None, "A"),
                     ("PO-10", "New", "Software", 420.0, None, "A"), ("PO-11", "Acme", "Travel", float("inf"), None, "A"),
                     ("PO-12", "Acme", "Travel", -5.0, None, "A"))
    # Acme's seven bills have the median 103, all eight in the category 103.5.
    assert _rows(monitoring.inflated_invoices(orders).select("order_id", "vendor", "amount", "usual_amount")) \
        == [("PO-9", "new", 420.0, 103.5)]
    assert monitoring.inflated_invoices(orders, times=3.9).count() == 3


def test_split_purchases(spark):
    day = "2025-01-01 23:00:00"
    orders = _orders(
        spark, ("PO-1", "Acme", "Travel", 60.0, day, "A"), ("PO-1", "Acme", "Travel", 60.0, day, "A"),
        ("PO-2", "acme ", "Travel", 50.25, "2025-01-02 22:59:59", "A"), ("PO-3", "acme", "Travel", 49.0, "2025-01-02 23:00:00", "A"),
        ("PO-4", "acme", "Travel", 70.0, "2025-01-02 22:00:00", "B"), ("PO-5", "acme", "Travel", 101.0, "2025-01-02 22:00:00", "A"),
        ("PO-6", "acme", "Travel", 2.0, "2025-01-02 23:00:00", "A"), ("PO-7", "acme", "Other", 90.0, day, "A"))
    limits = spark.createDataFrame([("Travel", 10.0, 100.0, 55.0)],
                                   "category string, low_amount double, high_amount double, baseline_amount double")
    found = monitoring.split_purchases(orders, limits)
    assert _rows(found.select("order_id", "orders", "total")) == [("PO-2", 2, 110.25), ("PO-3", 3, 101.25), ("PO-6", 3, 101.25)]


def test_review_turnaround(spark):
    predictions = _predictions(
        spark, ("PO-1", 1, -0.2, "Critical", 10), ("PO-1", 1, -0.1, "High", 1), ("PO-1", 0, 0.1, "Low", 0), ("PO-2", 1, -0.1, "High", 2),
        ("PO-3", 1, -0.1, "High", 3), ("PO-4", 1, -0.1, None, 3), ("PO-5", 0, 0.1, "Low", 3), ("PO-6", 1, -0.1, "High", 200))
    verdicts = [("PO-1", "true_fraud", 0), ("PO-1", "false_positive", 3), ("PO-1", "true_fraud", 9), ("PO-2", "true_fraud", 7),
                ("PO-3", "maybe", 4), ("PO-5", "true_fraud", 4), ("PO-6", "true_fraud", 200)]
    valid, _ = validate_feedback(spark.createDataFrame(
        [(order, label, None, MONDAY + dt.timedelta(hours=h)) for order, label, h in verdicts], FEEDBACK_REQUESTS))
    assert _rows(monitoring.review_turnaround(predictions, valid)) == sorted([
        (WEEK, "High", 3, 2, 1, 3.5), (WEEK, None, 1, 0, 1, None), (WEEK + dt.timedelta(days=7), "High", 1, 1, 0, 0.0)], key=repr)


def test_vendor_risk_timeline(spark):
    orders = _orders(spark, ("PO-1", "B", "Travel", 1.0, None, "A"), ("PO-1", "A", "Travel", 1.0, None, "A"), ("PO-2", "B", "Travel", 1.0, None, "A"))
    predictions = _predictions(spark, ("PO-1", 1, -0.1, "High", 0), ("PO-1", 1, -0.1, "High", 5), ("PO-2", 0, 0.1, "Low", 167),
                               ("PO-2", 1, -0.1, "High", 168), ("PO-x", None, None, None, 1))
    assert _rows(monitoring.vendor_risk_timeline(predictions, orders).select("vendor", "week", "predictions", "flagged", "flagged_orders")) \
        == sorted([("A", WEEK, 2, 2, 1), ("B", WEEK, 1, 0, 0), ("B", WEEK + dt.timedelta(days=7), 1, 1, 1), (None, WEEK, 1, 0, 0)], key=repr)


def test_anomaly_score_distribution(spark):
    predictions = _predictions(spark, ("a", 1, -0.105, "High", 0), ("b", 1, -0.101, "High", 1), ("c", 0, 0.0, "Low", 2), ("d", None, None, None, 3),
                               ("e", 0, 0.015, "Low", 4), ("f", 0, float("inf"), "Low", 4))
    found = monitoring.anomaly_score_distribution(predictions).select("week", "flagged", "bin", "count", "share")
    assert _rows(found) == sorted([(WEEK, True, -11, 2, 0.5), (WEEK, False, 0, 1, 0.25), (WEEK, False, 1, 1, 0.25)], key=repr)


def test_feature_drift(spark):
    from ledgerlens.schemas import FEATURE_NAMES
    served = spark.createDataFrame([(MONDAY, *[float(i)] * 9) for i in (1, 3)] + [(MONDAY + dt.timedelta(days=7), *[4.0] * 9)],
                                   "received_at timestamp_ntz, " + ", ".join(f"{name} double" for name in FEATURE_NAMES))
    scaler = spark.createDataFrame([(name, i, 1.0, 2.0) for i, name in enumerate(FEATURE_NAMES)], "feature string, position int, mean double, scale double")
    found = monitoring.feature_drift_by_week(served, scaler).filter("feature = 'amount'")
    assert _rows(found.select("week", "requests", "serving_mean", "shift")) \
        == sorted([(WEEK, 2, 2.0, 0.5), (WEEK + dt.timedelta(days=7), 1, 4.0, 1.5)], key=repr)
