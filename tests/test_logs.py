"""Append-only logs, quarantines and per-order state tables, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.feedback import latest_feedback_per_order, merge_verdict_state, validate_feedback
from ledgerlens.operators.predictions import latest_prediction_per_order, merge_prediction_state
from ledgerlens.operators.state import upsert_state
from ledgerlens.plans.intake import PREDICTION_STATE, VERDICT_STATE
from ledgerlens.schemas import FEEDBACK_REQUESTS, PREDICTIONS
from ledgerlens.sources.tables import scan_log

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def _preds(spark):
    rows = [("PO-1", 1, -0.2, "Critical", T0), ("PO-1", 1, -0.2, "Critical", T0),
            ("PO-1", 0, 0.1, "Low", T0 + dt.timedelta(days=1)), ("PO-2", None, None, None, T0),
            ("PO-2", 1, -0.06, "Medium", T0), ("PO-3", 0, 0.3, "Low", T0 - dt.timedelta(days=2))]
    return spark.createDataFrame(rows, PREDICTIONS)


def test_missing_log_reads_empty(spark, scratch):
    df = scan_log(spark, f"{scratch}/nothing", PREDICTIONS)
    assert df.count() == 0 and df.schema == PREDICTIONS


def test_latest_prediction_state_is_split_invariant(spark, scratch):
    batch = _preds(spark)
    whole = {r["order_id"]: r.asDict() for r in latest_prediction_per_order(batch).collect()}
    assert whole["PO-1"]["anomaly_score"] == 0.1 and whole["PO-1"]["times_scored"] == 3
    assert whole["PO-2"]["anomaly_score"] == -0.06 and whole["PO-2"]["times_scored"] == 2
    path = f"{scratch}/state"
    first, second = batch.filter(F.col("order_id") != "PO-1"), batch.filter(F.col("order_id") == "PO-1")
    upsert_state(spark, path, first, "a", merge_prediction_state, PREDICTION_STATE)
    upsert_state(spark, path, second, "b", merge_prediction_state, PREDICTION_STATE)
    state = upsert_state(spark, path, second, "b", merge_prediction_state, PREDICTION_STATE)
    assert {r["order_id"]: r.asDict() for r in state.collect()} == whole


def test_feedback_validation_and_current_verdict(spark):
    # Verdicts made up for the test, with invalid labels and a missing order id.
    rows = [("PO-1", "true_fraud", None, T0), ("PO-1", "false_positive", "b", T0), ("PO-1", "TRUE_FRAUD", "x", T0),
            (None, "true_fraud", "x", T0), (" PO-2", "false_positive", "z", T0), ("PO-2", "true_fraud ", "x", T0),
            ("PO-3", None, "x", T0), ("", "false_positive", "é" * 3000, T0 + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, FEEDBACK_REQUESTS)
    valid, rejected = validate_feedback(df)
    assert valid.count() == 4 and rejected.count() == 4
    assert valid.filter(F.col("reviewer_note").isNull()).count() == 0
    current = {r["order_id"]: r for r in latest_feedback_per_order(valid).collect()}
    assert current["PO-1"]["label"] == "true_fraud" and current["PO-1"]["verdicts"] == 2
    assert set(current) == {"PO-1", " PO-2", ""}
    assert dict(rejected.groupBy("reject_reason").count().collect()) == {
        "invalid label": 2, "missing order_id": 1, "missing label": 1}


def _stop_before_commit(monkeypatch, module):
    """Let an attempt write all its rows and fail just before it would make them count."""
    def fail(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(module, "write_text", fail)


def test_small_batches_rewrite_only_their_parts_of_the_state(spark, scratch, monkeypatch):
    from ledgerlens.operators import state as states
    path = f"{scratch}/state"
    many = spark.createDataFrame([(f"PO-{i}", 0, 0.1, "Low", T0) for i in range(200)], PREDICTIONS)
    before = set(upsert_state(spark, path, many, "a", merge_prediction_state, PREDICTION_STATE).inputFiles())
    with monkeypatch.context() as patch:
        _stop_before_commit(patch, states)
        with pytest.raises(RuntimeError):
            upsert_state(spark, path, _preds(spark), "b-1", merge_prediction_state, PREDICTION_STATE)
    assert set(states.read_state(spark, path, PREDICTION_STATE).inputFiles()) == before
    one = _preds(spark).filter("order_id = 'PO-1'")
    after = upsert_state(spark, path, one, "b-1", merge_prediction_state, PREDICTION_STATE)
    assert after.count() == 200 and after.filter("order_id = 'PO-1'").first()["times_scored"] == 4
    assert len(before - set(after.inputFiles())) == 1
