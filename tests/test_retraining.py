"""A retrained model takes the place of the one that scoring uses, also in a stream that runs."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from ledgerlens.operators.feedback import correct_labels
from ledgerlens.operators.predictions import list_anomalies, newest_anomalies
from ledgerlens.plans.retraining import retrain_with_feedback

T0 = dt.datetime(2026, 1, 1)


def test_labels_follow_current_verdicts(spark):
    orders = spark.createDataFrame([("PO-1", 0), ("PO-1", 0), ("PO-2", 1), ("PO-3", 1), ("po-3", 0)], "order_id string, is_anomaly int")
    verdicts = spark.createDataFrame([("PO-1", "true_fraud"), ("PO-2", "false_positive"), ("PO-9", "true_fraud")],
                                     "order_id string, label string")
    found = correct_labels(orders, verdicts).select("order_id", "is_anomaly", "given_label", "confirmed_fraud").collect()
    assert sorted(map(tuple, found)) == [("PO-1", 1, 0, True), ("PO-1", 1, 0, True), ("PO-2", 0, 1, False),
                                         ("PO-3", 1, 1, False), ("po-3", 0, 0, False)]


def _wait(condition, seconds=120):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end, "nothing happened in time"
        time.sleep(0.3)
