"""Look-alike vendors, similar reviewed orders and the backtest, on rows made up for the tests."""

import datetime as dt

import numpy as np
from ledgerlens.operators.feedback import similar_reviewed_orders
from ledgerlens.operators.vendor_names import lookalike_vendors
from ledgerlens.schemas import PREDICTIONS


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lookalike_vendors_equal_brute_force(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(60))
    known = ["acme", "müller gmbh", "ab", "a", "", "northwind traders", long, long[:32], long[:33], long[:34], "straße 9"]
    source, rare = np.random.default_rng(1), {"unrelated", "strasse 9", "acem", "amce", "bcme", "muller gmbh", "x"}
    for name in known:
        for edits in (1, 2, 2, 3):
            own = list(name)
            for _ in range(edits):
                at, kind = source.integers(0, len(own) + 1), source.integers(0, 3)
                own[at:at + (kind > 0)] = [] if kind == 1 else ["zü"[source.integers(0, 2)]]
            rare.add("".join(own).strip())
    rare -= set(known)
    rows = [(f" {name.upper()} " if i % 2 and "ß" not in name else name,) for name in known for i in range(5)]
    orders = spark.createDataFrame(rows + [(name,) for name in rare] + [(None,)] * 9, "vendor string")
    want = {(a, b, _edits(a, b), 1, 5) for a in rare for b in known if _edits(a, b) <= 2}
    assert {tuple(r) for r in lookalike_vendors(orders).collect()} == want and len(want) > 30


def test_similar_reviewed_orders(spark):
    day = dt.datetime(2026, 1, 5)
    predictions = spark.createDataFrame([("q", 1, -0.1, "High", day), ("seen", 1, -0.1, "High", day), ("fine", 0, 0.1, "Low", day),
                                         ("lost", 1, -0.1, "High", day)], PREDICTIONS)
    verdicts = spark.createDataFrame(
        [("seen", "true_fraud", "old", day), ("seen", "false_positive", "new", day + dt.timedelta(1)), ("other", "true_fraud", "", day),
         ("gone", "true_fraud", "", day)], "order_id string, label string, reviewer_note string, timestamp timestamp_ntz")
    scaled = spark.createDataFrame([("q", [0.0, 1.0]), ("q", [0.0, 0.0]), ("q", None), ("seen", [3.0, 4.0]), ("other", [1.0, 0.0]),
                                    ("fine", [0.0, 0.0]), ("lost", None)], "order_id string, scaled array<double>")
    found = similar_reviewed_orders(predictions, verdicts, scaled).orderBy("rank").collect()
    assert list(map(tuple, found)) == [("q", 1, "other", 1.0, "true_fraud", ""), ("q", 2, "seen", 5.0, "false_positive", "new")]
