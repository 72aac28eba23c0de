"""Feature operators on rows built here: skew-safe counts, serving vectors, injection."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.features import request_features, vendor_frequency
from ledgerlens.operators.inject import inject_anomalies
from ledgerlens.operators.lookups import attach_key_counts, attach_lookup, split_lookup_join


def test_hot_key_counts_are_exact(spark):
    rows = [("HOT",)] * 3000 + [(f"v{i % 50}",) for i in range(500)] + [(None,)] * 20 + [("Hot ",)]
    df = spark.createDataFrame(rows, "vendor string")
    got = attach_key_counts(df, "vendor", "n", hot_keys=3).groupBy("vendor", "n").count().collect()
    expected = {r["vendor"]: r["count"] for r in df.groupBy("vendor").count().collect()}
    for r in got:
        assert r["n"] == (None if r["vendor"] is None else expected[r["vendor"]])
        assert r["count"] == expected[r["vendor"]]
    flags = vendor_frequency(df).filter(F.col("vendor") == "Hot ").first()
    assert flags["vendor_frequency"] == 1 and flags["vendor_is_rare"] == 1


def test_split_lookup_join_keeps_every_row(spark):
    left = spark.createDataFrame([(k,) for k in ["a"] * 50 + ["b", "c", None]], "k string")
    right = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = split_lookup_join(left, right, "k", hot=right.filter("k = 'a'"))
    assert out.count() == 53
    assert dict(out.groupBy("v").count().collect()) == {1: 50, 2: 1, None: 2}


def test_rows_of_hot_and_null_keys_are_spread_over_the_tasks_of_the_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        vendor = F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 100 == 1, F.col("id").cast("string")).otherwise("a")
        counted = attach_key_counts(spark.range(8000).select(vendor.alias("vendor")), "vendor", "n", hot_keys=1)
        tasks = [len(rows) for rows in counted.rdd.glom().collect()]
        assert sum(tasks) == 8000
        assert max(tasks) < 2000
        assert {(r.vendor, r.n) for r in counted.filter("vendor is null or vendor in ('a', '1')").distinct().collect()} == {
            (None, None), ("a", 5920), ("1", 1)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_orders_stay_where_they_are_when_vendors_are_few(spark, capsys):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        vendor = F.when(F.col("id") % 10 > 0, F.concat(F.lit("v"), F.col("id") % 3))
        orders = spark.range(3000).select("id", vendor.alias("vendor"))
        few = vendor_frequency(orders)
        capsys.readouterr()
        few.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        many = attach_key_counts(orders, "vendor", "vendor_frequency", max_rows=2)
        assert sorted(map(tuple, few.select(many.columns).collect())) == sorted(map(tuple, many.collect()))
    finally:
        spark.conf.set(name, before)


def test_only_orders_of_rare_vendors_are_moved_when_vendors_are_many(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        vendor = F.when(F.col("id") % 50 == 1, F.col("id").cast("string")).when(F.col("id") % 10 > 0, F.concat(F.lit("v"), F.col("id") % 3))
        orders = spark.range(0, 3000, 1, 4).select(F.floor(F.col("id") / 750).alias("file"), vendor.alias("vendor"))
        tasks = attach_key_counts(orders, "vendor", "n", hot_keys=3).rdd.glom().collect()
        assert sum(map(len, tasks)) == 3000
        assert max(len({r.file for r in rows if r.n != 1}) for rows in tasks) == 1
    finally:
        spark.conf.set(name, before)


def test_lookups_of_any_size_join_alike(spark):
    left = spark.createDataFrame([(i, None if i % 7 == 0 else f"k{i % 5}") for i in range(60)], "id long, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(1, 9)], "k string, v int")
    broadcast, shuffled = (sorted(map(tuple, attach_lookup(left, right, "k", max_rows=n).collect())) for n in (8, 7))
    assert broadcast == shuffled
    assert len(broadcast) == 60 and (1, "k1", 1) in broadcast and (5, "k0", None) in broadcast


def test_serving_vectors(spark):
    valid = spark.createDataFrame([
        (1, "PO-1", "IT", "Software", 5000.0, 24, 0, 10, False),
        (2, "PO-2", "Procurement", "Travel", 5000.0, 24, 0, 5, True),
        (3, "PO-3", "Research", "Catering", 5000.0, 24, 0, 4, True),
    ], "request_id long, order_id string, department string, category string, amount double, "
       "approval_lag_hours int, approved_on_weekend int, vendor_frequency long, vendor_frequency_given boolean")
    risk = spark.createDataFrame([("IT", 0.3), ("Procurement", 0.6)], "department string, risk_score double")
    base = spark.createDataFrame([("Software", 7750.0), ("Travel", 4100.0)], "category string, baseline double")
    vocab = {"department": ["Finance", "HR", "IT", "Legal", "Marketing", "Operations", "Procurement"],
             "category": ["Consulting", "Hardware", "Maintenance", "Office Supplies", "Software", "Training",
                          "Travel"]}
    vocabulary = spark.createDataFrame([(c, v, i) for c, values in vocab.items() for i, v in enumerate(values)],
                                       "column_name string, value string, code int")
    got = {r["request_id"]: r for r in request_features(valid, vocabulary, risk, base).collect()}
    names = ["amount", "amount_to_category_ratio", "vendor_frequency", "vendor_is_rare", "approval_lag_hours",
             "approved_on_weekend", "department_risk_score", "dept_encoded", "cat_encoded"]
    expect = {1: [5000, 0.645161, 10, 0, 24, 0, 0.3, 2, 4], 2: [5000, 1.219512, 5, 0, 24, 0, 0.6, 6, 6],
              3: [5000, 0.5, 4, 1, 24, 0, 0.3, 0, 0]}
    for rid, vec in expect.items():
        assert [round(float(got[rid][n]), 6) for n in names] == vec


def test_injection_is_deterministic_and_labels_rows(spark):
    t = dt.datetime(2025, 3, 5, 10, 0, 0)
    rows = [(f"PO-{i:06d}", "Vendor#01", "IT", "Software", 100.0, t, t + dt.timedelta(hours=5), "A", 5, 0.3, 0, "none")
            for i in range(1, 4001)]
    df = spark.createDataFrame(rows, "order_id string, vendor string, department string, category string, "
                                     "amount double, created_at timestamp_ntz, approved_at timestamp_ntz, "
                                     "approver string, approval_lag_hours int, department_risk_score double, "
                                     "is_anomaly int, anomaly_reason string")
    ranges = spark.createDataFrame([("Software", 500.0, 15000.0, 7750.0)],
                                   "category string, low_amount double, high_amount double, baseline_amount double")
    out = inject_anomalies(df, ranges)
    again = inject_anomalies(df.repartition(3), ranges)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    labelled = out.filter("is_anomaly = 1")
    assert 120 < labelled.count() < 290
    weekend = labelled.filter("anomaly_reason = 'weekend_approval'")
    assert weekend.filter(F.weekday("approved_at") < 5).count() == 0
    assert labelled.filter("anomaly_reason = 'unknown_vendor' AND vendor NOT LIKE 'UNKNOWN_VENDOR_%'").count() == 0
    inflated = labelled.filter("anomaly_reason = 'inflated_amount'")
    assert inflated.filter("amount < 60000 OR amount > 150000").count() == 0


def test_lookup_operators_fall_back_to_defaults(spark):
    from ledgerlens.operators.features import baseline_ratio, department_risk
    rows = spark.createDataFrame([("IT", "Software", 7750.0), ("it", "Catering", 5000.0), (None, None, None)],
                                 "department string, category string, amount double")
    risk = spark.createDataFrame([("IT", 0.3)], "department string, risk_score double")
    base = spark.createDataFrame([("Software", 7750.0)], "category string, baseline double")
    got = department_risk(baseline_ratio(rows, base), risk).collect()
    assert [(r["amount_to_category_ratio"], r["department_risk_score"]) for r in got] == [
        (1.0, 0.3), (0.5, 0.3), (None, 0.3)]


def test_rank_importance(spark):
    from ledgerlens.operators.explanations import rank_importance
    imp = spark.createDataFrame([("b", 0.2), ("a", 0.2), ("c", 0.5)], "feature string, importance double")
    assert [r["feature"] for r in rank_importance(imp).collect()] == ["c", "a", "b"]
    assert [r["feature"] for r in rank_importance(imp, ascending=True).collect()] == ["a", "b", "c"]
