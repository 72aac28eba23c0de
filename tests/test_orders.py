"""Strict loading of orders and the exact CSV round trip, on rows built here."""

import datetime as dt

from ledgerlens.schemas import ORDER_COLUMNS, RAW_ORDERS
from ledgerlens.sources.orders import read_orders_csv, type_orders, write_orders_csv


def _raw(spark):
    long_name = "Ölund, \"Quoted\" & Sons\t" + "z" * 300
    rows = [
        ("PO-000001", long_name, "HR ", "Software", 12.5, "2025-01-05 10:00:00", "2025-01-06 11:00:00", "A", 25, 0.1, 0, "none"),
        ("PO-000002", "", None, "Travel", -3.25, None, "2025-02-30 12:00:00", "A", 4, None, 1, "unusual_lag"),
        ("PO-000003", "  padded  ", "IT", "Travel", None, "N/A", None, None, None, 0.3, 0, "none"),
        ("PO-000004", None, "IT", "Travel", 1e-7, "2025-03-01 00:00:00", None, "B", 5, 0.3, 0, "none"),
        ("PO-000004", None, "IT", "Travel", 1e-7, "2025-03-01 00:00:00", None, "B", 5, 0.3, 0, "none"),
    ]
    return spark.createDataFrame(rows, RAW_ORDERS)


def test_typing_quarantines_invalid_times(spark):
    typed, rejected = type_orders(_raw(spark))
    assert typed.count() == 3 and rejected.count() == 2
    first = typed.filter("order_id = 'PO-000001'").first()
    assert first["created_at"] == dt.datetime(2025, 1, 5, 10) and first["department"] == "HR "
    assert sorted(r["reject_reason"] for r in rejected.collect()) == ["invalid approved_at", "invalid created_at"]


def test_csv_round_trip_is_exact(spark, scratch):
    typed, _ = type_orders(_raw(spark))
    path = f"{scratch}/csv"
    write_orders_csv(typed, path)
    write_orders_csv(typed, path)
    back = read_orders_csv(spark, path)
    assert sorted(map(tuple, back.select(*ORDER_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, typed.collect()), key=repr)


def test_csv_keeps_empty_texts(spark, scratch):
    from ledgerlens.schemas import TYPED_ORDERS
    from ledgerlens.sources.orders import read_orders_csv, write_orders_csv
    texts = ["", None, '""', ' "a",b ', "line\nbreak"]
    rows = [tuple(f"PO-{i}" if f.name == "order_id" else text if f.name == "vendor" else None for f in TYPED_ORDERS.fields)
            for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, TYPED_ORDERS)
    write_orders_csv(df, f"{scratch}/csv")
    assert sorted(read_orders_csv(spark, f"{scratch}/csv").collect()) == sorted(df.collect())
