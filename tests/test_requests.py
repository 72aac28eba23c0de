"""Typing of scoring requests on bodies made up for the test, including broken ones."""

from pyspark.sql import functions as F
from ledgerlens.session import spread_evenly

GOOD = ('{"order_id": "PO-1", "vendor": "V", "department": "IT", "category": "Software", "amount": 5000, '
        '"approval_lag_hours": 24, "approved_on_weekend": 0}')
BODIES = [
    GOOD,
    None,
    '{"order_id": "PO-2", "vendor": "V"',
    '[1, 2]',
    '{"order_id": "PO-3", "vendor": "V", "department": "IT", "category": "Software", '
    '"approval_lag_hours": 24, "approved_on_weekend": 0}',
    GOOD.replace('"amount": 5000', '"amount": "abc"'),
    GOOD.replace('"amount": 5000', '"amount": "1,234.50"'),
    GOOD.replace('"amount": 5000', '"amount": "1234.50"'),
    GOOD.replace('"approval_lag_hours": 24', '"approval_lag_hours": 24.5'),
    GOOD.replace('"approval_lag_hours": 24', '"approval_lag_hours": 24.0'),
    GOOD.replace('"approval_lag_hours": 24', '"approval_lag_hours": "24"'),
    GOOD[:-1] + ', "vendor_frequency": null}',
    GOOD[:-1] + ', "vendor_frequency": "many"}',
    GOOD[:-1] + ', "vendor_frequency": 3, "note": "' + "x" * 5000 + '"}',
    GOOD.replace('"amount": 5000', '"amount": null'),
    GOOD.replace('"order_id": "PO-1"', '"order_id": 17'),
    GOOD.replace('"approved_on_weekend": 0', '"approved_on_weekend": true'),
]


def test_rows_of_uneven_partitions_are_spread_evenly(spark):
    uneven = spark.range(0, 20_000, 1, 1).union(spark.range(20_000, 20_010, 1, 5))
    spread = spread_evenly(uneven).withColumn("partition", F.spark_partition_id())
    sizes = [r["count"] for r in spread.groupBy("partition").count().collect()]
    assert sum(sizes) == 20_010 and spread.distinct().count() == 20_010
    assert max(sizes) < 20_010 / 8
