"""Anomaly injection: label a share of an order table with one of five corruptions so that
a detector can be evaluated against known answers.

Every draw is a portable hash of the order key (see :func:`portable_hash`), so the result
does not depend on partitioning and any engine with MD5 can reproduce it.  It is one
projection over the table plus a broadcast of the category ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import portable_hash
from .lookups import bounded_broadcast

# The five corruptions, in the order of their type number.
ANOMALY_TYPES = ["inflated_amount", "unknown_vendor", "weekend_approval", "duplicate_pattern", "unusual_lag"]
DUPLICATE_AMOUNT_CENTS = 999999
DUPLICATE_CATEGORY = "Consulting"
UNKNOWN_VENDOR_PREFIX = "UNKNOWN_VENDOR_"


def inject_anomalies(orders: DataFrame, category_baselines: DataFrame, rate_per_10000: int = 500,
                     seed: int = 42, key: str = "order_id") -> DataFrame:
    """Label about ``rate_per_10000``/10000 of the rows as anomalies.

    A chosen row gets ``is_anomaly`` 1, the reason and its change: an amount of the
    category's upper bound times 4 to 10; a vendor of its own (frequency 1); an approval
    moved to the weekend of its week with a lag of 0-2 hours; a fixed amount of 9999.99
    in Consulting with a lag of 0-1 hours; or a lag of 200-720 hours.  Other rows and
    columns are unchanged; the lag is never recomputed from the timestamps.
    """
    def h(salt):
        return portable_hash(salt, F.col(key), seed)

    highs = bounded_broadcast(category_baselines.select(
        F.col("category").alias("__cat"), F.col("high_amount").alias("__high")), what="category baselines")
    df = orders.join(highs, orders["category"] == highs["__cat"], "left")
    chosen = (h("inject") % 10000) < rate_per_10000
    kind = h("type") % 5
    g = h("arg")
    number = F.expr(f"try_cast(substr({key}, 4) AS BIGINT)")

    def when_kind(t, value, otherwise):
        return F.when(chosen & (kind == t), value).otherwise(otherwise)

    inflated_cents = F.col("__high").cast("bigint") * (F.lit(400) + g % 601)
    amount = when_kind(0, inflated_cents / 100.0,
                       when_kind(3, F.lit(DUPLICATE_AMOUNT_CENTS / 100.0), F.col("amount")))
    vendor = when_kind(1, F.concat(F.lit(UNKNOWN_VENDOR_PREFIX), number.cast("string")), F.col("vendor"))
    shift_days = F.lit(5) + h("day") % 2 - F.weekday(F.col("approved_at"))
    approved = when_kind(2, F.col("approved_at") + F.make_dt_interval(days=shift_days), F.col("approved_at"))
    lag = when_kind(2, g % 3, when_kind(3, g % 2, when_kind(4, F.lit(200) + g % 521, F.col("approval_lag_hours"))))
    category = when_kind(3, F.lit(DUPLICATE_CATEGORY), F.col("category"))
    reason = F.element_at(F.array(*[F.lit(r) for r in ANOMALY_TYPES]), (kind + 1).cast("int"))
    out = {
        "vendor": vendor, "category": category, "amount": amount, "approved_at": approved,
        "approval_lag_hours": lag.cast("int"),
        "is_anomaly": F.when(chosen, F.lit(1)).otherwise(F.col("is_anomaly")).cast("int"),
        "anomaly_reason": F.when(chosen, reason).otherwise(F.col("anomaly_reason")),
    }
    return df.select(*[out[c].alias(c) if c in out else F.col(c) for c in orders.columns])
