"""Overview reports over the order table: totals, anomaly types, departments, amount
distribution, vendors and a sample anomaly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import strict_timestamp, weekend_flag
from .lookups import collect_bounded


def overview_metrics(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Order count, labelled anomalies, their percentage to one decimal and logged
    predictions, as one row.  The two one-row aggregates are combined by a union and a
    final aggregate, never by a join."""
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("anomalies"),
                   F.lit(0).cast("bigint").alias("predictions_logged"))
    p = predictions.agg(F.lit(0).cast("bigint").alias("total_orders"),
                        F.lit(0).cast("bigint").alias("anomalies"),
                        F.count(F.lit(1)).alias("predictions_logged"))
    both = o.unionByName(p).agg(*[F.sum(c).cast("bigint").alias(c)
                                 for c in ("total_orders", "anomalies", "predictions_logged")])
    pct = F.round(F.try_divide(F.col("anomalies") * F.lit(100.0), F.col("total_orders")), 1)
    return both.select("total_orders", "anomalies", pct.alias("anomaly_pct"), "predictions_logged")


def anomaly_type_counts(orders: DataFrame) -> DataFrame:
    """Labelled anomalies per reason."""
    return (orders.filter(F.col("is_anomaly") == 1).groupBy("anomaly_reason")
            .agg(F.count(F.lit(1)).alias("count")))


def department_summary(orders: DataFrame) -> DataFrame:
    """Per exact non-null department: orders with an order id and labelled anomalies."""
    return (orders.filter(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count("order_id").alias("total"),
                 F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("anomalies")))


def amount_histogram(orders: DataFrame, bins: int = 60) -> DataFrame:
    """Amounts in ``bins`` shared equal-width bins over [min, max], per Normal/Anomaly label.

    The bounds are two scalars from one aggregation; the bin of each row is a projection
    and the counts a partial-then-final aggregation.
    """
    amounts = orders.filter(F.col("amount").isNotNull())
    bounds = collect_bounded(amounts.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi")), 1)[0]
    lo, hi = bounds["lo"], bounds["hi"]
    schema = "bin int, label string, bin_start double, bin_end double, count bigint"
    if lo is None:
        return orders.sparkSession.createDataFrame([], schema)
    lo_c, hi_c, n = F.lit(float(lo)), F.lit(float(hi)), F.lit(bins)
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        raw = F.floor(F.lit(float(bins)) * (F.col("amount") - lo_c) / (hi_c - lo_c)) + 1
        bin_expr = F.least(raw, F.lit(bins).cast("bigint")).cast("int")
    label = F.when(F.col("is_anomaly") == 1, "Anomaly").otherwise("Normal")
    counted = (amounts.select(bin_expr.alias("bin"), label.alias("label"))
               .groupBy("bin", "label").agg(F.count(F.lit(1)).alias("count")))
    width = (hi_c - lo_c)
    return counted.select(
        "bin", "label",
        (lo_c + (F.col("bin") - 1) * width / n).alias("bin_start"),
        (lo_c + F.col("bin") * width / n).alias("bin_end"),
        "count")


def vendor_anomaly_summary(orders: DataFrame, rare_threshold: int = 5) -> DataFrame:
    """Per exact non-null vendor: orders, labelled anomalies, rate and rarity.  The hot
    vendor is combined map-side by the partial aggregation."""
    agg = (orders.filter(F.col("vendor").isNotNull()).groupBy("vendor")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("labelled_anomalies")))
    return agg.select("vendor", "orders", "labelled_anomalies",
                      (F.col("labelled_anomalies") / F.col("orders")).alias("anomaly_rate"),
                      (F.col("orders") < rare_threshold).cast("int").alias("vendor_is_rare"))


def first_labelled_anomaly(orders: DataFrame) -> DataFrame:
    """The labelled anomaly with the smallest order number (digits after 'PO-' as an
    integer) and its alphabetically first reason."""
    number = F.expr("try_cast(substr(order_id, 4) AS DECIMAL(38,0))")
    return (orders.filter(F.col("is_anomaly") == 1)
            .select("order_id", "anomaly_reason", number.alias("__n"))
            .orderBy(F.asc_nulls_last("__n"), "order_id", F.asc_nulls_last("anomaly_reason"))
            .limit(1).select("order_id", "anomaly_reason"))


def approver_activity_summary(orders: DataFrame) -> DataFrame:
    """Per exact non-null approver: orders approved, labelled anomalies and their rate,
    approvals that fall on a weekend (strictly parsed approval time) and the mean
    approval lag in hours.  Approval behaviour is where weekend and lag anomalies show."""
    weekend = weekend_flag(strict_timestamp(F.col("approved_at")))
    agg = (orders.filter(F.col("approver").isNotNull()).groupBy("approver")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("labelled_anomalies"),
                F.count_if(weekend == 1).alias("weekend_approvals"),
                F.avg("approval_lag_hours").alias("mean_approval_lag_hours")))
    return agg.select("approver", "orders", "labelled_anomalies",
                      (F.col("labelled_anomalies") / F.col("orders")).alias("anomaly_rate"),
                      "weekend_approvals", "mean_approval_lag_hours")
