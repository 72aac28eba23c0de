"""Monitoring over time and across orders: score histograms, vendor risk and repeated bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import strict_timestamp
from ..schemas import FEATURE_NAMES
from .ordering import global_positions, grouped_medians


def _week(timestamp: str):
    """The Monday on or before the timestamp's date."""
    return F.to_date(F.date_trunc("week", F.col(timestamp)))


def anomaly_score_distribution(predictions: DataFrame) -> DataFrame:
    """Per week and flag, logged scores counted in bins 0.01 wide, with their share of the week.
    Null and infinite scores are left out; a null flag counts as unflagged."""
    scored = predictions.filter(F.abs("anomaly_score") < float("inf")).select(
        _week("timestamp").alias("week"), F.coalesce(F.col("is_anomaly") == 1, F.lit(False)).alias("flagged"),
        F.floor(100 * F.col("anomaly_score")).alias("bin"))
    bins = scored.groupBy("week", "flagged", "bin").agg(F.count(F.lit(1)).alias("count"))
    # The window sees one row per bin, not the log.
    total = F.sum("count").over(Window.partitionBy("week"))
    return bins.select("week", "flagged", "bin", (F.col("bin") / 100).alias("bin_start"), "count",
                       (F.col("count") / total).alias("share"))


def vendor_risk_timeline(predictions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per vendor and week, predictions logged for its orders, those flagged, and the orders
    flagged.  An order with several vendors counts for the first by name; predictions of unknown
    orders have a null vendor.  The log is counted per order before it meets the orders."""
    logged = (predictions.groupBy("order_id", _week("timestamp").alias("week"))
              .agg(F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("is_anomaly") == 1).alias("flagged")))
    vendors = orders.groupBy("order_id").agg(F.min("vendor").alias("vendor"))
    return (logged.join(vendors, "order_id", "left").groupBy("vendor", "week")
            .agg(F.sum("predictions").alias("predictions"), F.sum("flagged").alias("flagged"),
                 F.count_if(F.col("flagged") > 0).alias("flagged_orders")))


def possible_duplicate_payments(orders: DataFrame) -> DataFrame:
    """Orders that bill the same amount for the same vendor (case and outer blanks apart) as
    another order, numbered from the first.  An order exported again is no duplicate of itself.

    Positions come from the order of all such bills, so an amount that very many orders bill is
    numbered by many tasks."""
    bills = (orders.filter(F.col("vendor").isNotNull() & F.col("amount").isNotNull())
             .groupBy(_vendor_name().alias("vendor"), "amount", "order_id")
             .agg(F.min(strict_timestamp(F.col("created_at"))).alias("created_at")))
    shared = bills.groupBy("vendor", "amount").agg(F.count(F.lit(1)).alias("orders")).filter("orders > 1")
    placed = global_positions(bills.join(shared, ["vendor", "amount"]),
                              ["vendor", "amount", F.asc_nulls_last("created_at"), "order_id"], "place")
    first = placed.groupBy("vendor", "amount").agg(F.min("place").alias("first"))
    return placed.join(first, ["vendor", "amount"]).select(
        "vendor", "amount", "order_id", "created_at", "orders", (F.col("place") - F.col("first") + 1).alias("position"))


def _vendor_name():
    return F.trim(F.lower("vendor"))


def inflated_invoices(orders: DataFrame, times: float = 4.0, min_bills: int = 5) -> DataFrame:
    """Bills of at least ``times`` what their vendor usually charges in the same category: the
    median of its bills there or, if these are fewer than ``min_bills``, of the whole category's.
    An order exported again is one bill, a revised one is a bill at each of its amounts."""
    bills = (orders.filter(F.col("category").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
             .select("order_id", _vendor_name().alias("vendor"), "category", "amount").filter(F.col("vendor").isNotNull()).distinct())
    own = grouped_medians(bills, ["vendor", "category"], "amount", "own_usual").filter(F.col("rows") >= min_bills).drop("rows")
    general = grouped_medians(bills, ["category"], "amount", "general_usual").drop("rows")
    return (bills.join(own, ["vendor", "category"], "left").join(general, "category")
            .withColumn("usual_amount", F.coalesce("own_usual", "general_usual"))
            .withColumn("ratio", F.col("amount") / F.col("usual_amount")).filter(F.col("ratio") >= times)
            .select("order_id", "vendor", "category", "amount", "usual_amount", "ratio"))


def split_purchases(orders: DataFrame, category_baselines: DataFrame, hours: int = 24) -> DataFrame:
    """Orders that with others of the same vendor, category and approver in the ``hours`` up to
    them exceed the category's normal range, though each lies within it.

    An order enters the running total when it is created and leaves it ``hours`` later.  Totals
    start anew with every period of that length and take over the orders of the one before, so a
    vendor with very many orders is spread over as many tasks as there are periods."""
    limits = category_baselines.select("category", "high_amount")
    usable = (orders.select("order_id", _vendor_name().alias("vendor"), "category", "approver", "amount",
                            strict_timestamp(F.col("created_at")).alias("created_at"))
              .filter(F.col("vendor").isNotNull() & F.col("approver").isNotNull() & F.col("created_at").isNotNull() & (F.col("amount") > 0))
              .join(limits, "category").filter(F.col("amount") <= F.col("high_amount")))
    fields = ("created_at", "vendor", "category", "approver")
    largest = F.min_by(F.struct("amount", "high_amount", *fields), F.struct(-F.col("amount"), *fields))
    single = usable.groupBy("order_id").agg(largest.alias("row")).select("order_id", "row.*")

    length = hours * 3600
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_at)")
    # Whole numbers of a fixed size add up to the same total in any order.
    cost, period = F.col("amount").cast("decimal(28,8)"), F.floor(second / length)

    def event(at_period, at_second, sign, own):
        return F.struct(at_period.alias("period"), at_second.alias("second"), (cost * sign).cast("decimal(28,8)").alias("change"),
                        F.lit(sign).alias("step"), F.lit(own).alias("own"))

    events = single.select("*", F.inline(F.array(event(period, second, 1, True), event(period + 1, second, 1, False),
                                                 event(period + 1, second + length, -1, False))))
    so_far = Window.partitionBy("vendor", "category", "approver", "period").orderBy("second").rangeBetween(Window.unboundedPreceding, 0)
    return (events.withColumns({"orders": F.sum("step").over(so_far), "total": F.sum("change").over(so_far).cast("double")})
            .filter(F.col("own") & (F.col("orders") >= 2) & (F.col("total") > F.col("high_amount")))
            .select("order_id", "vendor", "category", "approver", "created_at", "amount", "orders",
                    F.round("total", 2).alias("total"), "high_amount"))


def review_turnaround(predictions: DataFrame, valid_verdicts: DataFrame) -> DataFrame:
    """Per week and risk level of an order's first flag: orders flagged, those with a verdict
    since, those still waiting, and the median hours until the first verdict."""
    key = F.struct("timestamp", F.col("anomaly_score").isNull(), "anomaly_score", F.col("risk_level").isNull(), "risk_level")
    flags = (predictions.filter(F.col("is_anomaly") == 1).groupBy("order_id")
             .agg(F.min_by(F.struct(F.col("timestamp").alias("flagged_at"), "risk_level"), key).alias("flag")).select("order_id", "flag.*"))
    answers = (valid_verdicts.select("order_id", F.col("timestamp").alias("answered_at")).join(flags, "order_id")
               .filter(F.col("answered_at") >= F.col("flagged_at")).groupBy("order_id").agg(F.min("answered_at").alias("answered_at")))
    hours = F.expr("timestampdiff(MICROSECOND, flagged_at, answered_at)") / 3.6e9
    orders = flags.join(answers, "order_id", "left").select(_week("flagged_at").alias("week"), "risk_level", hours.alias("hours"))
    counts = orders.groupBy("week", "risk_level").agg(F.count(F.lit(1)).alias("flagged_orders"), F.count("hours").alias("answered"))
    medians = grouped_medians(orders, ["week", "risk_level"], "hours", "median_hours").select(
        F.col("week").alias("__week"), F.col("risk_level").alias("__level"), "median_hours")
    return counts.join(medians, (F.col("week") == F.col("__week")) & F.col("risk_level").eqNullSafe(F.col("__level")), "left").select(
        "week", "risk_level", "flagged_orders", "answered", (F.col("flagged_orders") - F.col("answered")).alias("waiting"), "median_hours")


def feature_drift_by_week(served: DataFrame, scaler: DataFrame) -> DataFrame:
    """Per week of ``received_at`` and feature, how many training deviations the mean over the
    served requests lies from the training mean."""
    means = served.groupBy(_week("received_at").alias("week")).agg(
        F.count(F.lit(1)).alias("requests"), *[F.avg(F.col(n).cast("double")).alias(n) for n in FEATURE_NAMES])
    rows = means.select("week", "requests", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).alias("serving_mean")) for n in FEATURE_NAMES])))
    # The scaler has one row per feature.
    fitted = F.broadcast(scaler.select("feature", F.col("mean").alias("training_mean"), "scale"))
    return rows.join(fitted, "feature", "left").select(
        "week", "feature", "requests", "serving_mean", "training_mean",
        ((F.col("serving_mean") - F.col("training_mean")) / F.col("scale")).alias("shift"))
