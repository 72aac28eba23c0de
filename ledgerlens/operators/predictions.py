"""Operators over the append-only prediction log: flagged lists, per-order current state,
risk recomputation, reviewer advice and daily monitoring counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.risk import anomaly_flag, review_action, risk_level
from ..sources import logs
from .ordering import top_positions

LOG_COLUMNS = ["order_id", "is_anomaly", "anomaly_score", "risk_level", "timestamp"]


def newest_first():
    """Listing order of the anomaly list: newest first, then order id, then score."""
    return [F.desc("timestamp"), F.asc("order_id"), F.asc("anomaly_score")]


def flagged_predictions(predictions: DataFrame, risk_level_filter: str | None = "High") -> DataFrame:
    """Rows flagged 1, optionally at exactly one risk level (empty text or None: all levels).
    The level is a column predicate, so any text is safe and an unknown one matches nothing."""
    cond = F.col("is_anomaly") == 1
    if risk_level_filter:
        cond = cond & (F.col("risk_level") == F.lit(risk_level_filter))
    return predictions.filter(cond).select(*LOG_COLUMNS)


def list_anomalies(predictions: DataFrame, limit: int | None = 50,
                   risk_level_filter: str | None = None) -> DataFrame:
    """Newest flagged predictions with position 1..limit (timestamp descending, then
    order_id, then score).  ``limit=None`` lists all of them."""
    if limit is not None and limit < 0:
        raise ValueError("limit must be non-negative or None")
    flagged = flagged_predictions(predictions, risk_level_filter)
    if limit is None:
        from .ordering import global_positions
        ranked = global_positions(flagged, newest_first())
    else:
        ranked = top_positions(flagged, newest_first(), limit)
    return ranked.select(F.col("position").cast("int").alias("position"), *LOG_COLUMNS)


def _newest_page(rows_since: Callable[[dt.date | None], DataFrame], days: list[dt.date], limit: int,
                 risk_level_filter: str | None) -> DataFrame:
    """:func:`list_anomalies` over only as many of the newest ``days`` as fill the page: the last
    one, then twice as many each time."""
    newest, span = sorted(days, reverse=True), 1
    while span < len(newest):
        recent = rows_since(newest[span - 1])
        if flagged_predictions(recent, risk_level_filter).limit(limit).count() == limit:
            return list_anomalies(recent, limit, risk_level_filter)
        span *= 2
    return list_anomalies(rows_since(None), limit, risk_level_filter)


def newest_logged_anomalies(spark: SparkSession, log_path: str, limit: int = 50,
                            risk_level_filter: str | None = None) -> DataFrame:
    """The newest flagged predictions of a prediction log; opens the folders of the newest days only."""
    days = {day for day, _ in logs.log_folders(spark, log_path) if day}
    return _newest_page(lambda since: logs.read_predictions_log(spark, log_path, since=since), list(days), limit, risk_level_filter)


def newest_anomalies(predictions: DataFrame, limit: int = 50, risk_level_filter: str | None = None) -> DataFrame:
    """The newest flagged predictions of a table written mostly in the order of time.  One column
    is read to find its days; of the rest only the parts that hold the newest ones."""
    day = F.to_date("timestamp")
    days = [row[0] for row in predictions.select(day).distinct().collect() if row[0]]
    return _newest_page(lambda since: predictions.filter(F.col("timestamp") >= F.lit(since).cast("timestamp_ntz"))
                        if since else predictions, days, limit, risk_level_filter)


def page_risk_share(page: DataFrame) -> DataFrame:
    """Count and share of each risk level on a page of listed predictions."""
    counts = page.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
    # At most one row per level reaches this window, so one partition is enough.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("risk_level", "count", (F.col("count") / total).alias("share"))


def risk_breakdown(predictions: DataFrame) -> DataFrame:
    """Flagged predictions per risk level; levels without flagged rows are absent."""
    return (predictions.filter(F.col("is_anomaly") == 1).groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("count")))


def recompute_risk_levels(predictions: DataFrame) -> DataFrame:
    """Recompute flag and level from each logged unrounded score and compare them with the
    logged values (two nulls compare equal)."""
    flag, level = anomaly_flag(F.col("anomaly_score")), risk_level(F.col("anomaly_score"))
    return predictions.select(
        "order_id", "timestamp", "anomaly_score", flag.alias("flag"), level.alias("level"),
        (flag.eqNullSafe(F.col("is_anomaly")) & level.eqNullSafe(F.col("risk_level"))).alias("matches"))


def review_actions(predictions: DataFrame) -> DataFrame:
    """Reviewer advice for every flagged prediction."""
    return (predictions.filter(F.col("is_anomaly") == 1)
            .select("order_id", "timestamp", "anomaly_score", "risk_level",
                    review_action(F.col("risk_level")).alias("action")))


def daily_prediction_counts(predictions: DataFrame) -> DataFrame:
    """Per calendar day of the timestamp: rows, flagged rows and distinct orders."""
    return (predictions.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_if(F.col("is_anomaly") == 1).alias("flagged"),
                 F.countDistinct("order_id").alias("orders")))


def _micros(ts):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def latest_key():
    """Ordering for "latest prediction": greatest timestamp, then smallest score with null
    scores last, then flag and level (nulls last) so that the choice is deterministic."""
    return F.struct(-_micros("timestamp"), F.col("anomaly_score").isNull(), F.col("anomaly_score"),
                    F.col("is_anomaly").isNull(), F.col("is_anomaly"), F.col("risk_level").isNull(),
                    F.col("risk_level"))


def merge_prediction_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of log rows into the per-order state (latest row and times scored).

    The fold is associative: merging a log in any split into batches gives the same state.
    The per-order aggregation is partial-then-final, so an order scored very many times is
    combined map-side.
    """
    rows = batch.select(*LOG_COLUMNS, F.lit(1).cast("bigint").alias("times_scored"))
    if state is not None:
        rows = rows.unionByName(state.select(*LOG_COLUMNS, "times_scored"))
    current = F.min_by(F.struct(*[F.col(c) for c in LOG_COLUMNS[1:]]), latest_key())
    merged = rows.groupBy("order_id").agg(current.alias("__cur"),
                                          F.sum("times_scored").alias("times_scored"))
    return merged.select("order_id", *[F.col(f"__cur.{c}").alias(c) for c in LOG_COLUMNS[1:]],
                         "times_scored")


def latest_prediction_per_order(predictions: DataFrame) -> DataFrame:
    return merge_prediction_state(None, predictions)
