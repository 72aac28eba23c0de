"""Reports over stored per-order attributions: global importance per run, top reasons per
order, and the flagship list of the riskiest orders with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.reasons import top_reasons
from ..schemas import FEATURE_NAMES
from .ordering import top_positions


def global_importance(explanations: DataFrame, names=FEATURE_NAMES) -> DataFrame:
    """Per run and feature: mean absolute attribution, ranked 1..9 within the run.

    One aggregation computes all nine means per run; no row is exploded nine-fold.
    """
    rows = explanations.filter(F.col("shap_values").isNotNull())
    agg = rows.groupBy("run_id").agg(*[
        F.avg(F.abs(F.element_at("shap_values", i + 1))).alias(f"i{i}") for i in range(len(names))])
    long = agg.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"i{i}").alias("importance")) for i, n in enumerate(names)])))
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("importance"), F.asc("feature")))
    return long.withColumn("rank", rank.cast("int"))


def rank_importance(importance: DataFrame, ascending: bool = False) -> DataFrame:
    """Order (feature, importance) rows: most important first for a report, least
    important first for a horizontal bar chart; ties by feature name."""
    order = F.asc("importance") if ascending else F.desc("importance")
    return importance.orderBy(order, F.asc("feature"))


def importance_map(explanations: DataFrame, run_id_col: str = "run_id") -> DataFrame:
    """One row: feature -> importance for the greatest run with attributions (empty map
    when there is none)."""
    imp = global_importance(explanations)
    latest = imp.agg(F.max(run_id_col).alias("__run"))
    picked = imp.join(F.broadcast(latest), imp[run_id_col] == latest["__run"])
    return picked.agg(F.coalesce(F.map_from_entries(F.collect_list(F.struct("feature", "importance"))),
                                 F.create_map().cast("map<string,double>")).alias("shap_importance"))


def top_shap_reasons(explanations: DataFrame, top_n: int = 3) -> DataFrame:
    """Per stored explanation: the ``top_n`` strongest reasons."""
    return explanations.select("run_id", "order_id", top_reasons(F.col("shap_values"), top_n=top_n).alias("reasons"))


def latest_explanation(explanations: DataFrame) -> DataFrame:
    """Per order: run_id and attributions of its greatest run with non-null attributions."""
    rows = explanations.filter(F.col("shap_values").isNotNull())
    best = rows.groupBy("order_id").agg(F.max_by(F.struct("run_id", "shap_values"), F.col("run_id")).alias("__b"))
    return best.select("order_id", "__b.run_id", "__b.shap_values")


def riskiest_orders_with_reasons(latest_predictions: DataFrame, explanations: DataFrame,
                                 limit: int = 100) -> DataFrame:
    """The ``limit`` most anomalous currently flagged orders with their latest reasons.

    The top-k is taken first, so only explanations of those orders are aggregated.
    """
    flagged = latest_predictions.filter(F.col("is_anomaly") == 1).select("order_id", "anomaly_score", "risk_level")
    top = top_positions(flagged, [F.asc_nulls_last("anomaly_score"), F.asc("order_id")], limit, name="rank")
    ids = top.select("order_id")
    wanted = explanations.join(F.broadcast(ids), "order_id", "left_semi")
    best = latest_explanation(wanted)
    out = top.join(best, "order_id", "left")
    return out.select(F.col("rank").cast("int").alias("rank"), "order_id", "anomaly_score", "risk_level",
                      "run_id", top_reasons(F.col("shap_values")).alias("reasons"))
