"""Standardisation of the feature vector: (x - mean) / population deviation, with a
constant feature divided by 1.  Fitting is one aggregation pass; applying is a projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEATURE_NAMES
from .lookups import collect_bounded


def complete_rows(features: DataFrame, names=FEATURE_NAMES):
    """Predicate: all features present (rows with a null feature are not fitted or scored)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def fit_scaler(features: DataFrame, names=FEATURE_NAMES) -> DataFrame:
    """One row per feature: feature, position, mean, scale (population deviation, 1 when
    it is 0) and rows (number of complete rows fitted)."""
    fitted = features.filter(complete_rows(features, names))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = fitted.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("feature"), F.lit(i).alias("position"),
                        F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
                        F.col("rows").alias("rows"))
               for i, n in enumerate(names)]
    return stats.select(F.inline(F.array(*entries)))


def scaler_params(scaler: DataFrame) -> tuple[list[float], list[float]]:
    means, scales, _ = scaler_fit(scaler)
    return means, scales


def scaler_fit(scaler: DataFrame) -> tuple[list[float], list[float], int]:
    """Means, scales and the number of fitted rows of a fitted scaler table."""
    rows = sorted(collect_bounded(scaler, 64, "scaler"), key=lambda r: r["position"])
    n = rows[0]["rows"] if rows else 0
    return [r["mean"] for r in rows], [r["scale"] for r in rows], int(n or 0)


def scaled_vector(means: list[float], scales: list[float], names=FEATURE_NAMES):
    """``array<double>`` of standardised features; null when any feature is null."""
    def lit(value):
        return F.lit(None).cast("double") if value is None else F.lit(float(value))

    elems = [(F.col(n).cast("double") - lit(m)) / lit(s) for n, m, s in zip(names, means, scales)]
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return F.when(cond, F.array(*elems))


def standardize(features: DataFrame, means: list[float], scales: list[float], names=FEATURE_NAMES,
                out_col: str = "scaled") -> DataFrame:
    return features.withColumn(out_col, scaled_vector(means, scales, names))
