"""Feature engineering: the nine model features for training rows and for requests.

Training divides each amount by the observed mean of its category, counts the vendor's
orders over the whole table, flags weekend approvals and label-codes department and
category.  Serving divides by a per-category baseline (fixed constants by default, or
fitted means), takes the vendor frequency from the request, and falls back to defaults for
values the model has not seen.  Lookups are matched exactly: case, blanks and accents
matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import strict_timestamp, weekday, weekend_flag
from ..schemas import (DEFAULT_CATEGORY_BASELINE, DEFAULT_DEPARTMENT_RISK, FEATURE_NAMES,
                       RARE_VENDOR_THRESHOLD, UNSEEN_LABEL_CODE)
from ..session import checkpoint_root, spread_small_input
from .lookups import DEFAULT_MAX_LOOKUP_ROWS, attach_key_counts, attach_lookup
from .ordering import global_positions

LABEL_COLUMNS = ("department", "category")


# ---------------------------------------------------------------- whole-table statistics

def category_mean_amounts(orders: DataFrame) -> DataFrame:
    """Per distinct non-null category: mean of non-null amounts and number of rows."""
    return (orders.filter(F.col("category").isNotNull()).groupBy("category")
            .agg(F.avg("amount").alias("mean_amount"), F.count(F.lit(1)).alias("rows")))


def label_vocabulary(orders: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Label codes: per column, distinct non-null values numbered 0.. in code-point order.

    Distinct values of all columns come from one aggregation over the table and are numbered
    where they lie, so their number has no limit.
    """
    stacked = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*")
    numbered = global_positions(stacked.filter(F.col("value").isNotNull()).distinct(), ["column_name", "value"])
    first = numbered.groupBy("column_name").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("position") - F.col("first")).cast("int").alias("code"))


def encode_labels(df: DataFrame, column: str, vocabulary: DataFrame, out_col: str,
                  fallback: int = UNSEEN_LABEL_CODE) -> DataFrame:
    """Attach the code of ``column`` from a fitted vocabulary; unseen values get
    ``fallback`` and a null value stays null."""
    codes = vocabulary.filter(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("code").alias(out_col))
    code = F.when(F.col(column).isNotNull(), F.coalesce(F.col(out_col), F.lit(fallback)))
    return attach_lookup(df, codes, column).withColumn(out_col, code)


# ---------------------------------------------------------------- row-level features

def vendor_frequency(orders: DataFrame) -> DataFrame:
    """Attach ``vendor_frequency`` (rows with the same exact vendor, the row included) and
    ``vendor_is_rare`` (frequency below 5); a null vendor gives null for both."""
    with_counts = attach_key_counts(orders, "vendor", "vendor_frequency", max_rows=DEFAULT_MAX_LOOKUP_ROWS)
    return with_counts.withColumn("vendor_is_rare", rare_flag(F.col("vendor_frequency")))


def rare_flag(freq, threshold: int = RARE_VENDOR_THRESHOLD):
    return (freq < F.lit(threshold)).cast("int")


def weekend_approval(orders: DataFrame) -> DataFrame:
    """Parse ``approved_at`` strictly and attach ``approval_dow`` (Monday 0) and
    ``approved_on_weekend``; null or unparseable times give null."""
    approved = _timestamp(orders, "approved_at")
    return (orders.withColumn("approved_at", approved)
            .withColumn("approval_dow", weekday(F.col("approved_at")))
            .withColumn("approved_on_weekend", weekend_flag(F.col("approved_at"))))


def _timestamp(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, T.StringType):
        return strict_timestamp(F.col(name))
    return F.col(name).cast("timestamp_ntz")


@dataclass
class FeatureStats:
    """Whole-table statistics the training features depend on, as stored tables."""
    category_means: DataFrame   # category, mean_amount
    vocabulary: DataFrame       # column_name, value, code


def fit_feature_stats(orders: DataFrame) -> FeatureStats:
    checkpoint_root(orders.sparkSession)
    means = category_mean_amounts(orders).select("category", "mean_amount")
    return FeatureStats(means.checkpoint(eager=True), label_vocabulary(orders).checkpoint(eager=True))


ROW_HASH = "row_hash"


def with_row_hash(orders: DataFrame) -> DataFrame:
    """``orders`` with a hash of each row's raw columns, the same for exact copies only."""
    return orders.withColumn(ROW_HASH, F.xxhash64(*orders.columns))


def training_features(orders: DataFrame, stats: FeatureStats | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine training features of every order, repeats included, in model order.

    Columns: order_id, the nine features, is_anomaly, and those named in ``keep``.  A feature whose input is null or
    unparseable is null; the other features of the row are still computed.
    """
    stats = stats or fit_feature_stats(orders)
    base = orders.select("order_id", "vendor", "department", "category", "amount", "approved_at",
                         "approval_lag_hours", "department_risk_score", "is_anomaly", *keep)
    df = category_ratio(vendor_frequency(spread_small_input(base)), stats)
    df = df.withColumn("approved_on_weekend", weekend_flag(_timestamp(df, "approved_at")))
    df = encode_labels(df, "department", stats.vocabulary, "dept_encoded")
    df = encode_labels(df, "category", stats.vocabulary, "cat_encoded")
    return df.select("order_id", *[feature_column(n) for n in FEATURE_NAMES], "is_anomaly", *keep)


def vendor_counts(orders: DataFrame) -> DataFrame:
    """Per exact vendor the number of its orders, as a stored table."""
    checkpoint_root(orders.sparkSession)
    return (orders.filter(F.col("vendor").isNotNull()).groupBy("vendor").agg(F.count(F.lit(1)).alias("vendor_count"))
            .checkpoint(eager=True))


def later_order_features(orders: DataFrame, stats: FeatureStats, counts: DataFrame) -> DataFrame:
    """The nine features of orders that ``stats`` and the vendors' ``counts`` were not taken from.

    Values that these do not know get what requests get: the default baseline, no earlier orders
    and the code of unseen labels.
    """
    df = attach_lookup(orders, counts, "vendor").withColumn("vendor_frequency", F.coalesce("vendor_count", F.lit(0)))
    df = df.withColumn("vendor_is_rare", rare_flag(F.col("vendor_frequency")))
    df = baseline_ratio(df, stats.category_means.select("category", F.col("mean_amount").alias("baseline")))
    df = df.withColumn("approved_on_weekend", weekend_flag(_timestamp(df, "approved_at")))
    df = encode_labels(df, "department", stats.vocabulary, "dept_encoded")
    df = encode_labels(df, "category", stats.vocabulary, "cat_encoded")
    return df.select("order_id", *[feature_column(n) for n in FEATURE_NAMES], "is_anomaly")


def feature_column(name: str):
    types = {"vendor_frequency": "bigint", "vendor_is_rare": "int", "approval_lag_hours": "int",
             "approved_on_weekend": "int", "dept_encoded": "int", "cat_encoded": "int"}
    return F.col(name).cast(types.get(name, "double")).alias(name)


# ---------------------------------------------------------------- lookup operators

def department_risk(df: DataFrame, lookup: DataFrame, default: float = DEFAULT_DEPARTMENT_RISK,
                    out_col: str = "department_risk_score") -> DataFrame:
    """Attach the fixed risk weight of each row's exact department from ``lookup``
    (department, risk_score); an unknown or null department gets ``default``."""
    joined = attach_lookup(df, lookup.select("department", F.col("risk_score").alias("__risk")), "department")
    return joined.withColumn(out_col, F.coalesce(F.col("__risk"), F.lit(default))).drop("__risk")


def baseline_ratio(df: DataFrame, lookup: DataFrame, default: float = DEFAULT_CATEGORY_BASELINE,
                   out_col: str = "amount_to_category_ratio") -> DataFrame:
    """Divide each amount by its exact category's baseline from ``lookup`` (category,
    baseline); an unknown category or null baseline divides by ``default``."""
    joined = attach_lookup(df, lookup.select("category", F.col("baseline").alias("__base")), "category")
    ratio = F.try_divide(F.col("amount"), F.coalesce(F.col("__base"), F.lit(default)))
    return joined.withColumn(out_col, ratio).drop("__base")


def category_ratio(df: DataFrame, stats: FeatureStats, out_col: str = "amount_to_category_ratio") -> DataFrame:
    """Divide each amount by the whole-table mean amount of its exact category (the row,
    repeats and anomalies included in the mean); null when the mean is null or zero."""
    joined = attach_lookup(df, stats.category_means, "category")
    return joined.withColumn(out_col, F.try_divide(F.col("amount"), F.col("mean_amount"))).drop("mean_amount")


# ---------------------------------------------------------------- serving features

def request_features(valid: DataFrame, vocabulary: DataFrame, risk_lookup: DataFrame,
                     baselines: DataFrame, vendor_counts: DataFrame | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Serving features for valid requests.

    ``baselines`` has (category, baseline); an unknown category or null baseline divides by
    10000.  ``risk_lookup`` has (department, risk_score); unknown departments get 0.3.
    Unseen labels get code 0.  When ``vendor_counts`` (vendor, vendor_count) is given, a
    request that did not state its vendor frequency takes the vendor's count (0 if the
    vendor is unknown) instead of the default of 10; the column ``vendor_frequency_given``
    says which requests stated one.  Columns named in ``keep`` pass through.
    """
    df = valid
    if vendor_counts is not None:
        # Only requests that state no frequency look for their vendor.
        df = df.withColumn("__vendor", F.when(~F.col("vendor_frequency_given"), F.col("vendor")))
        df = attach_lookup(df, vendor_counts.select(F.col("vendor").alias("__vendor"), "vendor_count"), "__vendor")
        df = df.withColumn("vendor_frequency", F.when(
            F.col("vendor_frequency_given"), F.col("vendor_frequency")).otherwise(
            F.coalesce(F.col("vendor_count"), F.lit(0)).cast("bigint")))
    df = baseline_ratio(df, baselines)
    df = department_risk(df, risk_lookup)
    df = df.withColumn("vendor_is_rare", rare_flag(F.col("vendor_frequency")))
    df = encode_labels(df, "department", vocabulary, "dept_encoded")
    df = encode_labels(df, "category", vocabulary, "cat_encoded")
    return df.select("request_id", "order_id", *[feature_column(n) for n in FEATURE_NAMES], *keep)
