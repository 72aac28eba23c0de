"""The order table: strict typing of the raw export, quarantine, replace, and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import is_valid_timestamp_text, strict_timestamp
from ..schemas import ORDER_COLUMNS, RAW_ORDERS, TIMESTAMP_FORMAT, TYPED_ORDERS
from .versions import current_version, new_version, publish_version, read_versioned, replace_table

REJECT_COLUMN = "reject_reason"


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw export (text timestamps) with its declared schema."""
    return spark.read.schema(RAW_ORDERS).parquet(path)


def _bad(col_name: str):
    c = F.col(col_name)
    return c.isNotNull() & ~is_valid_timestamp_text(c)


def type_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw orders into typed rows and rejected rows.

    A row is rejected when ``created_at`` or ``approved_at`` is present but not a real
    ``yyyy-MM-dd HH:mm:ss`` time; null timestamps stay null and are not failures.  The
    rejected rows keep their original values plus a reason.  Every other column passes
    through unchanged.
    """
    bad_created, bad_approved = _bad("created_at"), _bad("approved_at")
    failed = bad_created | bad_approved
    typed = raw.filter(~failed).select(*[
        strict_timestamp(F.col(c)).alias(c) if c in ("created_at", "approved_at") else F.col(c)
        for c in ORDER_COLUMNS
    ])
    reason = F.concat_ws("; ", F.when(bad_created, F.lit("invalid created_at")),
                         F.when(bad_approved, F.lit("invalid approved_at")))
    rejected = raw.filter(failed).select(*ORDER_COLUMNS, reason.alias(REJECT_COLUMN))
    return typed, rejected


def load_orders(spark: SparkSession, raw_path: str, orders_path: str, quarantine_path: str) -> DataFrame:
    """Type the raw export, replace the order table at ``orders_path`` and the rejects at
    ``quarantine_path``.  Returns the order table as stored.  Prediction and feedback logs
    are separate folders and are not touched."""
    typed, rejected = type_orders(read_raw_orders(spark, raw_path))
    replace_table(rejected, quarantine_path)
    replace_table(typed, orders_path)
    return read_orders(spark, orders_path)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the order table at ``path``."""
    return read_versioned(spark, path, TYPED_ORDERS)


# CSV options that keep texts exact: no trimming, quotes where needed, null as an empty
# field and empty text as a quoted empty field.
_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


# On reading, a quoted empty field comes back as this mark, which no text holds, so that it is
# told from null.
_EMPTY_MARK = "\u0000"


def write_orders_csv(typed: DataFrame, path: str) -> None:
    """Write typed orders as a CSV folder with a header, replacing any earlier export once it is
    complete.  ``versions.current_version`` names the folder for other tools."""
    version = new_version(path)
    typed.select(*ORDER_COLUMNS).write.options(**_CSV_OPTIONS).csv(version)
    publish_version(typed.sparkSession, path, version)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current CSV export at ``path`` back with the declared typed schema."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], TYPED_ORDERS)
    rows = (spark.read.schema(TYPED_ORDERS).options(**_CSV_OPTIONS)
            .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(version))
    return rows.select(*[F.when(F.col(f.name) != _EMPTY_MARK, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name)
                         if f.dataType.typeName() == "string" else F.col(f.name) for f in TYPED_ORDERS.fields])
