"""Running count of flagged predictions per risk level over the prediction log as a stream.

The count is a streaming aggregation whose state (one row per level) lives in the
checkpoint.  Every micro-batch writes the complete counts as a new snapshot folder named
by the batch id; readers take the newest finished snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import PREDICTIONS
from ..sources.files import list_names, path_exists
from . import file_stream, run_until_caught_up

COUNTS_SCHEMA = "risk_level string, count bigint"


def flagged_counts(predictions: DataFrame) -> DataFrame:
    return (predictions.filter(F.col("is_anomaly") == 1).groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("count")))


def update_risk_counts(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Read new prediction-log files from ``source`` and bring the counts at ``output`` up to date."""
    stream = file_stream(spark, source, PREDICTIONS, max_files_per_trigger)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        target = f"{output}/snapshot={batch_id:012d}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            batch.coalesce(1).write.mode("overwrite").parquet(target)

    writer = (flagged_counts(stream).writeStream.outputMode("complete")
              .foreachBatch(write_snapshot).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_risk_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot of the counts (empty before the first batch)."""
    done = [n for n in list_names(spark, output)
            if n.startswith("snapshot=") and path_exists(spark, f"{output}/{n}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{output}/{max(done)}")
