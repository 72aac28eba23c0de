"""Scoring requests as they arrive: parse, build serving features, score and explain with the
current model, and log every prediction.  The job is stateless: whole-table statistics come
from the model, as on the batch serving path.  Each micro-batch is scored once, then
appended to the prediction log and to the prediction results with its batch id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import requests
from ..schemas import ORDER_REQUESTS
from ..session import checkpoint_root, spread_evenly
from ..sources import logs
from . import file_stream, run_until_caught_up, stream_identity


@dataclass
class ScoringTargets:
    """Where a scoring stream writes: the prediction log, the replies, and rejected requests."""
    log: str
    results: str
    rejects: str


def _writer(spark: SparkSession, model, source: str, department_risk: DataFrame, category_baselines: DataFrame,
            targets: ScoringTargets, checkpoint: str, max_files_per_trigger: int | None):
    from ..plans.detector import prediction_result
    from ..plans.modeling import registered_model, score_requests

    # The lookups are static: read them once for the whole stream.
    checkpoint_root(spark)
    department_risk = department_risk.checkpoint(eager=True)
    category_baselines = category_baselines.checkpoint(eager=True)
    parsed = requests.parse_order_requests(file_stream(spark, source, ORDER_REQUESTS, max_files_per_trigger))
    identity = stream_identity(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        current = registered_model(spark, model) if isinstance(model, str) else model
        batch = spread_evenly(batch).persist()
        scored = score_requests(spark, current, requests.valid_requests(batch), department_risk, category_baselines)
        scored = scored.withColumn("timestamp", F.col("received_at")).persist()
        name = f"{identity}-{batch_id}"
        logs.append_predictions(scored.withColumn("is_anomaly", F.col("predicted_anomaly")), targets.log, name)
        logs.append_once(prediction_result(scored, F.col("timestamp")), targets.results, name)
        logs.append_quarantine(batch.filter(F.col("reject_reason").isNotNull()), targets.rejects, name)
        scored.unpersist()
        batch.unpersist()

    return parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def run_request_scoring(spark: SparkSession, model, source: str, department_risk: DataFrame,
                        category_baselines: DataFrame, log_path: str, results_path: str, rejects_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score all requests that have arrived at ``source`` since the last run and return.

    ``model`` is a fitted detector or the path of a model registry, whose current model each
    micro-batch takes.
    """
    run_until_caught_up(_writer(spark, model, source, department_risk, category_baselines,
                                ScoringTargets(log_path, results_path, rejects_path), checkpoint, max_files_per_trigger))


def start_request_scoring(spark: SparkSession, registry: str, source: str, department_risk: DataFrame,
                          category_baselines: DataFrame, targets: ScoringTargets, checkpoint: str,
                          every: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that stays up and scores requests as they arrive, looking ``every`` so often.

    A model published to ``registry`` meanwhile scores the next micro-batch.  End the stream with
    :func:`ledgerlens.streaming.stop_between_batches`; the next start goes on where it stopped.
    """
    writer = _writer(spark, registry, source, department_risk, category_baselines, targets, checkpoint, max_files_per_trigger)
    return writer.trigger(processingTime=every).start()
