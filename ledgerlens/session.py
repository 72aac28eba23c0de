"""Session construction and the shared folder jobs write their intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Partitions a core for steps that take long for each row.
PARTITIONS_PER_CORE = 4

# Settings every ledgerlens job relies on: adaptive execution re-plans joins from runtime
# sizes and splits skewed shuffle partitions; Arrow carries batches to the Python kernels.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each Python task is one core's work: keep NumPy's BLAS single-threaded in workers.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared, reliable file system.  Only a local session
    without the setting gets a fresh folder of its own, so that tests can run.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder path under the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "ledgerlens", *parts, uuid.uuid4().hex])


def spread_small_input(df):
    """Round-robin a source that has fewer partitions than cores (one small file, say),
    so a CPU-bound Python stage after it uses every core.  Large inputs are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_evenly(df):
    """Deal the rows out evenly for a step that takes long for each of them.

    Files come in about as many partitions as there are cores, some much larger than others, and
    one partition too many doubles the time.  Several even ones for each core keep all cores busy."""
    partitions, cores = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    if partitions < cores:
        return df.repartition(cores)
    return df.repartition(max(partitions, PARTITIONS_PER_CORE * cores), F.rand(7))
