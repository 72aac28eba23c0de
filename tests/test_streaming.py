"""Streams read in several batches and restarted from their checkpoints give the same
result as the batch jobs."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.feedback import validate_feedback
from ledgerlens.operators.predictions import risk_breakdown
from ledgerlens.schemas import PREDICTIONS
from ledgerlens.streaming.risk_counts import read_risk_counts, update_risk_counts

T0 = dt.datetime(2026, 1, 1)


def _write_parts(df, folder, parts):
    for i in range(parts):
        df.filter(F.abs(F.hash(*df.columns[:2])) % parts == i).coalesce(1).write.parquet(f"{folder}_part{i}")


def test_risk_counts_survive_restart(spark, scratch):
    rows = [(f"PO-{i % 37}", 1 if i % 3 else 0, -0.2 + (i % 7) * 0.03 if i % 3 else 0.1,
             ["Critical", "High", "Medium", "Low"][i % 4] if i % 3 else "Low", T0 + dt.timedelta(minutes=i))
            for i in range(400)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, PREDICTIONS)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(df.filter("timestamp < '2026-01-01 03:00:00'"), f"{src}/a", 2)
    update_risk_counts(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    _write_parts(df.filter("timestamp >= '2026-01-01 03:00:00'"), f"{src}/b", 3)
    update_risk_counts(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    update_risk_counts(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    got = dict(map(tuple, read_risk_counts(spark, out).collect()))
    assert got == dict(map(tuple, risk_breakdown(df).collect()))


def test_streams_read_single_files_and_folders(spark, scratch):
    import glob

    rows = [(f"PO-{i}", 1, -0.2, ["Critical", "High"][i % 2], T0 + dt.timedelta(minutes=i)) for i in range(40)]
    df = spark.createDataFrame(rows, PREDICTIONS)
    df.repartition(3).write.parquet(f"{scratch}/folder/predictions.parquet")
    df.coalesce(1).write.parquet(f"{scratch}/one")
    single = glob.glob(f"{scratch}/one/part-*.parquet")[0]
    for name, source in (("a", f"{scratch}/folder/predictions.parquet"), ("b", single)):
        update_risk_counts(spark, source, f"{scratch}/{name}-out", f"{scratch}/{name}-ck")
        assert dict(map(tuple, read_risk_counts(spark, f"{scratch}/{name}-out").collect())) == {"Critical": 20, "High": 20}
