"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerlens.functions.reasons import top_reasons
from ledgerlens.functions.timestamps import strict_timestamp, weekday, weekend_flag


def test_strict_timestamps(spark):
    texts = ["2025-01-05 10:00:00", "2025-02-30 12:00:00", "2025-13-41 10:00:00", "31/01/2025 09:15", "",
             "N/A", "2025-01-05T10:00:00", " 2025-01-05 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(strict_timestamp(F.col("s")).alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 1, 5, 10, 0, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_strict_timestamps_at_the_limits(spark):
    texts = ["0001-01-01 00:00:00", "9999-12-31 23:59:59", "2024-02-29 00:00:00", "2025-04-31 10:00:00", "2025-02-29 00:00:00",
             "2025-01-05 24:00:00", "2025-01-05 10:60:00", "2025-01-05 10:00:60", "2025-01-05 10:00:00\n", "2025-01-05 10:00:00Z",
             "2025-00-05 10:00:00", "2025-01-00 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_timestamp(F.col("s")).alias("t"))
    assert [r["t"] is not None for r in df.collect()] == [True] * 3 + [False] * 9


def test_timestamps_are_not_parsed_by_a_pattern(spark, capsys):
    # Features, months and filters read the times of every order several times.
    spark.range(1).select(strict_timestamp(F.col("id").cast("string"))).explain()
    assert "gettimestamp" not in capsys.readouterr().out


def test_weekday_monday_zero(spark):
    days = ["2024-01-05 00:00:00", "2024-01-06 00:00:00", "2024-01-07 00:00:00", "2024-01-08 00:00:00"]
    df = spark.createDataFrame([(d,) for d in days], "s string").select(strict_timestamp(F.col("s")).alias("t"))
    rows = df.select(weekday(F.col("t")).alias("d"), weekend_flag(F.col("t")).alias("w")).collect()
    assert [r["d"] for r in rows] == [4, 5, 6, 0]
    assert [r["w"] for r in rows] == [0, 1, 1, 0]


def test_top_reasons_order_and_ties(spark):
    vectors = [([0.5, -0.5, 0.1, 0.0],), ([0.0, 0.0, 0.0, 0.0],), (None,)]
    df = spark.createDataFrame(vectors, "v array<double>")
    names = ["a", "b", "c", "d"]
    rows = df.select(top_reasons(F.col("v"), names).alias("r")).collect()
    first = rows[0]["r"]
    assert [x["feature"] for x in first] == ["b", "a", "c"]
    assert [x["direction"] for x in first] == ["decreases anomaly score", "increases anomaly score",
                                               "increases anomaly score"]
    assert [x["feature"] for x in rows[1]["r"]] == ["d", "c", "b"]
    assert rows[2]["r"] is None
