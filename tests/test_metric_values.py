"""Metric and time values worked out by hand for missing, constant and short input."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.forecasts import confidence, r2_of
from tidemark.plans.registry import parse_iso_utc


def test_confidence_needs_all_quantiles(spark):
    rows = [(90.0, 100.0, 110.0), (None, 100.0, 110.0), (90.0, 100.0, None), (90.0, None, 110.0)]
    df = spark.createDataFrame(rows, "p5 double, p50 double, p95 double")
    got = [r[0] for r in df.select(confidence(F.col("p5"), F.col("p50"), F.col("p95"))).collect()]
    assert abs(got[0] - 0.8) < 1e-12 and got[1:] == [None, None, None]


def test_r2_of_constant_truth_is_null(spark):
    rows = [("a", 0.1, 0.2)] * 3 + [("b", 1.0, 1.0), ("b", 2.0, 2.0), ("b", 3.0, 4.0)]
    got = {r.g: r.r2 for r in r2_of(spark.createDataFrame(rows, "g string, y double, p double"), ["g"], "y", "p").collect()}
    assert got["a"] is None and abs(got["b"] - 0.5) < 1e-12


def test_time_offsets(spark):
    texts = ["2025-07-01T10:00:00+02", "2025-07-01T10:00:00+02:00", "2025-07-01T08:00:00", "2025-07-01T08:00:00Z", "2025-07-01T03:00:00.000-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    seconds = {r[0] for r in df.select(F.unix_seconds(parse_iso_utc(F.col("t")))).collect()}
    assert seconds == {int(dt.datetime(2025, 7, 1, 8, tzinfo=dt.timezone.utc).timestamp())}
