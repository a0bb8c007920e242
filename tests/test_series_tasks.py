"""The work on price series spreads over more tasks as the ticks grow in number, however well they compress."""

import datetime as dt

import pytest

from tidemark.operators import bars
from tidemark.operators.bars import filled_series_from_raw
from tidemark.operators.enrich import attach_factors
from tidemark.operators.indicators import feature_frame_from_raw
from tidemark.operators.market import series_profile
from tidemark.operators.targets import price_targets
from tidemark.sources import ticks as tick_source


@pytest.fixture
def ticks(spark, tmp_path):
    """Made-up prices of 40 series over 45 days."""
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        (s * 100 + d, start + dt.timedelta(days=d), start + dt.timedelta(days=d), "rifle", f"item {s}", "market", 10.0 + (s * d) % 7)
        for s in range(40) for d in range(45)
    ]
    schema = "tick_id bigint, ts timestamp, received_at timestamp, category string, item_name string, marketplace_provider string, spot_price double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/price_ticks.parquet")
    return str(tmp_path)


def test_tasks_follow_the_number_of_ticks(spark, ticks, monkeypatch):
    raw = spark.read.parquet(f"{ticks}/price_ticks.parquet")
    own = {"next_price": lambda series: bars.F.lead("spot_price").over(series)}
    frames = [lambda: filled_series_from_raw(raw), lambda: feature_frame_from_raw(raw, own), lambda: price_targets(spark, ticks)]
    whole = [sorted(f().collect()) for f in frames]
    monkeypatch.setattr(bars, "TICKS_PER_TASK", 60)
    for frame, rows in zip(frames, whole):
        assert rows and sorted(frame().collect()) == rows
        assert frame().rdd.getNumPartitions() == 30


def test_ticks_are_dealt_out_before_they_are_sorted(spark, ticks, monkeypatch):
    raw = spark.read.parquet(f"{ticks}/price_ticks.parquet")
    later = raw.withColumn("received_at", tick_source.F.col("received_at") + tick_source.F.expr("interval 1 day"))
    raw = raw.union(later)
    frames = [tick_source.clean_ticks, tick_source.reject_counts]
    whole = [sorted(f(raw).collect()) for f in frames]
    assert len(whole[0]) == 1800
    monkeypatch.setattr(tick_source, "ROWS_PER_TASK", 60)
    assert [sorted(f(raw).collect()) for f in frames] == whole
    assert tick_source.clean_ticks(raw).rdd.getNumPartitions() == 60


def test_feature_rows_stay_in_place_for_the_daily_factors(spark, ticks, capsys):
    day = spark.createDataFrame([(dt.date(2024, 1, 25), 5)], "date date, liquidity_vol bigint")
    features = feature_frame_from_raw(spark.read.parquet(f"{ticks}/price_ticks.parquet"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        attach_factors(features, day, day.withColumnRenamed("liquidity_vol", "players")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]
