"""Trading signals on the indicator table: pump episodes and how often signals come true.

Everything per series is a window over gap-filled daily bars, whose length
is bounded by the calendar; signal shares are plain aggregates combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bars import SERIES, filled_series_from_raw
from tidemark.operators.indicators import INDICATORS_CTE, RSI_WINDOW, feature_frame_from_raw, series_window, with_indicators
from tidemark.operators.series import strength, trend
from tidemark.operators.targets import row_targets
from tidemark.session import read_table, store

RISE_ROWS = range(5, 13)
OVERBOUGHT, OVERSOLD = 70.0, 30.0
ROWS_AFTER_PEAK = 8
SIGNAL_HORIZON = 8
FLAT = 1e-9
MIDDLE = 0.001


def pump_episodes_of(filled: DataFrame) -> DataFrame:
    """Overbought rises of 5 to 12 rows that ended, with the lowest price of the 8 rows after the peak."""
    w = series_window()
    df = with_indicators(filled, strength(RSI_WINDOW), trend)
    run = F.col("trend_duration")
    day = F.struct("date", "spot_price")
    start = F.coalesce(*[F.when(run == k, F.lag(day, k).over(w)) for k in RISE_ROWS])
    low = F.min(F.struct("spot_price", "date")).over(w.rowsBetween(1, ROWS_AFTER_PEAK))
    df = df.select("*", F.lead(run).over(w).alias("next_run"), start.alias("start"), low.alias("low"))
    peaks = df.where(run.between(RISE_ROWS[0], RISE_ROWS[-1]) & (F.col("rsi_14") > OVERBOUGHT) & (F.col("next_run") < 0))
    peak, first = F.col("spot_price"), F.col("start.spot_price")
    return peaks.select(
        *SERIES, F.col("date").alias("peak_date"), peak.alias("peak_price"), "trend_duration", "rsi_14",
        F.col("start.date").alias("start_date"), first.alias("start_price"),
        F.col("low.date").alias("low_date"), F.col("low.spot_price").alias("low_price"),
        (F.try_divide(peak, first) - 1).alias("rise"), (F.try_divide(F.col("low.spot_price"), peak) - 1).alias("fall"),
    )


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median): exact median of `value` per key, without gathering a key's rows in one task.

    Approximate quantiles fence in the middle; rows below the fence are only
    counted, and the few distinct values inside it are ranked by their counts.
    """
    fence = df.groupBy(key).agg(
        F.percentile_approx(value, [0.5 - MIDDLE, 0.5 + MIDDLE], 10_000).alias("q"), F.count(value).alias("n")
    )
    rows = df.join(fence, key).where(F.col(value) <= F.col("q")[1])
    inside = F.col(value) >= F.col("q")[0]
    counts = rows.groupBy(key, "n", F.when(inside, F.col(value)).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    entry = F.struct("v", "c")
    g = counts.groupBy(key, "n").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("below"),
        F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(), entry))).alias("middle"),
    )

    def at(rank):
        seen = F.struct(F.col("below").alias("seen"), F.lit(None).cast("double").alias("v"))

        def step(acc, e):
            upto = acc["seen"] + e["c"]
            return F.struct(upto.alias("seen"), F.when(acc["v"].isNull() & (upto >= rank), e["v"]).otherwise(acc["v"]).alias("v"))

        return F.aggregate("middle", seen, step)["v"]

    n = F.col("n")
    return g.select(key, ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"))


def signal_outcomes_of(features: DataFrame) -> DataFrame:
    """Per signal: rows raising it, share and median of the 8-row returns that follow, and the share over all rows."""
    crossed = (F.col("macd_histogram") < -FLAT) & (F.lag("macd_histogram").over(series_window()) > FLAT)
    rows = row_targets(features.withColumn("crossed", crossed), [SIGNAL_HORIZON]).where(F.col("target").isNotNull())
    signals = [
        ("overbought", -1, F.col("rsi_14") > OVERBOUGHT),
        ("oversold", 1, F.col("rsi_14") < OVERSOLD),
        ("upper_band", -1, F.col("bb_position") >= 1),
        ("macd_cross", -1, F.coalesce("crossed", F.lit(False))),
    ]
    # Three passes read these rows: for the shares, and for the medians' fences and middles.
    rows = store(rows.select("target", *[on.alias(name) for name, _, on in signals]), "signal_rows")
    raised = F.array(*[
        F.struct(F.lit(name).alias("signal"), F.col(name).alias("on"), (F.signum("target") == sign).cast("double").alias("hit")) for name, sign, _ in signals
    ])
    long = rows.select("target", F.explode(raised).alias("s")).select("target", "s.*")
    shares = long.groupBy("signal").agg(
        F.count(F.when(F.col("on"), 1)).alias("n"), F.avg(F.when(F.col("on"), F.col("hit"))).alias("hit_share"), F.avg("hit").alias("base_share")
    )
    names = features.sparkSession.createDataFrame([(name,) for name, *_ in signals], "signal string")
    medians = exact_medians(long.where("on"), "signal", "target")
    return names.join(shares, "signal", "left").join(medians, "signal", "left").select(
        "signal", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "hit_share", "base_share", F.col("median").alias("median_return")
    )


# ---------------------------------------------------------------- jobs


def pump_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pump-and-dump episodes of all series."""
    return pump_episodes_of(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))


def signal_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each chart signal is followed by the price move it announces."""
    return signal_outcomes_of(feature_frame_from_raw(read_table(spark, base_dir, "price_ticks")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUMP_EPISODES_SQL = f"""with recursive {INDICATORS_CTE},
runs as (
  select *, lead(trend_duration) over (partition by item_name, marketplace_provider order by rn0) as next_run from indicators
),
peaks as (select * from runs where trend_duration between 5 and 12 and rsi_14 > 70 and next_run < 0),
lows as (
  select p.item_name, p.marketplace_provider, p.rn0, arg_min(i.date, (i.spot_price, i.date)) as low_date, min(i.spot_price) as low_price
  from peaks p join indicators i
    on i.item_name = p.item_name and i.marketplace_provider = p.marketplace_provider and i.rn0 between p.rn0 + 1 and p.rn0 + 8
  group by all
)
select p.item_name, p.marketplace_provider, p.date, p.spot_price, cast(p.trend_duration as int), p.rsi_14,
       s.date, s.spot_price, l.low_date, l.low_price, p.spot_price / nullif(s.spot_price, 0) - 1, l.low_price / p.spot_price - 1
from peaks p
join indicators s on s.item_name = p.item_name and s.marketplace_provider = p.marketplace_provider and s.rn0 = p.rn0 - p.trend_duration
join lows l on l.item_name = p.item_name and l.marketplace_provider = p.marketplace_provider and l.rn0 = p.rn0"""

SIGNAL_OUTCOMES_SQL = f"""with recursive {INDICATORS_CTE},
ahead as (
  select *, lead(spot_price, 8) over w / nullif(spot_price, 0) - 1 as target, lag(macd_histogram) over w as prev
  from features window w as (partition by item_name, marketplace_provider order by date, category)
),
raised as (
  select s.signal, s.sign, target,
    case s.signal when 'overbought' then rsi_14 > 70 when 'oversold' then rsi_14 < 30 when 'upper_band' then bb_position >= 1
      else coalesce(macd_histogram < -1e-9 and prev > 1e-9, false) end as raises
  from ahead, (values ('overbought', -1), ('oversold', 1), ('upper_band', -1), ('macd_cross', -1)) s(signal, sign)
  where target is not null
)
select s.signal, count(*) filter (raises), avg(cast(sign(target) = r.sign as int)) filter (raises),
       avg(cast(sign(target) = r.sign as int)), median(target) filter (raises)
from (values ('overbought'), ('oversold'), ('upper_band'), ('macd_cross')) s(signal) left join raised r using (signal)
group by s.signal"""
