"""Technical indicators of daily price series.

A series is (item_name, marketplace_provider) ordered by date; indicators count
rows, not calendar days, over the gap-filled bars.  All of them are computed in
one pass over the sorted series (see `series`), so a task sorts its few narrow
columns once.  A ratio to a price of zero is null.

Warm-up: a k-row window is null until k rows exist.  The longest is the
20-row Bollinger band, so the feature frame starts at a series' 20th row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators.bars import BARS_CTE, SERIES, filled_series_from_raw, partition_by_series
from tidemark.operators.series import Indicator, along_series, averages, bands, changes, convergence, strength, trend, volatility
from tidemark.session import read_table

ORDER = ["date", "category"]
SMA_WINDOWS = (3, 7, 14)
MOMENTUM_LAGS = (3, 7)
VOLATILITY_WINDOW = 14
RSI_WINDOW = 14
MACD_SPANS = (12, 26, 9)
BOLLINGER_WINDOW = 20
BOLLINGER_SIGMAS = 2.0

INDICATOR_COLUMNS = [
    "sma_3", "sma_7", "sma_14", "mom_3", "mom_7", "volatility_14", "trend_duration", "rsi_14",
    "macd", "macd_signal", "macd_histogram", "bb_upper", "bb_middle", "bb_lower", "bb_position",
]
FEATURE_COLUMNS = ["category", "item_name", "marketplace_provider", "date", "spot_price"] + INDICATOR_COLUMNS


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy(*ORDER)


def with_row_index(df: DataFrame) -> DataFrame:
    """Rows gathered by series and put into order, numbered from 0 in `rn0`."""
    return df.withColumn("rn0", F.row_number().over(series_window()) - 1)


def with_indicators(df: DataFrame, *indicators: Indicator) -> DataFrame:
    return along_series(with_row_index(df), list(indicators))


def add_sma(df: DataFrame, windows=SMA_WINDOWS) -> DataFrame:
    return with_indicators(df, averages(windows))


def add_momentum(df: DataFrame, lags=MOMENTUM_LAGS) -> DataFrame:
    return with_indicators(df, changes(lags))


def add_volatility(df: DataFrame, k: int = VOLATILITY_WINDOW) -> DataFrame:
    return with_indicators(df, volatility(k))


def add_trend(df: DataFrame) -> DataFrame:
    """direction (flat days inherit, leading flats 0) and signed run length."""
    return with_indicators(df, trend)


def add_rsi(df: DataFrame, k: int = RSI_WINDOW) -> DataFrame:
    return with_indicators(df, strength(k))


def add_macd(df: DataFrame, spans=MACD_SPANS) -> DataFrame:
    return with_indicators(df, convergence(spans))


def add_bollinger(df: DataFrame, k: int = BOLLINGER_WINDOW, sigmas: float = BOLLINGER_SIGMAS) -> DataFrame:
    return with_indicators(df, bands(k, sigmas))


def add_all_indicators(filled: DataFrame) -> DataFrame:
    """Every indicator plus the helper columns daily_return, direction, rn0, all in one pass."""
    return with_indicators(
        filled, averages(SMA_WINDOWS), changes(MOMENTUM_LAGS), volatility(VOLATILITY_WINDOW), bands(BOLLINGER_WINDOW, BOLLINGER_SIGMAS),
        strength(RSI_WINDOW), trend, convergence(MACD_SPANS),
    )


def feature_frame_of(filled: DataFrame, own: dict[str, Callable[[WindowSpec], Column]] | None = None, ticks: int = 0) -> DataFrame:
    """Bars with the fifteen indicators; warm-up rows (any null indicator) removed.

    `own` adds a user's indicators: each name maps to a function that takes the
    series window (rows of one series in date order) and returns the column;
    `ticks`, the number of ticks behind the bars, spreads their work over tasks.
    """
    own = own or {}
    clash = sorted(set(own) & set(FEATURE_COLUMNS))
    if clash:
        raise ValueError(f"indicator names already taken: {clash}")
    df = add_all_indicators(filled).withColumn("trend_duration", F.col("trend_duration").cast("double"))
    if own:
        df = partition_by_series(df, ticks)
    df = df.select("*", *[indicator(series_window()).alias(name) for name, indicator in own.items()])
    return df.dropna(subset=[*INDICATOR_COLUMNS, *own]).select(*FEATURE_COLUMNS, *own)


def feature_frame_from_raw(raw_ticks: DataFrame, own: dict[str, Callable[[WindowSpec], Column]] | None = None) -> DataFrame:
    return feature_frame_of(filled_series_from_raw(raw_ticks), own, raw_ticks.count() if own else 0)


# ---------------------------------------------------------------- jobs


def sma_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_sma(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "sma_3", "sma_7", "sma_14")


def momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_momentum(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "mom_3", "mom_7")


def volatility_14(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_volatility(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "daily_return", "volatility_14")


def trend_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_trend(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "direction", "trend_duration")


def rsi_14(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_rsi(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "rsi_14")


def macd_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_macd(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "macd", "macd_signal", "macd_histogram")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_bollinger(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))
    return df.select(*SERIES, "date", "bb_upper", "bb_middle", "bb_lower", "bb_position")


def feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table: gap-filled bars with all fifteen indicators."""
    return feature_frame_from_raw(read_table(spark, base_dir, "price_ticks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The EMA reference is a recursive CTE.

INDICATORS_CTE = BARS_CTE + r""",
ind0 as (
  select *, row_number() over w - 1 as rn0,
         lag(spot_price) over w as prev,
         spot_price / nullif(lag(spot_price) over w, 0) - 1 as daily_return,
         coalesce(spot_price - lag(spot_price) over w, 0) as delta,
         sign(spot_price - lag(spot_price) over w) as step
  from gap_filled
  window w as (partition by item_name, marketplace_provider order by date, category)
),
ind1 as (
  select *,
    case when rn0 >= 2 then avg(spot_price) over (w rows between 2 preceding and current row) / nullif(spot_price, 0) - 1 end as sma_3,
    case when rn0 >= 6 then avg(spot_price) over (w rows between 6 preceding and current row) / nullif(spot_price, 0) - 1 end as sma_7,
    case when rn0 >= 13 then avg(spot_price) over (w rows between 13 preceding and current row) / nullif(spot_price, 0) - 1 end as sma_14,
    spot_price / nullif(lag(spot_price, 3) over w, 0) - 1 as mom_3,
    spot_price / nullif(lag(spot_price, 7) over w, 0) - 1 as mom_7,
    case when count(daily_return) over (w rows between 13 preceding and current row) = 14
         then stddev_samp(daily_return) over (w rows between 13 preceding and current row) end as volatility_14,
    case when rn0 >= 13 then 100 - 100 / (1 + avg(greatest(delta, 0)) over (w rows between 13 preceding and current row)
         / (avg(greatest(-delta, 0)) over (w rows between 13 preceding and current row) + 1e-8)) end as rsi_14,
    case when rn0 >= 19 then avg(spot_price) over (w rows between 19 preceding and current row) end as bb_m,
    case when rn0 >= 19 then stddev_samp(spot_price) over (w rows between 19 preceding and current row) end as bb_s,
    cast(coalesce(last_value(case when step <> 0 then step end ignore nulls) over (w rows between unbounded preceding and current row), 0) as int) as direction
  from ind0
  window w as (partition by item_name, marketplace_provider order by date, category)
),
ind2 as (
  select *, max(case when lag_dir is null or lag_dir <> direction then rn0 end)
              over (partition by item_name, marketplace_provider order by date, category
                    rows between unbounded preceding and current row) as run_start
  from (select *, lag(direction) over (partition by item_name, marketplace_provider order by date, category) as lag_dir from ind1)
),
ema_rec as (
  select item_name, marketplace_provider, rn0, spot_price as e12, spot_price as e26, cast(0.0 as double) as sig
  from ind0 where rn0 = 0
  union all
  select n.item_name, n.marketplace_provider, n.rn0,
         (2.0/13) * n.spot_price + (1 - 2.0/13) * r.e12,
         (2.0/27) * n.spot_price + (1 - 2.0/27) * r.e26,
         (2.0/10) * (((2.0/13) * n.spot_price + (1 - 2.0/13) * r.e12) - ((2.0/27) * n.spot_price + (1 - 2.0/27) * r.e26))
           + (1 - 2.0/10) * r.sig
  from ema_rec r join ind0 n
    on n.item_name = r.item_name and n.marketplace_provider = r.marketplace_provider and n.rn0 = r.rn0 + 1
),
indicators as (
  select i.category, i.item_name, i.marketplace_provider, i.date, i.spot_price, i.rn0, i.daily_return, i.direction,
         sma_3, sma_7, sma_14, mom_3, mom_7, volatility_14,
         direction * (i.rn0 - run_start + 1) as trend_duration, rsi_14,
         (e.e12 - e.e26) / nullif(i.spot_price, 0) as macd,
         e.sig / nullif(i.spot_price, 0) as macd_signal,
         (e.e12 - e.e26 - e.sig) / nullif(i.spot_price, 0) as macd_histogram,
         (bb_m + 2 * bb_s) / nullif(i.spot_price, 0) - 1 as bb_upper,
         bb_m / nullif(i.spot_price, 0) - 1 as bb_middle,
         (bb_m - 2 * bb_s) / nullif(i.spot_price, 0) - 1 as bb_lower,
         (i.spot_price - (bb_m - 2 * bb_s)) / (4 * bb_s + 1e-8) as bb_position
  from ind2 i join ema_rec e using (item_name, marketplace_provider, rn0)
),
features as (
  select category, item_name, marketplace_provider, date, spot_price, sma_3, sma_7, sma_14, mom_3, mom_7,
         volatility_14, cast(trend_duration as double) as trend_duration, rsi_14, macd, macd_signal, macd_histogram,
         bb_upper, bb_middle, bb_lower, bb_position
  from indicators
  where sma_3 is not null and sma_7 is not null and sma_14 is not null and mom_3 is not null and mom_7 is not null
    and volatility_14 is not null and trend_duration is not null and rsi_14 is not null and macd is not null
    and macd_signal is not null and macd_histogram is not null and bb_upper is not null and bb_middle is not null
    and bb_lower is not null and bb_position is not null
)"""

SMA_RATIOS_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, sma_3, sma_7, sma_14 from indicators"
MOMENTUM_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, mom_3, mom_7 from indicators"
VOLATILITY_14_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, daily_return, volatility_14 from indicators"
TREND_DURATION_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, direction, cast(trend_duration as int) as trend_duration from indicators"
RSI_14_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, rsi_14 from indicators"
MACD_RATIOS_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, macd, macd_signal, macd_histogram from indicators"
BOLLINGER_BANDS_SQL = f"with recursive {INDICATORS_CTE}\nselect item_name, marketplace_provider, date, bb_upper, bb_middle, bb_lower, bb_position from indicators"
FEATURE_FRAME_SQL = f"with recursive {INDICATORS_CTE}\nselect * from features"
