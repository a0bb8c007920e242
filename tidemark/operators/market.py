"""Market analytics over ticks and bars: delays, spreads, sketches, indices, outliers.

Grouping keys are chosen so that no group can hold an unbounded share of
the rows: per (marketplace, month) and (category, month) aggregates are
combined map-side; per (item, date) groups hold at most one bar per
marketplace; the outlier check joins each tick to its own day's bar on
(series, date) instead of running a window over a whole series' ticks, so
a series with a third of all ticks is still spread over hundreds of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.bars import BARS_CTE, SERIES_KEYS, bars_from_raw, daily_bars_from_clean, filled_series_from_raw, partition_by_series
from tidemark.operators.indicators import INDICATOR_COLUMNS, INDICATORS_CTE, add_all_indicators, add_volatility
from tidemark.session import read_table, utc_date
from tidemark.sources.ticks import clean_ticks

DAY_SECONDS = 86_400
APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10_000
OUTLIER_LOW, OUTLIER_HIGH = 0.2, 5.0


def busiest_item(clean: DataFrame) -> str | None:
    """Item with the most clean ticks (ties to the smallest name)."""
    per_item = clean.groupBy("item_name").agg(F.count(F.lit(1)).alias("n"))
    row = per_item.orderBy(F.desc("n"), F.asc("item_name")).select("item_name").first()
    return row["item_name"] if row else None


def late_ticks_of(clean: DataFrame) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    df = clean.select("marketplace_provider", F.trunc(utc_date("ts"), "month").alias("month"), delay.alias("delay"))
    return df.groupBy("marketplace_provider", "month").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("delay") > DAY_SECONDS, 1)).alias("late_1d"),
        F.max("delay").alias("max_delay_s"),
    ).select(
        "marketplace_provider", "month", "ticks", F.col("late_1d").cast("bigint"), "max_delay_s",
        (F.col("late_1d") / F.col("ticks")).alias("late_share"),
    )


def price_spread_of(bars: DataFrame) -> DataFrame:
    g = bars.groupBy("item_name", "date").agg(
        F.count_distinct("marketplace_provider").alias("providers"),
        F.min("spot_price").alias("min_price"),
        F.max("spot_price").alias("max_price"),
        F.min(F.struct("spot_price", "marketplace_provider")).alias("cheap"),
    )
    return g.where(F.col("providers") >= 2).select(
        "item_name", "date", F.col("providers").cast("bigint"), "min_price", "max_price",
        (F.try_divide(F.col("max_price"), F.col("min_price")) - F.lit(1.0)).alias("spread"),
        F.col("cheap.marketplace_provider").alias("cheapest"),
    )


def approx_distinct_of(clean: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return clean.groupBy("category", F.trunc(utc_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.approx_count_distinct("item_name", rsd).alias("items"),
        F.approx_count_distinct(F.struct("item_name", "marketplace_provider"), rsd).alias("series"),
    )


def approx_quantiles_of(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("spot_price", [0.05, 0.5, 0.95], accuracy)
    g = bars.groupBy("category", "date").agg(F.count(F.lit(1)).alias("bars"), q.alias("q"))
    return g.select("category", "date", "bars", F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q95"))


def category_index_of(filled: DataFrame) -> DataFrame:
    """Equal-weighted mean daily return per category and date, compounded.

    The per-(category, date) table is bounded by categories x calendar days,
    so the running product over dates runs on aggregated rows only.
    """
    r = add_volatility(filled).select("category", "date", "daily_return")
    g = r.groupBy("category", "date").agg(
        F.count("daily_return").alias("series"), F.avg("daily_return").alias("mean_return")
    ).where(F.col("series") > 0)
    w = Window.partitionBy("category").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "category", "date", F.col("series").cast("bigint"), "mean_return",
        F.product(F.lit(1.0) + F.col("mean_return")).over(w).alias("index"),
    )


def hot_series_of(filled: DataFrame, item: str) -> DataFrame:
    df = add_all_indicators(filled.where(F.col("item_name") == F.lit(item)))
    cond = None
    for c in INDICATOR_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).select("item_name", "marketplace_provider", "date", "spot_price", "sma_7", "rsi_14", "macd", "n_ticks")


def price_outliers_of(clean: DataFrame, bars: DataFrame) -> DataFrame:
    """Ticks far from the previous day's bar (ratio < 0.2 or > 5)."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    prev = bars.select(*SERIES_KEYS, "date", F.lag("spot_price").over(w).alias("prev_price"))
    t = clean.withColumn("date", utc_date("ts"))
    j = t.join(prev, SERIES_KEYS + ["date"], "inner")
    ratio = F.col("spot_price") / F.col("prev_price")
    j = j.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0)).withColumn("ratio", ratio)
    return j.where((F.col("ratio") < OUTLIER_LOW) | (F.col("ratio") > OUTLIER_HIGH)).select(
        "tick_id", "item_name", "marketplace_provider", "ts", "spot_price", "prev_price", "ratio"
    )


def series_skew_of(bars: DataFrame) -> DataFrame:
    """Ticks and bars of every series, their shares of all, and the same for its whole item."""
    per = bars.groupBy(*SERIES_KEYS).agg(F.sum("n_ticks").alias("ticks"), F.count(F.lit(1)).alias("bars"))
    items = per.groupBy("item_name").agg(F.sum("ticks").alias("item_ticks"), F.sum("bars").alias("item_bars"))
    total = items.agg(
        F.sum("item_ticks").alias("ticks"), F.sum("item_bars").alias("bars"),
        F.min_by("item_name", F.struct(-F.col("item_ticks"), "item_name")).alias("busiest"),
    ).first()
    return per.join(items, "item_name").select(
        *SERIES_KEYS, "ticks", "bars",
        (F.col("ticks") / F.lit(total["ticks"])).alias("tick_share"), (F.col("bars") / F.lit(total["bars"])).alias("bar_share"),
        (F.col("item_ticks") / F.lit(total["ticks"])).alias("item_tick_share"),
        (F.col("item_bars") / F.lit(total["bars"])).alias("item_bar_share"),
        (F.col("item_name") == F.lit(total["busiest"])).alias("busiest"),
    )


# ---------------------------------------------------------------- jobs


def _clean(spark, base_dir):
    return clean_ticks(read_table(spark, base_dir, "price_ticks"))


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_ticks_of(_clean(spark, base_dir))


def provider_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_spread_of(bars_from_raw(read_table(spark, base_dir, "price_ticks")))


def approx_distinct_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_of(_clean(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles_of(bars_from_raw(read_table(spark, base_dir, "price_ticks")))


def category_return_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_index_of(filled_series_from_raw(read_table(spark, base_dir, "price_ticks")))


def hot_series_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "price_ticks")
    return hot_series_of(filled_series_from_raw(raw), busiest_item(clean_ticks(raw)))


def hot_series_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ticks and bars held by each series, to size the salting of busy items."""
    return series_skew_of(bars_from_raw(read_table(spark, base_dir, "price_ticks")))


def tick_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    return price_outliers_of(clean, daily_bars_from_clean(clean))


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidemark.operators.bars import series_profile_of
    from tidemark.operators.indicators import feature_frame_of

    raw = read_table(spark, base_dir, "price_ticks")
    bars = partition_by_series(bars_from_raw(raw), raw.count())
    filled = filled_series_from_raw(raw)
    return series_profile_of(bars, filled, feature_frame_of(filled))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATE_TICK_REPORT_SQL = f"""with {BARS_CTE}
select marketplace_provider, month, cast(count(*) as bigint) as ticks,
  cast(count(*) filter (where delay > 86400) as bigint) as late_1d, max(delay) as max_delay_s,
  count(*) filter (where delay > 86400) / count(*) as late_share
from (select marketplace_provider, cast(date_trunc('month', cast(timezone('UTC', ts) as date)) as date) as month,
             (epoch_us(received_at) - epoch_us(ts)) / 1e6 as delay from clean_ticks)
group by marketplace_provider, month"""

PROVIDER_PRICE_SPREAD_SQL = f"""with {BARS_CTE}
select item_name, date, cast(count(distinct marketplace_provider) as bigint) as providers,
  min(spot_price) as min_price, max(spot_price) as max_price,
  max(spot_price) / nullif(min(spot_price), 0) - 1 as spread,
  arg_min(marketplace_provider, (spot_price, marketplace_provider)) as cheapest
from daily_bars group by item_name, date
having count(distinct marketplace_provider) >= 2"""

CATEGORY_RETURN_INDEX_SQL = f"""with recursive {INDICATORS_CTE},
cat_daily as (
  select category, date, count(daily_return) as series, avg(daily_return) as mean_return
  from ind0 group by category, date having count(daily_return) > 0
)
select category, date, cast(series as bigint) as series, mean_return,
  product(1 + mean_return) over (partition by category order by date rows between unbounded preceding and current row) as index
from cat_daily"""

HOT_SERIES_BARS_SQL = f"""with recursive {INDICATORS_CTE},
hot as (
  select item_name from clean_ticks group by item_name order by count(*) desc, item_name limit 1
)
select i.item_name, i.marketplace_provider, i.date, i.spot_price, i.sma_7, i.rsi_14, i.macd,
       cast(coalesce(b.n_ticks, 0) as bigint) as n_ticks
from indicators i
left join daily_bars b on b.category = i.category and b.item_name = i.item_name
  and b.marketplace_provider = i.marketplace_provider and b.date = i.date
where i.item_name = (select item_name from hot)
  and sma_3 is not null and sma_7 is not null and sma_14 is not null and mom_3 is not null and mom_7 is not null
  and volatility_14 is not null and trend_duration is not null and rsi_14 is not null and macd is not null
  and macd_signal is not null and macd_histogram is not null and bb_upper is not null and bb_middle is not null
  and bb_lower is not null and bb_position is not null"""

TICK_PRICE_OUTLIERS_SQL = f"""with {BARS_CTE},
t as (select *, cast(timezone('UTC', ts) as date) as d from clean_ticks),
j as (
  select t.tick_id, t.item_name, t.marketplace_provider, t.ts, t.spot_price, b.spot_price as prev_price
  from t asof join daily_bars b
    on b.category = t.category and b.item_name = t.item_name
   and b.marketplace_provider = t.marketplace_provider and t.d > b.date
)
select *, spot_price / prev_price as ratio from j
where prev_price <> 0 and (spot_price / prev_price < 0.2 or spot_price / prev_price > 5)"""

SERIES_PROFILE_SQL = f"""with recursive {INDICATORS_CTE},
b as (
  select category, item_name, marketplace_provider, min(date) as first_date, max(date) as last_date,
         count(*) as bars, count(*) filter (where gap > 4) as long_gaps
  from (select *, date - lag(date) over (partition by category, item_name, marketplace_provider order by date) as gap
        from daily_bars)
  group by all
),
k as (select category, item_name, marketplace_provider, count(*) as kept_days from gap_filled group by all),
f as (select category, item_name, marketplace_provider, count(*) as feature_rows from features group by all)
select b.category, b.item_name, b.marketplace_provider, first_date, last_date, cast(bars as bigint) as bars,
  cast(coalesce(kept_days, 0) as bigint) as kept_days, cast(long_gaps as bigint) as long_gaps,
  cast(coalesce(feature_rows, 0) as bigint) as feature_rows, coalesce(feature_rows, 0) >= 9 as modelable
from b left join k using (category, item_name, marketplace_provider)
left join f using (category, item_name, marketplace_provider)"""

HOT_SERIES_SKEW_REPORT_SQL = f"""with recursive {BARS_CTE},
per as (select category, item_name, marketplace_provider, sum(n_ticks) as ticks, count(*) as bars from daily_bars group by all),
items as (select item_name, sum(ticks) as t, sum(bars) as b from per group by all)
select category, item_name, marketplace_provider, cast(ticks as bigint), bars,
       ticks / (select sum(t) from items), bars / (select sum(b) from items),
       t / (select sum(t) from items), b / (select sum(b) from items),
       item_name = (select item_name from items order by t desc, item_name limit 1)
from per join items using (item_name)"""
