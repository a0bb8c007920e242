"""End-of-day bars and short-gap forward fill.

`daily_bars` reduces clean ticks to one row per (category, item, marketplace,
UTC day): the price of the latest tick (ties to the larger tick_id) and the
tick count.  This aggregation is what makes the rest of the engine safe
against skew: however many ticks one item receives, its series is at most
one row per calendar day, so every later per-series window is bounded.

`gap_filled_bars` adds up to `max_gap` forward-filled days after each bar,
but never past the next bar and never after the last one.  Instead of
densifying the whole calendar and dropping most of it again, each bar
generates only the days it may fill (`sequence(date, least(date+3,
next_date-1))`), so row growth is bounded by 4x the bar count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table, utc_date
from tidemark.sources.ticks import CLEAN_TICKS_CTE, clean_ticks

SERIES_KEYS = ["category", "item_name", "marketplace_provider"]
SERIES = ["item_name", "marketplace_provider"]
MAX_GAP_DAYS = 3
#: Ticks whose bars one task puts into order.
TICKS_PER_TASK = 250_000


def daily_bars_from_clean(clean: DataFrame) -> DataFrame:
    """Last tick price and tick count per series and UTC day."""
    return (
        clean.withColumn("date", utc_date("ts"))
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            F.max_by("spot_price", F.struct("ts", "tick_id")).alias("spot_price"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
    )


def partition_by_series(df: DataFrame, ticks: int) -> DataFrame:
    """Hash-partition on (item_name, marketplace_provider) once.

    Every later window (gap fill, all indicators, labels) clusters on this
    pair or a superset of it, so they share this one exchange.

    `ticks` bounds the rows' number before gaps are filled, and the number of
    tasks follows from it.  Spark would go by the size of the shuffled rows, and
    bars shrink there to a thirtieth of what a task needs to sort them.
    """
    if ticks <= TICKS_PER_TASK:
        return df.repartition(*SERIES)
    tasks = max(-(-ticks // TICKS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *SERIES)


def gap_fill(bars: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """Forward-fill at most `max_gap` days after each bar (keeps n_ticks, 0 on filled days)."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    bars = bars.withColumn("__next", F.lead("date").over(w))
    nxt = F.col("__next")
    last_day = F.when(nxt.isNull(), F.col("date")).otherwise(
        F.least(F.date_add("date", max_gap), F.date_sub(nxt, 1))
    )
    exploded = bars.select(
        *SERIES_KEYS,
        F.posexplode(F.sequence(F.col("date"), last_day)).alias("k", "day"),
        "spot_price",
        "n_ticks",
    )
    return exploded.select(
        *SERIES_KEYS,
        F.col("day").alias("date"),
        "spot_price",
        (F.col("k") > 0).alias("filled"),
        F.when(F.col("k") > 0, F.lit(0)).otherwise(F.col("n_ticks")).cast("bigint").alias("n_ticks"),
    )


def bars_from_raw(raw_ticks: DataFrame) -> DataFrame:
    return daily_bars_from_clean(clean_ticks(raw_ticks))


def filled_series_from_raw(raw_ticks: DataFrame) -> DataFrame:
    """Raw ticks -> gap-filled daily series, partitioned by series."""
    return gap_fill(partition_by_series(bars_from_raw(raw_ticks), raw_ticks.count()))


def series_profile_of(bars: DataFrame, filled: DataFrame, features: DataFrame) -> DataFrame:
    """Per-series bar/fill/gap summary and whether it is long enough to model."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    b = bars.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    prof = b.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("gap") > 4, 1)).alias("long_gaps"),
    )
    kept = filled.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("kept_days"))
    feat = features.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("feature_rows"))
    out = prof.join(kept, SERIES_KEYS, "left").join(feat, SERIES_KEYS, "left")
    return out.select(
        *SERIES_KEYS,
        "first_date",
        "last_date",
        "bars",
        F.coalesce("kept_days", F.lit(0)).cast("bigint").alias("kept_days"),
        F.col("long_gaps").cast("bigint").alias("long_gaps"),
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
        (F.coalesce("feature_rows", F.lit(0)) >= 9).alias("modelable"),
    )


# ---------------------------------------------------------------- jobs


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day bars from `price_ticks`."""
    return bars_from_raw(read_table(spark, base_dir, "price_ticks"))


def gap_filled_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars with gaps of up to three days forward-filled."""
    return filled_series_from_raw(read_table(spark, base_dir, "price_ticks")).drop("n_ticks")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BARS_CTE = CLEAN_TICKS_CTE + r""",
daily_bars as (
  select category, item_name, marketplace_provider, d as date,
         arg_max(spot_price, (ts, tick_id)) as spot_price, count(*) as n_ticks
  from (select *, cast(timezone('UTC', ts) as date) as d from clean_ticks)
  group by category, item_name, marketplace_provider, d
),
series_days as (
  select category, item_name, marketplace_provider, cast(g.day as date) as date
  from (select category, item_name, marketplace_provider, min(date) as lo, max(date) as hi
        from daily_bars group by all) s,
       generate_series(s.lo, s.hi, interval 1 day) g(day)
),
gap_filled as (
  select * from (
    select d.category, d.item_name, d.marketplace_provider, d.date,
           last_value(b.spot_price ignore nulls) over w as spot_price,
           last_value(b.date ignore nulls) over w as bar_date,
           b.date is null as filled
    from series_days d left join daily_bars b using (category, item_name, marketplace_provider, date)
    window w as (partition by d.category, d.item_name, d.marketplace_provider order by d.date
                 rows between unbounded preceding and current row))
  where date - bar_date <= 3
)"""

DAILY_BARS_SQL = f"""
with {BARS_CTE}
select category, item_name, marketplace_provider, date, spot_price, cast(n_ticks as bigint) as n_ticks from daily_bars
"""

GAP_FILLED_BARS_SQL = f"""
with {BARS_CTE}
select category, item_name, marketplace_provider, date, spot_price, filled from gap_filled
"""
