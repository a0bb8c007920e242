"""High-volatility regimes: runs of rows above the series' own 90th percentile.

The percentile is an exact window aggregate over each series (a series is
at most one row per calendar day), the runs are gaps-and-islands over the
same series window, and each regime is one group of the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.indicators import INDICATORS_CTE, ORDER, feature_frame_from_raw
from tidemark.session import read_table

SERIES = ["item_name", "marketplace_provider"]
REGIME_PERCENTILE = 0.9
TIE_TOLERANCE = 1e-12


def regimes_of(features: DataFrame, pct: float = REGIME_PERCENTILE) -> DataFrame:
    whole = Window.partitionBy(*SERIES)
    w = Window.partitionBy(*SERIES).orderBy(*ORDER)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = features.select(*SERIES, "date", "category", "volatility_14").withColumn(
        "p90", F.percentile(F.col("volatility_14"), F.lit(pct)).over(whole)
    )
    # A value equal to p90 up to rounding noise is not above it.
    above = F.col("volatility_14") > F.col("p90") + F.lit(TIE_TOLERANCE) * F.abs(F.col("p90"))
    df = df.withColumn("hot", F.coalesce(above, F.lit(False)))
    df = df.withColumn("__prev_hot", F.lag("hot").over(w)).withColumn("__next_date", F.lead("date").over(w))
    starts = F.col("hot") & F.coalesce(~F.col("__prev_hot"), F.lit(True))
    df = df.withColumn("__run", F.sum(starts.cast("int")).over(running))
    return (
        df.where(F.col("hot"))
        .groupBy(*SERIES, "__run")
        .agg(
            F.min("date").alias("start_date"),
            F.max_by("__next_date", "date").alias("__after"),
            F.max("date").alias("__last"),
            F.count(F.lit(1)).alias("hot_rows"),
            F.first("p90").alias("p90"),
        )
        .select(
            *SERIES, "start_date", F.coalesce("__after", "__last").alias("end_date"), F.col("hot_rows").cast("bigint"), "p90"
        )
    )


def volatility_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return regimes_of(feature_frame_from_raw(read_table(spark, base_dir, "price_ticks")))


VOLATILITY_REGIMES_SQL = f"""with recursive {INDICATORS_CTE},
v as (
  select item_name, marketplace_provider, date, category, volatility_14,
    quantile_cont(volatility_14, 0.9) over (partition by item_name, marketplace_provider) as p90
  from features
),
h as (
  select *, coalesce(volatility_14 > p90 + 1e-12 * abs(p90), false) as hot,
    lag(coalesce(volatility_14 > p90 + 1e-12 * abs(p90), false)) over w as prev_hot,
    lead(date) over w as next_date
  from v window w as (partition by item_name, marketplace_provider order by date, category)
),
r as (
  select *, sum(case when hot and (prev_hot is null or not prev_hot) then 1 else 0 end)
    over (partition by item_name, marketplace_provider order by date, category rows between unbounded preceding and current row) as run
  from h
)
select item_name, marketplace_provider, min(date) as start_date,
  coalesce(arg_max_null(next_date, date), max(date)) as end_date, cast(count(*) as bigint) as hot_rows, any_value(p90) as p90
from r where hot group by item_name, marketplace_provider, run"""
