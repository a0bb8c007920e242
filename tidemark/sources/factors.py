"""Market-wide daily factors (liquidity, active players) as a date dimension.

The factor tables have one row per date; the filled table spans every day
between the earliest and latest date of either input, so its size is
bounded by the calendar (about 365 rows a year), not by the tick volume.
That bound is why its window runs unpartitioned and why it may be
broadcast into the feature table.

Fill rule per column: a value missing on a date takes the nearest earlier
value at most 2 days back, else the median of the column's non-null input
values (mean of the two middle values for an even count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table

FACTOR_FILL_DAYS = 2
FACTOR_COLUMNS = ["liquidity_vol", "players"]


def factor_medians_of(liquidity: DataFrame, players: DataFrame) -> DataFrame:
    """One row: exact medians of both factor columns over non-null values."""
    liq = liquidity.agg(F.median(F.col("liquidity_vol").cast("double")).alias("liquidity_median")).withColumn(
        "players_median", F.lit(None).cast("double")
    )
    ply = players.agg(F.median(F.col("players").cast("double")).alias("players_median")).withColumn(
        "liquidity_median", F.lit(None).cast("double")
    )
    both = liq.unionByName(ply)
    return both.agg(F.max("liquidity_median").alias("liquidity_median"), F.max("players_median").alias("players_median"))


def medians_as_values(liquidity: DataFrame, players: DataFrame) -> tuple[float | None, float | None]:
    """The two medians as Python scalars (a single one-row result)."""
    row = factor_medians_of(liquidity, players).first()
    return row["liquidity_median"], row["players_median"]


def daily_factors_of(liquidity: DataFrame, players: DataFrame, fill_days: int = FACTOR_FILL_DAYS) -> DataFrame:
    liq = liquidity.select("date", F.col("liquidity_vol").cast("double").alias("liquidity_vol"))
    ply = players.select("date", F.col("players").cast("double").alias("players"))
    span = liq.select("date").unionByName(ply.select("date")).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    med_liq, med_ply = medians_as_values(liquidity, players)
    dense = days.join(liq, "date", "left").join(ply, "date", "left")
    # The date dimension is bounded by the calendar span; one ordered pass suffices.
    w = Window.orderBy("date").rowsBetween(-fill_days, Window.currentRow)
    return dense.select(
        "date",
        F.coalesce(F.last("liquidity_vol", ignorenulls=True).over(w), F.lit(med_liq).cast("double")).alias("liquidity_vol"),
        F.coalesce(F.last("players", ignorenulls=True).over(w), F.lit(med_ply).cast("double")).alias("players"),
    )


# ---------------------------------------------------------------- jobs


def daily_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One gap-free row per date of liquidity and player counts."""
    return daily_factors_of(read_table(spark, base_dir, "daily_liquidity"), read_table(spark, base_dir, "daily_players"))


def factor_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medians of both daily factors (the fill fallback)."""
    return factor_medians_of(read_table(spark, base_dir, "daily_liquidity"), read_table(spark, base_dir, "daily_players"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACTORS_CTE = r"""
factor_medians as (
  select (select median(cast(liquidity_vol as double)) from daily_liquidity) as liquidity_median,
         (select median(cast(players as double)) from daily_players) as players_median
),
factor_days as (
  select cast(g.d as date) as date
  from (select min(date) as lo, max(date) as hi from
          (select date from daily_liquidity union all select date from daily_players)) s,
       generate_series(s.lo, s.hi, interval 1 day) g(d)
),
daily_factors as (
  select f.date,
    coalesce(last_value(cast(l.liquidity_vol as double) ignore nulls) over w, (select liquidity_median from factor_medians)) as liquidity_vol,
    coalesce(last_value(cast(p.players as double) ignore nulls) over w, (select players_median from factor_medians)) as players
  from factor_days f
  left join daily_liquidity l on l.date = f.date
  left join daily_players p on p.date = f.date
  window w as (order by f.date rows between 2 preceding and current row)
)"""

DAILY_FACTORS_SQL = f"with {FACTORS_CTE}\nselect date, liquidity_vol, players from daily_factors"
FACTOR_MEDIANS_SQL = f"with {FACTORS_CTE}\nselect liquidity_median, players_median from factor_medians"
