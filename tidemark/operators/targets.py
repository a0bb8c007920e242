"""Labels and chronological splits.

Row-step labels: the target of a row for horizon h is the price h rows
later in the same series divided by this price, minus 1; 16 `lead`s in one
window operator, then one explode to long form.  Calendar labels use RANGE
frames on the day number instead (value exactly h days later), still one
window operator and no self-join.

The split date comes from the distinct dates of the feature table (bounded
by the calendar), so ranking them needs no partitioning; only that one
scalar reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.bars import partition_by_series
from tidemark.operators.enrich import ENRICHED_CTE
from tidemark.operators.indicators import INDICATORS_CTE, ORDER, feature_frame_from_raw
from tidemark.session import checkpoint_dir, read_table

SERIES = ["item_name", "marketplace_provider"]
HORIZONS = list(range(1, 17))
DEFAULT_HORIZONS = [8]
TRAIN_RATIO = 0.8


def row_targets(features: DataFrame, horizons=HORIZONS, partition=SERIES) -> DataFrame:
    """(series, date, horizon, target_date, target) for every row with a row h later."""
    w = Window.partitionBy(*partition).orderBy(*ORDER)
    p = F.col("spot_price")
    leads = features.select(
        "*",
        *[F.lead("date", h).over(w).alias(f"__d{h}") for h in horizons],
        *[(F.try_divide(F.lead("spot_price", h).over(w), p) - F.lit(1.0)).alias(f"__t{h}") for h in horizons],
    )
    packed = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"__d{h}").alias("target_date"), F.col(f"__t{h}").alias("target")) for h in horizons]
    )
    long = leads.select(*features.columns, F.explode(packed).alias("t"))
    return long.where(F.col("t.target_date").isNotNull()).select(*features.columns, "t.horizon", "t.target_date", "t.target")


def target_arrays(features: DataFrame, horizons=HORIZONS, partition=SERIES) -> DataFrame:
    """Every row with `targets`: one return for each horizon, null without a row h later."""
    w = Window.partitionBy(*partition).orderBy(*ORDER)
    later = [F.try_divide(F.lead("spot_price", h).over(w), F.col("spot_price")) - F.lit(1.0) for h in horizons]
    return features.withColumn("targets", F.array(*later))


def calendar_targets_of(features: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Targets measured exactly h calendar days ahead (missing day -> no row)."""
    day = F.unix_date("date")
    df = features.withColumn("__day", day)
    w = Window.partitionBy(*SERIES).orderBy("__day")
    p = F.col("spot_price")
    framed = df.select(
        *SERIES,
        "date",
        *[F.count(F.lit(1)).over(w.rangeBetween(h, h)).alias(f"__n{h}") for h in horizons],
        *[(F.try_divide(F.max("spot_price").over(w.rangeBetween(h, h)), p) - F.lit(1.0)).alias(f"__t{h}") for h in horizons],
    )
    packed = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"__n{h}").alias("n"), F.col(f"__t{h}").alias("target")) for h in horizons]
    )
    long = framed.select(*SERIES, "date", F.explode(packed).alias("t"))
    return long.where(F.col("t.n") > 0).select(*SERIES, "date", "t.horizon", "t.target")


def distinct_dates_of(df: DataFrame) -> DataFrame:
    """date, 0-based position, rows on it, rows on earlier dates."""
    per_date = df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    # Bounded by the calendar: a few hundred rows per year.
    w = Window.orderBy("date")
    return per_date.select(
        "date",
        (F.row_number().over(w) - 1).cast("bigint").alias("position"),
        "rows",
        F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("cum_rows_before"),
    )


def split_point(df: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """One row: n_dates, split_position, split_date (not yet checked)."""
    dates = distinct_dates_of(df)
    n = dates.agg(F.count(F.lit(1)).alias("n_dates"))
    pos = F.greatest(F.lit(1), F.least(F.col("n_dates") - 1, F.floor(F.col("n_dates") * F.lit(ratio)))).cast("bigint")
    n = n.select("n_dates", pos.alias("split_position"))
    return n.join(dates.select(F.col("position").alias("split_position"), F.col("date").alias("split_date")), "split_position", "left").select(
        F.col("n_dates").cast("bigint"), "split_position", "split_date"
    )


def split_date_value(df: DataFrame, ratio: float = TRAIN_RATIO):
    """The cut date as a Python date; fails on empty input or fewer than 2 dates."""
    row = split_point(df, ratio).first()
    if row is None or row["n_dates"] == 0:
        raise ValueError("cannot split an empty feature table")
    if row["n_dates"] < 2:
        raise ValueError("need at least 2 distinct dates for a chronological split")
    return row["split_date"]


def with_side(df: DataFrame, split_date) -> DataFrame:
    return df.withColumn("side", F.when(F.col("date") < F.lit(split_date), "train").otherwise("test"))


def split_counts_of(df: DataFrame, split_date) -> DataFrame:
    sided = with_side(df, split_date)
    agg = sided.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct("item_name", "marketplace_provider").alias("series"),
    )
    sides = df.sparkSession.createDataFrame([("train",), ("test",)], "side string")
    return sides.join(agg, "side", "left").select(
        "side", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "dates", "series"]]
    )


def labelled_rows(df: DataFrame, split_date, horizons=DEFAULT_HORIZONS, require_test_labels: bool = True) -> DataFrame:
    """Rows of each side labelled within that side only (no look-ahead across the cut).

    Keeps every input column plus side, horizon, target_date and target.
    """
    sided = with_side(df, split_date)
    out = row_targets(sided, horizons, partition=SERIES + ["side"])
    if require_test_labels and out.where(F.col("side") == "test").limit(1).count() == 0:
        raise ValueError(
            "the test side has no labelled rows: each series needs more than max(horizons) rows after the split date"
        )
    return out


# ---------------------------------------------------------------- jobs


def by_series(features: DataFrame, base_dir: str) -> DataFrame:
    """Rows made from `price_ticks`, gathered by series for the windows that label them."""
    return partition_by_series(features, read_table(features.sparkSession, base_dir, "price_ticks").count())


def price_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    f = feature_rows(spark, base_dir)
    return row_targets(by_series(f, base_dir)).select(
        *SERIES, "date", "horizon", "target_date", "target"
    )


def calendar_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    f = feature_rows(spark, base_dir).drop("category")
    return calendar_targets_of(by_series(f, base_dir))


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_frame_from_raw(read_table(spark, base_dir, "price_ticks"))
    return features.select(*SERIES, "category", "date", "spot_price")


def split_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series, category, date and price of the model input rows, checkpointed once.

    Factors and metadata add columns to the feature rows but never a row, so
    they are left out.  The split date, the side counts and the labels all
    read this table; the checkpoint (in the shared checkpoint folder) keeps
    them from rebuilding ticks, bars and indicators for each of those passes.
    """
    checkpoint_dir(spark)
    return feature_rows(spark, base_dir).checkpoint(eager=True)


def temporal_split_date(spark: SparkSession, base_dir: str) -> DataFrame:
    df = split_input(spark, base_dir)
    split_date_value(df)
    return split_point(df)


def split_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = split_input(spark, base_dir)
    return split_counts_of(df, split_date_value(df))


def labelled_split(spark: SparkSession, base_dir: str) -> DataFrame:
    df = split_input(spark, base_dir)
    out = labelled_rows(by_series(df, base_dir), split_date_value(df))
    return out.select("side", *SERIES, "date", "horizon", "target")


def distinct_feature_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_dates_of(feature_rows(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRICE_TARGETS_SQL = f"""with recursive {INDICATORS_CTE}
select item_name, marketplace_provider, date, horizon, target_date, target from (
  select f.item_name, f.marketplace_provider, f.date, h.horizon,
    lead(f.date, h.horizon) over w as target_date,
    lead(f.spot_price, h.horizon) over w / nullif(f.spot_price, 0) - 1 as target
  from features f, range(1, 17) h(horizon)
  window w as (partition by f.item_name, f.marketplace_provider, h.horizon order by f.date, f.category))
where target_date is not null"""

CALENDAR_TARGETS_SQL = f"""with recursive {INDICATORS_CTE}
select a.item_name, a.marketplace_provider, a.date, cast(h.horizon as int) as horizon,
       b.spot_price / nullif(a.spot_price, 0) - 1 as target
from features a, range(1, 17) h(horizon)
join features b on b.item_name = a.item_name and b.marketplace_provider = a.marketplace_provider
  and b.date = a.date + cast(h.horizon as int)"""

SPLIT_CTE = ENRICHED_CTE + r""",
feature_dates as (
  select date, row_number() over (order by date) - 1 as position, count(*) as rows
  from enriched group by date
),
split as (
  select n as n_dates, p as split_position, (select date from feature_dates where position = p) as split_date
  from (select n, greatest(1, least(n - 1, cast(floor(n * 0.8) as bigint))) as p
        from (select count(*) as n from feature_dates))
)"""

TEMPORAL_SPLIT_DATE_SQL = f"with recursive {SPLIT_CTE}\nselect cast(n_dates as bigint) as n_dates, cast(split_position as bigint) as split_position, split_date from split"

SPLIT_ROW_COUNTS_SQL = f"""with recursive {SPLIT_CTE}
select side, cast(count(*) as bigint) as rows, cast(count(distinct date) as bigint) as dates,
       cast(count(distinct (item_name, marketplace_provider)) as bigint) as series
from (select *, case when date < (select split_date from split) then 'train' else 'test' end as side from enriched)
group by side"""

LABELLED_SPLIT_SQL = f"""with recursive {SPLIT_CTE}
select side, item_name, marketplace_provider, date, 8 as horizon, target from (
  select *, lead(spot_price, 8) over w / nullif(spot_price, 0) - 1 as target, lead(date, 8) over w as nd
  from (select *, case when date < (select split_date from split) then 'train' else 'test' end as side from enriched)
  window w as (partition by item_name, marketplace_provider, side order by date, category))
where nd is not null"""

DISTINCT_FEATURE_DATES_SQL = f"""with recursive {SPLIT_CTE}
select date, cast(position as bigint) as position, cast(rows as bigint) as rows,
       cast(coalesce(sum(rows) over (order by date rows between unbounded preceding and 1 preceding), 0) as bigint) as cum_rows_before
from feature_dates"""
