"""Forecast evaluation: metrics, confidence, pinball loss, band checks, export.

All metrics are single hash aggregations over the forecast log grouped by
(bundle_id, horizon): partial aggregates are combined map-side, so even a
bundle that made a third of all forecasts costs one small shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table, store, utc_date, work_dir
from tidemark.sources.ticks import CLEAN_TICKS_CTE, clean_ticks

QUANTILES = [(0.05, "p5"), (0.5, "p50"), (0.95, "p95")]
RETURN_EPS = 2.220446049250313e-16
P50_FLOOR = 1e-6
NAIVE_HORIZON = 8
NAIVE_Z = 1.645

EXPORT_COLUMNS = [
    "forecast_id", "item_name", "marketplace_provider", "current_date", "predicted_date", "current_price",
    "true_price", "P5", "Prediction_P50", "P95", "Confidence_Score",
]


def confidence(p5: Column, p50: Column, p95: Column) -> Column:
    """clip(1 - (p95 - p5) / p50, 0, 1), p50 = 0 read as 1e-6; null when a quantile is missing."""
    m = F.when(p50 == 0, F.lit(P50_FLOOR)).otherwise(p50)
    raw = F.lit(1.0) - (p95 - p5) / m
    return F.when(raw.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))


def price_metrics(df: DataFrame, group: list[str], y: str, p: str, base: str) -> DataFrame:
    """n, rmse, mape (%), directional accuracy (%) of price forecasts per group."""
    yc, pc, bc = F.col(y), F.col(p), F.col(base)
    scored = df.where(yc.isNotNull() & pc.isNotNull())
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(yc - pc, 2))).alias("rmse"),
        (F.avg(F.when(yc != 0, F.abs(yc - pc) / F.abs(yc))) * 100).alias("mape"),
        (F.avg((F.signum(yc - bc) == F.signum(pc - bc)).cast("double")) * 100).alias("directional_accuracy"),
    )


def holdout_metrics_of(log: DataFrame) -> DataFrame:
    return price_metrics(log, ["bundle_id", "horizon"], "true_price", "p50", "current_price")


def confidence_of(log: DataFrame) -> DataFrame:
    return log.select(
        "forecast_id",
        confidence(F.col("p5"), F.col("p50"), F.col("p95")).alias("confidence"),
        (F.col("p5") > F.col("p95")).alias("crossed"),
    )


def pinball_of(log: DataFrame) -> DataFrame:
    y = F.col("true_price")
    parts = F.array(*[F.struct(F.lit(q).alias("quantile"), F.col(c).alias("p")) for q, c in QUANTILES])
    long = log.select("bundle_id", "horizon", y.alias("y"), F.explode(parts).alias("q"))
    long = long.where(F.col("y").isNotNull() & F.col("q.p").isNotNull())
    d = F.col("y") - F.col("q.p")
    q = F.col("q.quantile")
    return long.groupBy("bundle_id", "horizon", F.col("q.quantile").alias("quantile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.greatest(q * d, (q - 1) * d)).alias("pinball")
    )


def return_metrics_of(log: DataFrame) -> DataFrame:
    ok = log.where(F.col("true_price").isNotNull() & F.col("p50").isNotNull() & (F.col("current_price") != 0))
    y = F.col("true_price") / F.col("current_price") - 1
    p = F.col("p50") / F.col("current_price") - 1
    return ok.groupBy("bundle_id", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(RETURN_EPS))).alias("mape_return"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse_return"),
    )


def r2_of(df: DataFrame, group: list[str], y: str, p: str) -> DataFrame:
    """1 - SSE/SST per group in one aggregation; null when all true values are equal."""
    scored = df.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col(y) - F.col(p), 2)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        (F.min(y) < F.max(y)).alias("differ"),
    )
    return agg.select(*group, "n", F.when(F.col("differ"), F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


def export_of(log: DataFrame) -> DataFrame:
    return log.select(
        "forecast_id",
        "item_name",
        "marketplace_provider",
        "current_date",
        F.date_add("current_date", F.col("horizon")).alias("predicted_date"),
        "current_price",
        "true_price",
        F.col("p5").alias("P5"),
        F.col("p50").alias("Prediction_P50"),
        F.col("p95").alias("P95"),
        confidence(F.col("p5"), F.col("p50"), F.col("p95")).alias("Confidence_Score"),
    )


def write_export(export: DataFrame, out_dir: str) -> None:
    """Delimited text with a header, plus the same rows as a Parquet table."""
    export.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "csv"))
    export.write.mode("overwrite").parquet(os.path.join(out_dir, "table"))


def settle(log: DataFrame, clean: DataFrame) -> DataFrame:
    """The forecast log with the true price filled in where the predicted day's market price has arrived.

    Adds observed_price (latest clean tick of the predicted day) and
    newly_settled.  A stored true price is never changed.
    """
    key = ["item_name", "marketplace_provider", "predicted_date"]
    observed = clean.withColumn("predicted_date", utc_date("ts")).groupBy(*key).agg(
        F.max_by("spot_price", F.struct("ts", "tick_id")).alias("observed_price")
    )
    joined = log.join(observed, key, "left")
    return joined.withColumn("newly_settled", F.col("true_price").isNull() & F.col("observed_price").isNotNull()).withColumn(
        "true_price", F.coalesce("true_price", "observed_price")
    )


def crossing_report_of(log: DataFrame) -> DataFrame:
    lo = F.least("p5", "p95")
    hi = F.greatest("p5", "p95")
    y = F.col("true_price")
    return log.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("p5") > F.col("p95"), 1)).alias("crossed"),
        F.count(F.when(F.col("p50").isNull(), 1)).alias("p50_null"),
        F.count(F.when(F.col("p50").isNotNull() & ((F.col("p50") < lo) | (F.col("p50") > hi)), 1)).alias("p50_outside"),
        F.count(y).alias("scored"),
        F.count(F.when(y.isNotNull() & (y >= lo) & (y <= hi), 1)).alias("covered"),
    ).select(
        "bundle_id",
        *[F.col(c).cast("bigint") for c in ["rows", "crossed", "p50_null", "p50_outside", "scored", "covered"]],
        F.when(F.col("scored") > 0, F.col("covered") / F.col("scored")).alias("coverage"),
    )


def naive_forecasts(features: DataFrame, horizon: int = NAIVE_HORIZON) -> DataFrame:
    """Closed-form momentum forecaster over the feature table."""
    w = Window.partitionBy("item_name", "marketplace_provider").orderBy("date", "category")
    price = F.col("spot_price")
    s = F.col("volatility_14") * F.lit(horizon ** 0.5) * F.lit(NAIVE_Z)
    df = features.select(
        "item_name", "marketplace_provider", "date", "spot_price",
        (price * (1 + F.col("mom_7"))).alias("P50"),
        (price * (1 + F.col("mom_7") - s)).alias("P5"),
        (price * (1 + F.col("mom_7") + s)).alias("P95"),
        F.lead("spot_price", horizon).over(w).alias("truth"),
    )
    return df.dropna(subset=["P50", "P5", "P95", "truth", "spot_price"])


def naive_metrics_of(features: DataFrame) -> DataFrame:
    f = naive_forecasts(features)
    y, p, b = F.col("truth"), F.col("P50"), F.col("spot_price")
    return f.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        (F.avg(F.when(y != 0, F.abs(y - p) / F.abs(y))) * 100).alias("mape"),
        (F.avg((F.signum(y - b) == F.signum(p - b)).cast("double")) * 100).alias("directional_accuracy"),
        F.avg(((y >= F.col("P5")) & (y <= F.col("P95"))).cast("double")).alias("coverage"),
    )


def band_series_of(filled: DataFrame, log: DataFrame, item: str, provider: str, bundle: str, horizon: int = 8) -> DataFrame:
    actual = filled.where((F.col("item_name") == item) & (F.col("marketplace_provider") == provider)).select(
        "date", F.col("spot_price").alias("actual")
    )
    fc = log.where(
        (F.col("item_name") == item) & (F.col("marketplace_provider") == provider)
        & (F.col("bundle_id") == bundle) & (F.col("horizon") == horizon)
    )
    landing = fc.groupBy(F.col("predicted_date").alias("date")).agg(
        F.max_by(F.struct("p5", "p50", "p95"), F.struct("current_date", "forecast_id")).alias("f")
    )
    return actual.join(landing, "date", "full").select("date", "actual", "f.p5", "f.p50", "f.p95")


# ---------------------------------------------------------------- jobs


def _log(spark, base_dir):
    return read_table(spark, base_dir, "forecast_log")


def holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_metrics_of(_log(spark, base_dir))


def forecast_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return confidence_of(_log(spark, base_dir))


def pinball_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return pinball_of(_log(spark, base_dir))


def return_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return return_metrics_of(_log(spark, base_dir))


def r2_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return r2_of(_log(spark, base_dir), ["bundle_id", "horizon"], "true_price", "p50")


def forecast_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the export of all stored forecasts, as text and as a table, and return the table's rows."""
    path = work_dir(spark, "forecast_export")
    write_export(export_of(_log(spark, base_dir)), path)
    return spark.read.parquet(os.path.join(path, "table"))


def quantile_crossing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return crossing_report_of(_log(spark, base_dir))


def drift_of(log: DataFrame) -> DataFrame:
    """Median percentage error per bundle and month, next to the bundle's month before."""
    error = F.abs(F.col("true_price") - F.col("p50")) / F.abs("true_price") * 100
    months = log.where("p50 is not null and true_price != 0").groupBy("bundle_id", F.trunc("predicted_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.median(error).alias("median_error")
    )
    before = F.lag("median_error").over(Window.partitionBy("bundle_id").orderBy("month"))
    return months.withColumn("previous_error", before).withColumn("grew", F.coalesce(F.col("median_error") > F.col("previous_error"), F.lit(False)))


def settle_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle the stored forecasts, keep the settled log in the shared folder and report each forecast."""
    settled = settle(read_table(spark, base_dir, "forecast_log"), clean_ticks(read_table(spark, base_dir, "price_ticks")))
    return store(settled, "settled_forecasts").select("forecast_id", "observed_price", "true_price", "newly_settled")


def forecast_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift_of(read_table(spark, base_dir, "forecast_log"))


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidemark.operators.indicators import feature_frame_from_raw

    return naive_metrics_of(feature_frame_from_raw(read_table(spark, base_dir, "price_ticks")))


def forecast_band_series(
    spark: SparkSession, base_dir: str, item_name: str | None = None, provider: str = "ledgerhub", bundle_id: str | None = None
) -> DataFrame:
    """Actual prices and re-dated h=8 bands of one series.

    Defaults: the busiest item (most clean ticks), marketplace 'ledgerhub',
    and the smallest bundle id with horizon-8 forecasts for that series.
    """
    from tidemark.operators.bars import filled_series_from_raw
    from tidemark.operators.market import busiest_item
    from tidemark.sources.ticks import clean_ticks

    raw = read_table(spark, base_dir, "price_ticks")
    log = _log(spark, base_dir)
    if item_name is None:
        item_name = busiest_item(clean_ticks(raw))
    if bundle_id is None:
        row = (
            log.where((F.col("item_name") == item_name) & (F.col("marketplace_provider") == provider) & (F.col("horizon") == 8))
            .agg(F.min("bundle_id").alias("b"))
            .first()
        )
        bundle_id = row["b"] if row else None
    return band_series_of(filled_series_from_raw(raw), log, item_name, provider, bundle_id)


# ---------------------------------------------------------------- reference SQL (DuckDB)

HOLDOUT_METRICS_SQL = """
select bundle_id, horizon, cast(count(*) as bigint) as n,
  sqrt(avg((true_price - p50) ^ 2)) as rmse,
  avg(case when true_price <> 0 then abs(true_price - p50) / abs(true_price) end) * 100 as mape,
  avg(case when sign(true_price - current_price) = sign(p50 - current_price) then 1.0 else 0.0 end) * 100 as directional_accuracy
from forecast_log where true_price is not null and p50 is not null
group by bundle_id, horizon"""

FORECAST_CONFIDENCE_SQL = """
select forecast_id,
  case when p5 + p50 + p95 is not null then greatest(0.0, least(1.0, 1 - (p95 - p5) / (case when p50 = 0 then 1e-6 else p50 end))) end as confidence,
  p5 > p95 as crossed
from forecast_log"""

PINBALL_LOSS_SQL = """
select bundle_id, horizon, cast(q as double) as quantile, cast(count(*) as bigint) as n,
       avg(greatest(q * (true_price - p), (q - 1) * (true_price - p))) as pinball
from (select bundle_id, horizon, true_price, 0.05 as q, p5 as p from forecast_log
      union all select bundle_id, horizon, true_price, 0.5, p50 from forecast_log
      union all select bundle_id, horizon, true_price, 0.95, p95 from forecast_log)
where true_price is not null and p is not null
group by bundle_id, horizon, q"""

RETURN_METRICS_SQL = """
select bundle_id, horizon, cast(count(*) as bigint) as n,
  avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) as mape_return,
  sqrt(avg((y - p) ^ 2)) as rmse_return
from (select bundle_id, horizon, true_price / current_price - 1 as y, p50 / current_price - 1 as p
      from forecast_log where true_price is not null and p50 is not null and current_price <> 0)
group by bundle_id, horizon"""

R2_SCORE_SQL = """
select bundle_id, horizon, cast(count(*) as bigint) as n,
  case when min(true_price) < max(true_price) then 1 - sum((true_price - p50) ^ 2) / sum((true_price - m) ^ 2) end as r2
from (select *, avg(true_price) over (partition by bundle_id, horizon) as m
      from forecast_log where true_price is not null and p50 is not null)
group by bundle_id, horizon"""

FORECAST_EXPORT_SQL = """
select forecast_id, item_name, marketplace_provider, current_date, cast(current_date + horizon as date) as predicted_date,
  current_price, true_price, p5 as P5, p50 as Prediction_P50, p95 as P95,
  case when p5 + p50 + p95 is not null then greatest(0.0, least(1.0, 1 - (p95 - p5) / (case when p50 = 0 then 1e-6 else p50 end))) end as Confidence_Score
from forecast_log"""

QUANTILE_CROSSING_REPORT_SQL = """
select bundle_id, cast(count(*) as bigint) as rows,
  cast(count(*) filter (where p5 > p95) as bigint) as crossed,
  cast(count(*) filter (where p50 is null) as bigint) as p50_null,
  cast(count(*) filter (where p50 is not null and (p50 < least(p5, p95) or p50 > greatest(p5, p95))) as bigint) as p50_outside,
  cast(count(true_price) as bigint) as scored,
  cast(count(*) filter (where true_price is not null and true_price >= least(p5, p95) and true_price <= greatest(p5, p95)) as bigint) as covered,
  case when count(true_price) > 0 then
    count(*) filter (where true_price is not null and true_price >= least(p5, p95) and true_price <= greatest(p5, p95)) / count(true_price) end as coverage
from forecast_log group by bundle_id"""


def _indicators_cte():
    from tidemark.operators.indicators import INDICATORS_CTE

    return INDICATORS_CTE


NAIVE_FORECAST_METRICS_SQL = f"""with recursive {_indicators_cte()},
nf as (
  select spot_price, spot_price * (1 + mom_7) as p50,
    spot_price * (1 + mom_7 - volatility_14 * sqrt(8) * 1.645) as p5,
    spot_price * (1 + mom_7 + volatility_14 * sqrt(8) * 1.645) as p95,
    lead(spot_price, 8) over (partition by item_name, marketplace_provider order by date, category) as truth
  from features
)
select cast(count(*) as bigint) as n, sqrt(avg((truth - p50) ^ 2)) as rmse,
  avg(case when truth <> 0 then abs(truth - p50) / abs(truth) end) * 100 as mape,
  avg(case when sign(truth - spot_price) = sign(p50 - spot_price) then 1.0 else 0.0 end) * 100 as directional_accuracy,
  avg(case when truth >= p5 and truth <= p95 then 1.0 else 0.0 end) as coverage
from nf where truth is not null and p50 is not null and p5 is not null and p95 is not null"""

FORECAST_BAND_SERIES_SQL = f"""with recursive {_indicators_cte()},
hot as (select item_name from clean_ticks group by item_name order by count(*) desc, item_name limit 1),
pick as (
  select min(bundle_id) as bundle_id from forecast_log
  where item_name = (select item_name from hot) and marketplace_provider = 'ledgerhub' and horizon = 8
),
a as (
  select date, spot_price as actual from gap_filled
  where item_name = (select item_name from hot) and marketplace_provider = 'ledgerhub'
),
f as (
  select predicted_date as date, arg_max_null(p5, (current_date, forecast_id)) as p5,
         arg_max_null(p50, (current_date, forecast_id)) as p50, arg_max_null(p95, (current_date, forecast_id)) as p95
  from forecast_log
  where item_name = (select item_name from hot) and marketplace_provider = 'ledgerhub' and horizon = 8
    and bundle_id = (select bundle_id from pick)
  group by predicted_date
)
select coalesce(a.date, f.date) as date, a.actual, f.p5, f.p50, f.p95
from a full outer join f on a.date = f.date"""

FORECAST_DRIFT_SQL = """
with months as (
  select bundle_id, cast(date_trunc('month', predicted_date) as date) as month, count(*) as n,
    median(abs(true_price - p50) / abs(true_price) * 100) as median_error
  from forecast_log where p50 is not null and true_price <> 0 group by 1, 2)
select *, lag(median_error) over w as previous_error, coalesce(median_error > lag(median_error) over w, false) as grew
from months window w as (partition by bundle_id order by month)"""

SETTLE_FORECASTS_SQL = f"""with recursive {CLEAN_TICKS_CTE},
observed as (
  select item_name, marketplace_provider, cast(timezone('UTC', ts) as date) as predicted_date, arg_max(spot_price, (ts, tick_id)) as p
  from clean_ticks group by all
)
select forecast_id, p, coalesce(true_price, p), true_price is null and p is not null
from forecast_log left join observed using (item_name, marketplace_provider, predicted_date)"""
