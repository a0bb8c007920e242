"""Model registry: manifest parsing, staleness, metric lookup, promotion, champions.

The registry holds one row per saved model bundle (a metadata table, small
next to the price data).  Per-fingerprint ordering questions (previous
bundle, running champion) use windows partitioned by source_fingerprint;
'latest' and 'champion' themselves are plain `max_by`/`min_by` aggregates.

Missing metrics read as +infinity, so "strictly lower RMSE" encodes every
promotion rule: a candidate without RMSE never wins, an incumbent without
RMSE always loses to a candidate that has one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table

RETRAIN_INTERVAL_DAYS = 7
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
MICROS_PER_DAY = 86_400_000_000
INF = float("inf")
ZONE_SUFFIX = r"(Z|z|[+-]\d{2}:?\d{2})$"
#: A time with an offset of whole hours, such as `10:00:00+02`.
HOUR_OFFSET = r":\d{2}(\.\d+)?[+-]\d{2}$"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text -> instant; text without an offset is UTC; bad text -> null."""
    t = F.trim(text)
    zoned = F.when(t.rlike(HOUR_OFFSET), F.concat(t, F.lit(":00"))).when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("timestamp")).otherwise(F.try_to_timestamp(zoned))


def metric_value(metrics: Column, name: str) -> Column:
    """Value of the first entry called `name`; +inf when absent or null."""
    first = F.get(F.filter(metrics, lambda m: m.getField("name") == F.lit(name)), 0)
    return F.coalesce(first.getField("value"), F.lit(INF))


def manifest_of(registry: DataFrame) -> DataFrame:
    def length(c):
        return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.size(c)).cast("int")

    return registry.select(
        "bundle_id",
        "source_fingerprint",
        parse_iso_utc(F.col("trained_at")).alias("trained_at_utc"),
        length("horizons").alias("n_horizons"),
        length("feature_columns").alias("n_features"),
        metric_value(F.col("metrics"), "rmse").alias("rmse"),
        metric_value(F.col("metrics"), "mape").alias("mape"),
    )


def _as_of_lit(as_of: dt.datetime | None) -> Column:
    a = as_of or DEFAULT_AS_OF
    if a.tzinfo is None:
        a = a.replace(tzinfo=dt.timezone.utc)
    micros = int((a - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    return F.lit(micros)


def _age_days(as_of: dt.datetime | None) -> Column:
    return (_as_of_lit(as_of) - F.unix_micros("trained_at_utc")) / F.lit(float(MICROS_PER_DAY))


def _is_current(fp: Column, as_of, interval_days) -> Column:
    age = _age_days(as_of)
    return (F.col("source_fingerprint") == fp) & F.col("trained_at_utc").isNotNull() & (age < interval_days)


def currency_of(manifest: DataFrame, fingerprint: str, as_of=None, interval_days: int = RETRAIN_INTERVAL_DAYS) -> DataFrame:
    return manifest.select(
        "bundle_id",
        F.coalesce(_is_current(F.lit(fingerprint), as_of, interval_days), F.lit(False)).alias("current"),
        _age_days(as_of).alias("age_days"),
    )


def latest_fingerprint(manifest: DataFrame) -> str | None:
    """Fingerprint of the most recently trained bundle (the default source to check)."""
    row = (
        manifest.where(F.col("trained_at_utc").isNotNull())
        .agg(F.max_by("source_fingerprint", F.struct("trained_at_utc", "bundle_id")).alias("f"))
        .first()
    )
    return row["f"] if row else None


def metric_lookup_of(registry: DataFrame, metric_name: str = "rmse") -> DataFrame:
    return registry.select("bundle_id", metric_value(F.col("metrics"), metric_name).alias("value"))


def promotions_of(manifest: DataFrame) -> DataFrame:
    timed = manifest.where(F.col("trained_at_utc").isNotNull())
    w = Window.partitionBy("source_fingerprint").orderBy("trained_at_utc", "bundle_id")
    prev = timed.select(
        "bundle_id",
        "rmse",
        F.lag("bundle_id").over(w).alias("incumbent_id"),
        F.lag("rmse").over(w).alias("incumbent_rmse"),
    )
    return prev.select(
        "bundle_id",
        "incumbent_id",
        F.when(F.col("incumbent_id").isNull(), F.lit(True)).otherwise(F.col("rmse") < F.col("incumbent_rmse")).alias("promote"),
    )


def champions_of(manifest: DataFrame) -> DataFrame:
    """Replay promotions against the running champion.

    With missing RMSE as +inf the replayed champion is the earliest bundle
    with the lowest RMSE, and each replacement is a new strict running
    minimum after the first bundle.
    """
    timed = manifest.where(F.col("trained_at_utc").isNotNull())
    w = Window.partitionBy("source_fingerprint").orderBy("trained_at_utc", "bundle_id")
    before = F.min("rmse").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = timed.withColumn("__replaces", before.isNotNull() & (F.col("rmse") < before))
    return flagged.groupBy("source_fingerprint").agg(
        F.min_by(F.struct("bundle_id", "rmse"), F.struct("rmse", "trained_at_utc", "bundle_id")).alias("c"),
        F.count(F.when(F.col("__replaces"), 1)).alias("replacements"),
    ).select("source_fingerprint", F.col("c.bundle_id").alias("champion_id"), F.col("c.rmse").alias("rmse"), F.col("replacements").cast("bigint"))


def latest_of(manifest: DataFrame) -> DataFrame:
    g = manifest.groupBy("source_fingerprint").agg(
        F.max_by(
            F.struct("bundle_id", "trained_at_utc", "rmse"),
            F.when(F.col("trained_at_utc").isNotNull(), F.struct("trained_at_utc", "bundle_id")),
        ).alias("l"),
        F.count(F.lit(1)).alias("bundles"),
    )
    return g.where(F.col("l").isNotNull()).select(
        "source_fingerprint", "l.bundle_id", "l.trained_at_utc", "l.rmse", F.col("bundles").cast("bigint")
    )


def retrain_of(manifest: DataFrame, as_of=None, interval_days: int = RETRAIN_INTERVAL_DAYS) -> DataFrame:
    cur = _is_current(F.col("source_fingerprint"), as_of, interval_days)
    g = manifest.groupBy("source_fingerprint").agg(
        F.max_by("bundle_id", F.when(cur, F.struct("trained_at_utc", "bundle_id"))).alias("bundle_id"),
        F.max(F.coalesce(cur, F.lit(False)).cast("int")).alias("__any"),
    )
    return g.select(
        "source_fingerprint",
        F.when(F.col("__any") == 1, "reuse").otherwise("retrain").alias("action"),
        F.when(F.col("__any") == 1, F.col("bundle_id")).alias("bundle_id"),
    )


def append_registry_row(row: dict, registry_path: str, spark: SparkSession) -> None:
    """Append one bundle row to a registry table (Parquet, schema of the registry)."""
    schema = (
        "bundle_id string, artifact_version int, trained_at string, source_fingerprint string, horizons array<int>, "
        "feature_columns array<string>, categorical_columns array<string>, "
        "best_params array<struct<name:string,value:double>>, metrics array<struct<name:string,value:double>>"
    )
    spark.createDataFrame([row], schema).write.mode("append").parquet(registry_path)


# ---------------------------------------------------------------- jobs


def _manifest(spark, base_dir):
    return manifest_of(read_table(spark, base_dir, "model_registry"))


def registry_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _manifest(spark, base_dir)


def bundle_is_current(spark: SparkSession, base_dir: str, fingerprint: str | None = None, as_of=None) -> DataFrame:
    """Default fingerprint: that of the most recently trained bundle."""
    m = _manifest(spark, base_dir)
    fp = fingerprint if fingerprint is not None else latest_fingerprint(m)
    return currency_of(m, fp, as_of)


def bundle_metric_lookup(spark: SparkSession, base_dir: str, metric_name: str = "rmse") -> DataFrame:
    return metric_lookup_of(read_table(spark, base_dir, "model_registry"), metric_name)


def promotion_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotions_of(_manifest(spark, base_dir))


def registry_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    return champions_of(_manifest(spark, base_dir))


def latest_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_of(_manifest(spark, base_dir))


def retrain_decision(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return retrain_of(_manifest(spark, base_dir), as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MANIFEST_CTE = r"""
manifest as (
  select bundle_id, source_fingerprint,
    case when trim(trained_at) = '' then null
         when regexp_matches(trim(trained_at), '(Z|z|[+-]\d{2}:?\d{2})$') then try_cast(trim(trained_at) as timestamptz)
         else try_cast(trim(trained_at) || '+00:00' as timestamptz) end as trained_at_utc,
    cast(len(horizons) as int) as n_horizons, cast(len(feature_columns) as int) as n_features,
    coalesce(list_filter(metrics, lambda m: m.name = 'rmse')[1].value, 'inf'::double) as rmse,
    coalesce(list_filter(metrics, lambda m: m.name = 'mape')[1].value, 'inf'::double) as mape
  from model_registry
)"""

REGISTRY_MANIFEST_SQL = f"with {MANIFEST_CTE}\nselect * from manifest"

BUNDLE_IS_CURRENT_SQL = f"""with {MANIFEST_CTE},
f as (select arg_max(source_fingerprint, (trained_at_utc, bundle_id)) as fp from manifest where trained_at_utc is not null),
a as (select bundle_id, source_fingerprint, trained_at_utc,
        (epoch_us(timestamptz '2025-07-01 00:00:00+00') - epoch_us(trained_at_utc)) / 86400000000.0 as age_days
      from manifest)
select bundle_id,
  coalesce(source_fingerprint = (select fp from f) and trained_at_utc is not null and age_days < 7, false) as current,
  age_days
from a"""

BUNDLE_METRIC_LOOKUP_SQL = """
select bundle_id, coalesce(list_filter(metrics, lambda m: m.name = 'rmse')[1].value, 'inf'::double) as value
from model_registry"""

PROMOTION_DECISION_SQL = f"""with {MANIFEST_CTE}
select bundle_id, incumbent_id,
  case when incumbent_id is null then true else rmse < incumbent_rmse end as promote
from (select bundle_id, rmse,
        lag(bundle_id) over w as incumbent_id, lag(rmse) over w as incumbent_rmse
      from manifest where trained_at_utc is not null
      window w as (partition by source_fingerprint order by trained_at_utc, bundle_id))"""

REGISTRY_CHAMPION_SQL = f"""with recursive {MANIFEST_CTE},
ordered as (
  select source_fingerprint, bundle_id, rmse,
         row_number() over (partition by source_fingerprint order by trained_at_utc, bundle_id) as k
  from manifest where trained_at_utc is not null
),
replay as (
  select source_fingerprint, k, bundle_id as champion_id, rmse as champion_rmse, 0 as replacements
  from ordered where k = 1
  union all
  select r.source_fingerprint, o.k,
    case when o.rmse < r.champion_rmse then o.bundle_id else r.champion_id end,
    case when o.rmse < r.champion_rmse then o.rmse else r.champion_rmse end,
    r.replacements + case when o.rmse < r.champion_rmse then 1 else 0 end
  from replay r join ordered o on o.source_fingerprint = r.source_fingerprint and o.k = r.k + 1
)
select source_fingerprint, champion_id, champion_rmse as rmse, cast(replacements as bigint) as replacements
from (select *, row_number() over (partition by source_fingerprint order by k desc) as last from replay)
where last = 1"""

LATEST_BUNDLE_SQL = f"""with {MANIFEST_CTE}
select source_fingerprint,
  arg_max(bundle_id, (trained_at_utc, bundle_id)) filter (where trained_at_utc is not null) as bundle_id,
  max(trained_at_utc) as trained_at_utc,
  arg_max(rmse, (trained_at_utc, bundle_id)) filter (where trained_at_utc is not null) as rmse,
  cast(count(*) as bigint) as bundles
from manifest group by source_fingerprint
having count(trained_at_utc) > 0"""

RETRAIN_DECISION_SQL = f"""with {MANIFEST_CTE},
c as (select *, trained_at_utc is not null
        and (epoch_us(timestamptz '2025-07-01 00:00:00+00') - epoch_us(trained_at_utc)) / 86400000000.0 < 7 as cur
      from manifest)
select source_fingerprint,
  case when bool_or(coalesce(cur, false)) then 'reuse' else 'retrain' end as action,
  arg_max(bundle_id, (trained_at_utc, bundle_id)) filter (where cur) as bundle_id
from c group by source_fingerprint"""
