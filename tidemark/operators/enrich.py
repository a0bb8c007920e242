"""Feature enrichment: daily factors by date, catalog metadata by item name.

Both side tables are dimensions.  The factor table is bounded by the
calendar; the metadata table grows with the catalog, so Spark chooses the
join by its size.  Joining on item_name is skew-safe: the feature table has at
most one row per (item, marketplace, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.indicators import FEATURE_COLUMNS, INDICATORS_CTE, feature_frame_from_raw
from tidemark.session import read_table
from tidemark.sources.catalog import CATALOG_CTE, METADATA_COLUMNS, metadata_from_catalog
from tidemark.sources.factors import FACTORS_CTE, daily_factors_of, medians_as_values

KEY = ["item_name", "marketplace_provider", "date"]

# Values given to feature rows whose item has no catalog entry.
METADATA_DEFAULTS = {
    "rarity_ordinal": 0,
    "is_stattrak": 0,
    "is_souvenir": 0,
    "min_float": 0.0,
    "max_float": 0.0,
    "float_range": 0.0,
    "collection": "Unknown",
    "weapon_name": "Unknown",
}

ENRICHED_COLUMNS = FEATURE_COLUMNS + ["liquidity_vol", "players"] + METADATA_COLUMNS


def attach_factors(features: DataFrame, liquidity: DataFrame, players: DataFrame) -> DataFrame:
    """Left-join the filled daily factors; dates outside their span get the medians."""
    factors = daily_factors_of(liquidity, players)
    med_liq, med_ply = medians_as_values(liquidity, players)
    # One row a day: sent to all tasks, so that the feature rows stay where they are.
    joined = features.join(F.broadcast(factors), "date", "left")
    return joined.withColumn(
        "liquidity_vol", F.coalesce(F.col("liquidity_vol"), F.lit(med_liq).cast("double"))
    ).withColumn("players", F.coalesce(F.col("players"), F.lit(med_ply).cast("double")))


def attach_metadata(features: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join metadata on exact item_name; unmatched rows get defaults and matched=false."""
    meta = metadata.withColumn("__matched", F.lit(True))
    base = features.drop(*[c for c in METADATA_COLUMNS if c in features.columns])
    joined = base.join(meta, "item_name", "left")
    out = joined.withColumn("matched", F.coalesce(F.col("__matched"), F.lit(False))).drop("__matched")
    for c, v in METADATA_DEFAULTS.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out.withColumn("rarity_ordinal", F.col("rarity_ordinal").cast("int")).withColumn(
        "is_stattrak", F.col("is_stattrak").cast("int")
    ).withColumn("is_souvenir", F.col("is_souvenir").cast("int"))


def coverage_of(with_meta: DataFrame) -> DataFrame:
    """Rows and distinct items of the feature table, and how many matched the catalog."""
    return with_meta.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("matched"), 1)).alias("matched_rows"),
        F.count_distinct("item_name").alias("total_items"),
        F.count_distinct(F.when(F.col("matched"), F.col("item_name"))).alias("matched_items"),
    ).select(*[F.col(c).cast("bigint") for c in ["total_rows", "matched_rows", "total_items", "matched_items"]])


def enrich(features: DataFrame, liquidity: DataFrame, players: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feature frame + daily factors + catalog metadata (the model input table)."""
    with_f = attach_factors(features, liquidity, players)
    with_m = attach_metadata(with_f, metadata_from_catalog(catalog))
    return with_m.select(*ENRICHED_COLUMNS)


def enriched_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(
        feature_frame_from_raw(read_table(spark, base_dir, "price_ticks")),
        read_table(spark, base_dir, "daily_liquidity"),
        read_table(spark, base_dir, "daily_players"),
        read_table(spark, base_dir, "item_catalog"),
    )


# ---------------------------------------------------------------- jobs


def join_external_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_frame_from_raw(read_table(spark, base_dir, "price_ticks"))
    out = attach_factors(features, read_table(spark, base_dir, "daily_liquidity"), read_table(spark, base_dir, "daily_players"))
    return out.select(*KEY, "liquidity_vol", "players")


def join_item_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_frame_from_raw(read_table(spark, base_dir, "price_ticks"))
    out = attach_metadata(features, metadata_from_catalog(read_table(spark, base_dir, "item_catalog")))
    return out.select(*KEY, "matched", *METADATA_COLUMNS)


def metadata_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_frame_from_raw(read_table(spark, base_dir, "price_ticks")).select("item_name", "marketplace_provider", "date")
    return coverage_of(attach_metadata(features, metadata_from_catalog(read_table(spark, base_dir, "item_catalog"))))


def enriched_feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full model input table."""
    return enriched_from_tables(spark, base_dir)


def categorical_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidemark.plans.matrix import cardinality_of

    return cardinality_of(enriched_from_tables(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENRICHED_CTE = INDICATORS_CTE + "," + FACTORS_CTE + "," + CATALOG_CTE + r""",
with_factors as (
  select f.*,
    coalesce(d.liquidity_vol, (select liquidity_median from factor_medians)) as liquidity_vol,
    coalesce(d.players, (select players_median from factor_medians)) as players
  from features f left join daily_factors d using (date)
),
with_meta as (
  select f.*, m.item_name is not null as matched,
    coalesce(m.rarity_ordinal, 0) as rarity_ordinal, coalesce(m.is_stattrak, 0) as is_stattrak,
    coalesce(m.is_souvenir, 0) as is_souvenir, coalesce(m.min_float, 0.0) as min_float,
    coalesce(m.max_float, 0.0) as max_float, coalesce(m.float_range, 0.0) as float_range,
    coalesce(m.collection, 'Unknown') as collection, coalesce(m.weapon_name, 'Unknown') as weapon_name
  from with_factors f left join catalog_metadata m using (item_name)
),
enriched as (
  select category, item_name, marketplace_provider, date, spot_price, sma_3, sma_7, sma_14, mom_3, mom_7,
         volatility_14, trend_duration, rsi_14, macd, macd_signal, macd_histogram, bb_upper, bb_middle, bb_lower,
         bb_position, liquidity_vol, players, rarity_ordinal, is_stattrak, is_souvenir, min_float, max_float,
         float_range, collection, weapon_name
  from with_meta
)"""

JOIN_EXTERNAL_FACTORS_SQL = f"with recursive {ENRICHED_CTE}\nselect item_name, marketplace_provider, date, liquidity_vol, players from with_factors"
JOIN_ITEM_METADATA_SQL = (
    f"with recursive {ENRICHED_CTE}\nselect item_name, marketplace_provider, date, matched, rarity_ordinal, is_stattrak, "
    "is_souvenir, min_float, max_float, float_range, collection, weapon_name from with_meta"
)
METADATA_COVERAGE_SQL = f"""with recursive {ENRICHED_CTE}
select cast(count(*) as bigint) as total_rows, cast(count(*) filter (where matched) as bigint) as matched_rows,
       cast(count(distinct item_name) as bigint) as total_items,
       cast(count(distinct item_name) filter (where matched) as bigint) as matched_items
from with_meta"""
ENRICHED_FEATURE_FRAME_SQL = f"with recursive {ENRICHED_CTE}\nselect * from enriched"
CATEGORICAL_CARDINALITY_SQL = f"""with recursive {ENRICHED_CTE}
select column_name, cast(distinct_values as bigint) as distinct_values, distinct_values > 255 as dropped from (
  select 'category' as column_name, count(distinct coalesce(category, 'nan')) as distinct_values from enriched
  union all select 'marketplace_provider', count(distinct coalesce(marketplace_provider, 'nan')) from enriched
  union all select 'collection', count(distinct coalesce(collection, 'nan')) from enriched
  union all select 'weapon_name', count(distinct coalesce(weapon_name, 'nan')) from enriched)"""
