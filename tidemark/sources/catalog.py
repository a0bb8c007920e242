"""Item catalog snapshot -> static metadata dimension keyed by market name.

Each catalog entry describes an item family; market names are expanded
from it: for every allowed prefix ('' always, 'StatTrak™ ' when the
family has StatTrak variants, 'Souvenir ' when it has souvenir variants)
and every wear condition, `prefix + base + ' (' + wear + ')'` (just
`prefix + base` for families without wears).  When two entries produce the
same market name the first in (entry_pos, prefix, wear) order wins; this is
a `min(struct)` aggregation, so it is partition-independent and combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

# Rarity grade name -> ordinal; names not listed map to 0.
RARITY_ORDINALS = {
    "Common Grade": 1,
    "Plain Grade": 2,
    "Select Grade": 3,
    "Select": 3,
    "Limited": 4,
    "Guarded": 5,
    "Veiled": 6,
    "Exceptional": 6,
    "Banned": 7,
}

# Market-name prefixes in expansion order: (position, text).
STATTRAK_PREFIX = "StatTrak™ "
SOUVENIR_PREFIX = "Souvenir "

METADATA_COLUMNS = [
    "rarity_ordinal", "is_stattrak", "is_souvenir", "min_float", "max_float", "float_range",
    "collection", "weapon_name",
]


def _rarity_map():
    pairs = []
    for k, v in RARITY_ORDINALS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry with normalised metadata fields."""
    is_st = F.coalesce(F.col("stattrak"), F.lit(False)).cast("int")
    is_sv = F.coalesce(F.col("souvenir"), F.lit(False)).cast("int")
    mn = F.coalesce(F.col("min_float"), F.lit(0.0))
    mx = F.coalesce(F.col("max_float"), F.lit(1.0))
    return catalog.select(
        "entry_pos",
        F.regexp_replace(F.col("name"), r"^★*\s*", "").alias("base"),
        F.coalesce(F.try_element_at(_rarity_map(), F.col("rarity.name")), F.lit(0)).cast("int").alias("rarity_ordinal"),
        is_st.alias("is_stattrak"),
        is_sv.alias("is_souvenir"),
        mn.alias("min_float"),
        mx.alias("max_float"),
        (mx - mn).alias("float_range"),
        F.coalesce(F.get(F.col("collections"), 0).getField("name"), F.lit("None")).alias("collection"),
        F.coalesce(F.col("weapon.name"), F.lit("Unknown")).alias("weapon_name"),
        F.col("wears"),
    )


def metadata_from_catalog(catalog: DataFrame) -> DataFrame:
    """Static metadata, one row per market item name."""
    e = catalog_entries(catalog)
    prefixes = F.filter(
        F.array(
            F.struct(F.lit(0).alias("pos"), F.lit("").alias("text")),
            F.when(F.col("is_stattrak") == 1, F.struct(F.lit(1).alias("pos"), F.lit(STATTRAK_PREFIX).alias("text"))),
            F.when(F.col("is_souvenir") == 1, F.struct(F.lit(2).alias("pos"), F.lit(SOUVENIR_PREFIX).alias("text"))),
        ),
        lambda p: p.isNotNull(),
    )
    wear_names = F.transform(F.coalesce(F.col("wears"), F.array()), lambda w: w.getField("name"))
    # No wears -> one entry with an empty suffix; otherwise one per wear, in order.
    suffixes = F.when(
        F.size(wear_names) == 0, F.array(F.struct(F.lit(0).alias("pos"), F.lit("").alias("text")))
    ).otherwise(
        F.transform(
            wear_names,
            lambda w, i: F.struct((i + 1).alias("pos"), F.concat(F.lit(" ("), w, F.lit(")")).alias("text")),
        )
    )
    expanded = (
        e.withColumn("p", F.explode(prefixes))
        .withColumn("s", F.explode(suffixes))
        .withColumn("item_name", F.concat(F.col("p.text"), F.col("base"), F.col("s.text")))
        .where(F.col("item_name").isNotNull())
    )
    winner = expanded.groupBy("item_name").agg(
        F.min(F.struct(F.col("entry_pos"), F.col("p.pos").alias("ppos"), F.col("s.pos").alias("spos"), *METADATA_COLUMNS)).alias("m")
    )
    return winner.select("item_name", *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS])


# ---------------------------------------------------------------- jobs


def catalog_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata dimension expanded from `item_catalog`."""
    return metadata_from_catalog(read_table(spark, base_dir, "item_catalog"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_CTE = r"""
catalog_entries as (
  select entry_pos,
    regexp_replace(name, '^★*\s*', '') as base,
    cast(coalesce(case rarity.name
      when 'Common Grade' then 1 when 'Plain Grade' then 2 when 'Select Grade' then 3 when 'Select' then 3
      when 'Limited' then 4 when 'Guarded' then 5 when 'Veiled' then 6 when 'Exceptional' then 6
      when 'Banned' then 7 end, 0) as int) as rarity_ordinal,
    case when stattrak then 1 else 0 end as is_stattrak,
    case when souvenir then 1 else 0 end as is_souvenir,
    coalesce(min_float, 0.0) as min_float,
    coalesce(max_float, 1.0) as max_float,
    coalesce(max_float, 1.0) - coalesce(min_float, 0.0) as float_range,
    coalesce(collections[1].name, 'None') as collection,
    coalesce(weapon.name, 'Unknown') as weapon_name,
    coalesce(wears, []) as wears
  from item_catalog
),
catalog_prefixes as (
  select * from (values (0, ''), (1, 'StatTrak™ '), (2, 'Souvenir ')) t(ppos, prefix)
),
catalog_suffixes as (
  select entry_pos, 0 as spos, '' as suffix from catalog_entries where len(wears) = 0
  union all
  select entry_pos, i as spos, ' (' || wears[i].name || ')' as suffix
  from catalog_entries, range(1, len(wears) + 1) r(i)
),
catalog_expanded as (
  select e.*, p.ppos, s.spos, p.prefix || e.base || s.suffix as item_name
  from catalog_entries e
  join catalog_prefixes p on p.ppos = 0 or (p.ppos = 1 and e.is_stattrak = 1) or (p.ppos = 2 and e.is_souvenir = 1)
  join catalog_suffixes s on s.entry_pos = e.entry_pos
),
catalog_metadata as (
  select item_name, rarity_ordinal, is_stattrak, is_souvenir, min_float, max_float, float_range, collection, weapon_name
  from (select *, row_number() over (partition by item_name order by entry_pos, ppos, spos) as rn
        from catalog_expanded where item_name is not null)
  where rn = 1
)"""

CATALOG_METADATA_SQL = f"with {CATALOG_CTE}\nselect * from catalog_metadata"
