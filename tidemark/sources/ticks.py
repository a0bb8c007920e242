"""Raw price ticks: validation, de-duplication, quarantine and reject counts.

A raw tick row is valid when it carries a price, a category and a
marketplace.  Marketplace ids are normalised (lower case, outer white space
removed, empty text = missing) so that `LEDGERHUB ` and `ledgerhub` are one
marketplace.  Ticks can be delivered more than once; the clean table keeps
one row per `tick_id`, the earliest valid arrival.

Scale: the de-duplication groups by `tick_id`, whose keys are near-unique, so
there is no hot key even when one item holds a third of all ticks.  Combining
rows before the shuffle would save next to nothing and have every task sort its
whole part of the files, so large inputs are dealt out by `tick_id` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table, utc_date

TICK_COLUMNS = ["tick_id", "ts", "received_at", "category", "item_name", "marketplace_provider", "spot_price"]

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = ["duplicate", "null_price", "null_provider", "null_category", "kept"]

#: Raw rows that one task sorts by `tick_id`.
ROWS_PER_TASK = 1_000_000


def normalise_provider(col):
    """Lower-case, strip outer white space, empty text becomes null."""
    cleaned = F.regexp_replace(F.lower(col), r"^\s+|\s+$", "")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def with_clean_provider(raw: DataFrame) -> DataFrame:
    return raw.withColumn("marketplace_provider", normalise_provider(F.col("marketplace_provider")))


def _validity(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "invalid_reason",
        F.when(F.col("spot_price").isNull(), "null_price")
        .when(F.col("marketplace_provider").isNull(), "null_provider")
        .when(F.col("category").isNull(), "null_category"),
    )


def partition_by_tick(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """`rows` of `raw` dealt out by `tick_id`; the number of tasks follows from the number of raw rows."""
    n = raw.count()
    if n <= ROWS_PER_TASK:
        return rows
    return rows.repartition(max(-(-n // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism), "tick_id")


def clean_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick_id that has a valid row: the earliest valid arrival.

    Ties on `received_at` fall to the smallest remaining content, so the
    result does not depend on partitioning.
    """
    valid = _validity(with_clean_provider(raw)).where(F.col("invalid_reason").isNull())
    first = partition_by_tick(valid, raw).groupBy("tick_id").agg(
        F.min(
            F.struct("received_at", "ts", "category", "item_name", "marketplace_provider", "spot_price")
        ).alias("r")
    )
    return first.select("tick_id", "r.ts", "r.received_at", "r.category", "r.item_name", "r.marketplace_provider", "r.spot_price")


def rejected_ticks(raw: DataFrame) -> DataFrame:
    """Every raw row that can't be a clean tick, with its reason; repeated deliveries included."""
    return _validity(with_clean_provider(raw)).where(F.col("invalid_reason").isNotNull()).withColumnRenamed("invalid_reason", "reason")


def classify_raw_ticks(raw: DataFrame) -> DataFrame:
    """Every raw row with the first reason that applies (or 'kept').

    'duplicate' marks every arrival of a tick_id after its first one; the
    other reasons are the validity rules of `clean_ticks`.
    """
    df = with_clean_provider(raw)
    first_order = Window.partitionBy("tick_id").orderBy(
        "received_at", "ts", "category", "item_name", "marketplace_provider", "spot_price"
    )
    df = _validity(df).withColumn("arrival", F.row_number().over(first_order))
    return df.withColumn(
        "reason",
        F.when(F.col("arrival") > 1, "duplicate").otherwise(F.coalesce(F.col("invalid_reason"), F.lit("kept"))),
    ).drop("invalid_reason", "arrival")


def reject_counts(raw: DataFrame) -> DataFrame:
    """Row counts per reason; always all five reasons.

    Computed as one aggregation on tick_id (arrivals after the first are
    duplicates, the first arrival gets its validity reason), then a tiny
    global sum; no window over the raw rows is needed.
    """
    df = _validity(with_clean_provider(raw))
    per_tick = partition_by_tick(df, raw).groupBy("tick_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(
            F.struct(
                "received_at", "ts", "category", "item_name", "marketplace_provider", "spot_price",
                F.coalesce(F.col("invalid_reason"), F.lit("kept")).alias("reason"),
            )
        ).alias("first"),
    )
    firsts = per_tick.groupBy(F.col("first.reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    dups = per_tick.agg(F.sum(F.col("n") - 1).alias("rows")).select(F.lit("duplicate").alias("reason"), "rows")
    counted = firsts.unionByName(dups)
    spark = raw.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REJECT_REASONS)], "reason string, ord int")
    return (
        reasons.join(counted, "reason", "left")
        .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


# ---------------------------------------------------------------- jobs


def clean_price_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean tick table from `price_ticks`."""
    return clean_ticks(read_table(spark, base_dir, "price_ticks"))


def tick_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, per reason."""
    return reject_counts(read_table(spark, base_dir, "price_ticks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_TICKS_CTE = r"""
norm_ticks as (
  select tick_id, ts, received_at, category, item_name,
         nullif(regexp_replace(lower(marketplace_provider), '^\s+|\s+$', '', 'g'), '') as marketplace_provider,
         spot_price
  from price_ticks
),
clean_ticks as (
  select tick_id, ts, received_at, category, item_name, marketplace_provider, spot_price from (
    select *, row_number() over (partition by tick_id
             order by received_at, ts, category, item_name, marketplace_provider, spot_price) as rn
    from norm_ticks
    where spot_price is not null and marketplace_provider is not null and category is not null)
  where rn = 1
)"""

CLEAN_PRICE_TICKS_SQL = f"""
with {CLEAN_TICKS_CTE}
select * from clean_ticks
"""

TICK_REJECT_COUNTS_SQL = f"""
with {CLEAN_TICKS_CTE},
ranked as (
  select *, row_number() over (partition by tick_id
           order by received_at, ts, category, item_name, marketplace_provider, spot_price) as arrival
  from norm_ticks
),
reasons as (
  select case when arrival > 1 then 'duplicate'
              when spot_price is null then 'null_price'
              when marketplace_provider is null then 'null_provider'
              when category is null then 'null_category'
              else 'kept' end as reason
  from ranked
),
all_reasons as (
  select * from (values ('duplicate'), ('null_price'), ('null_provider'), ('null_category'), ('kept')) t(reason)
)
select a.reason, cast(count(r.reason) as bigint) as rows
from all_reasons a left join reasons r on a.reason = r.reason
group by a.reason
"""
