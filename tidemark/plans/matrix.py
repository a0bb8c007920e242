"""Model matrix: which columns feed a model and in what form.

Features are every column of the enriched table except the identity and
label columns (item_name, spot_price, date).  Text columns have null
replaced by the text 'nan'; a text column with more than 255 distinct
values is dropped (tree learners bin categories, and MLlib needs
maxBins >= categories).  The kept feature list and the categorical list are
stored with every model so a later feature table can be aligned to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import enriched_from_tables
from tidemark.session import read_table

MAX_CATEGORIES = 255
IDENTITY_COLUMNS = ["item_name", "spot_price", "date"]
KEY_COLUMNS = ["item_name", "marketplace_provider", "date"]
NULL_TEXT = "nan"


def text_columns(df: DataFrame, exclude=("item_name",)) -> list[str]:
    return [c for c, t in df.dtypes if t == "string" and c not in exclude]


def cardinality_of(df: DataFrame) -> DataFrame:
    """Distinct values (null counted as 'nan') of each text column but item_name."""
    cols = text_columns(df)
    counts = df.agg(*[F.count_distinct(F.coalesce(F.col(c), F.lit(NULL_TEXT))).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values")) for c in cols])).alias("s")
    )
    return stacked.select(
        "s.column_name", "s.distinct_values", (F.col("s.distinct_values") > MAX_CATEGORIES).alias("dropped")
    )


def matrix_spec(df: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """(feature_columns, categorical_columns, dropped_columns) of an enriched table.

    One small aggregate decides which text columns exceed the cap.
    """
    card = {r["column_name"]: r["distinct_values"] for r in cardinality_of(df).collect()}
    dropped = [c for c in text_columns(df) if card.get(c, 0) > MAX_CATEGORIES]
    features = [c for c in df.columns if c not in IDENTITY_COLUMNS and c not in dropped]
    cats = [c for c in features if dict(df.dtypes)[c] == "string"]
    return features, cats, dropped


def normalise_text(df: DataFrame, cats: list[str]) -> DataFrame:
    for c in cats:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(NULL_TEXT)))
    return df


def model_matrix_of(df: DataFrame) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Key columns + normalised features; also returns the column lists."""
    features, cats, dropped = matrix_spec(df)
    keys = [c for c in KEY_COLUMNS if c not in features]
    out = normalise_text(df.select(*keys, *features), cats)
    return out, features, cats, dropped


def align_to(df: DataFrame, feature_columns: list[str], categorical_columns: list[str], keep=("item_name", "date")) -> DataFrame:
    """Exactly the expected columns in order (missing ones all null) plus `keep`."""
    types = dict(df.dtypes)
    cols = []
    for c in feature_columns:
        if c in types:
            col = F.col(c)
        else:
            col = F.lit(None).cast("string" if c in categorical_columns else "double")
        if c in categorical_columns:
            col = F.coalesce(col.cast("string"), F.lit(NULL_TEXT))
        cols.append(col.alias(c))
    return df.select(*[F.col(k) for k in keep if k not in feature_columns], *cols)


# ---------------------------------------------------------------- jobs


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model matrix rows with the kept and dropped column lists on every row."""
    mm, features, _, dropped = model_matrix_of(enriched_from_tables(spark, base_dir))
    return mm.select(
        *KEY_COLUMNS,
        F.array(*[F.lit(c) for c in features]).cast("array<string>").alias("feature_columns"),
        F.array(*[F.lit(c) for c in dropped]).cast("array<string>").alias("dropped_columns"),
    )


def align_features_report(enriched: DataFrame, registry_row) -> DataFrame:
    feats = list(registry_row["feature_columns"] or [])
    cats = list(registry_row["categorical_columns"] or [])
    aligned = align_to(enriched, feats, cats)
    present = set(enriched.columns)
    counts = aligned.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(feats)]) if feats else None
    spark = enriched.sparkSession
    if counts is None:
        return spark.createDataFrame([], "column_name string, position int, present boolean, null_rows bigint")
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).cast("int").alias("position"),
                        F.lit(c in present).alias("present"),
                        F.col(f"c{i}").cast("bigint").alias("null_rows"),
                    )
                    for i, c in enumerate(feats)
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.*")


def align_features(spark: SparkSession, base_dir: str, bundle_id: str | None = None) -> DataFrame:
    """Null counts per expected column after aligning the enriched table to a stored bundle.

    Without `bundle_id` the smallest bundle id of the registry is used.
    """
    reg = read_table(spark, base_dir, "model_registry")
    if bundle_id is not None:
        reg = reg.where(F.col("bundle_id") == bundle_id)
    row = reg.orderBy("bundle_id").select("bundle_id", "feature_columns", "categorical_columns").first()
    if row is None:
        raise ValueError(f"bundle {bundle_id!r} not in the registry")
    return align_features_report(enriched_from_tables(spark, base_dir), row)
