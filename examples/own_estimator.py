"""A user's own estimator trained and scored like the built-in regressors: the mean return of a row's category."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.models import train_models


class CategoryMean(Estimator):
    """Predicts the mean training return of the row's category, or of all rows for an unseen category."""

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        overall = dataset.agg(F.avg("target")).first()[0]
        means = dataset.groupBy("category").agg(F.avg("target").alias("mean")).collect()  # one row for each category
        cases = " ".join(f"when hex(category) = '{r['category'].encode().hex().upper()}' then {r['mean']!r}D" for r in means)
        return SQLTransformer(statement=f"select *, case {cases} else {overall!r}D end as prediction from __THIS__")


def custom_estimator_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, store and score the estimator for three horizons."""
    return train_models(spark, base_dir, [1, 3, 8], ["category_mean"], own={"category_mean": CategoryMean()})
