"""A user's own indicator beside the built-in ones: 30-row momentum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators.indicators import INDICATORS_CTE, feature_frame_from_raw
from tidemark.session import read_table


def momentum_30(series: WindowSpec) -> Column:
    """Price over the price 30 rows earlier, minus 1; null without such a row or when its price is 0."""
    return F.try_divide(F.col("spot_price"), F.lag("spot_price", 30).over(series)) - 1


def custom_indicator_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with mom_30 as one more indicator."""
    return feature_frame_from_raw(read_table(spark, base_dir, "price_ticks"), {"mom_30": momentum_30})


CUSTOM_INDICATOR_FRAME_SQL = f"""with recursive {INDICATORS_CTE},
own as (
  select item_name, marketplace_provider, date, category,
         spot_price / nullif(lag(spot_price, 30) over (partition by item_name, marketplace_provider order by rn0), 0) - 1 as mom_30
  from indicators
)
select features.*, mom_30 from features join own using (item_name, marketplace_provider, date, category) where mom_30 is not null"""
