"""tidemark — price-series analytics and forecasting on Spark.

Raw marketplace price ticks and JSON price documents become clean ticks,
end-of-day bars per (item, marketplace), gap-filled daily series, technical
indicators, enriched model inputs, labels and splits, MLlib forecasters with
P5/P50/P95 bands, evaluation metrics and a model registry.  Every step is a
lazy DataFrame transformation; jobs take table locations as arguments.
"""

__version__ = "0.1.0"
