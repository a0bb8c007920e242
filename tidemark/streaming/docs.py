"""Merged tick store fed by JSON price documents as a stream.

Each arriving batch of documents is flattened (`flatten_docs`), rejected
documents and values go to quarantine tables with their reason, and the
kept points are upserted into a store keyed by (item_name,
marketplace_provider, ts) in which the latest delivered document wins (ties
to the larger doc_id).  Merging a batch again changes neither the store nor
the quarantine, so a stream that restarts after a stop loses and repeats
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_dir, flat_schema, path_exists, utc_date
from tidemark.sources.docs import doc_quarantine, flatten_docs
from tidemark.streaming.store import KeyedStore

DOC_TICK_SCHEMA = flat_schema(
    "item_name string, marketplace_provider string, ts timestamp, category string, spot_price double, "
    "doc_id bigint, received_at timestamp, date date"
)
RAW_DOC_SCHEMA = flat_schema("doc_id bigint, received_at timestamp, body string")
OUTPUT_COLUMNS = ["item_name", "marketplace_provider", "ts", "category", "spot_price", "doc_id", "received_at"]


class DocTickStore:
    def __init__(self, spark: SparkSession, root: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.store = KeyedStore(
            spark, os.path.join(root, "ticks"), DOC_TICK_SCHEMA,
            key=["item_name", "marketplace_provider", "ts"], rank=["received_at", "doc_id"], largest=True, date_in_key=True,
        )
        self.quarantine_path = os.path.join(root, "rejected_docs")
        self.rejected_points_path = os.path.join(root, "rejected_points")

    def _set_aside(self, rejected: DataFrame, path: str) -> None:
        """Append the rows that the quarantine does not hold yet."""
        if path_exists(self.spark, path):
            rejected = rejected.subtract(self.spark.read.schema(rejected.schema).parquet(path))
        rejected.write.mode("append").parquet(path)

    def merge(self, docs: DataFrame) -> None:
        bad_docs, bad_points = doc_quarantine(docs)
        self._set_aside(bad_docs, self.quarantine_path)
        self._set_aside(bad_points, self.rejected_points_path)
        pts = flatten_docs(docs).join(docs.select("doc_id", "received_at"), "doc_id")
        self.store.upsert(pts.withColumn("date", utc_date("ts")))

    def table(self) -> DataFrame:
        return self.store.read().select(*OUTPUT_COLUMNS)


def start_doc_stream(spark: SparkSession, source_dir: str, root: str, stream_checkpoint: str, files_per_trigger: int = 1):
    """Stream document files from `source_dir` into the store; processes what is available, then stops."""
    store = DocTickStore(spark, root)
    stream = spark.readStream.schema(RAW_DOC_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: store.merge(df))
        .option("checkpointLocation", stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
