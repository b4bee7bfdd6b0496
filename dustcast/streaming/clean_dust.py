"""Streaming sample cleaning: lab responses land continuously; corrections replace values.

Each micro-batch adds a folder with its results; replaying it replaces that folder alone.  The
sample table is the latest version of every result (by request, then response id, then array
position) above the detection limit, so a result first kept and later flagged disappears.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dustcast.sources import lab
from dustcast.sources.tables import SCHEMAS


def process_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    lab.typed_results(batch).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))


def run(spark: SparkSession, source: str, state_dir: str) -> str:
    """Process all lab responses available under ``source``; returns the store path."""
    store = os.path.join(state_dir, "results")
    query = (
        spark.readStream.schema(SCHEMAS["lab_responses"]).parquet(source).writeStream
        .foreachBatch(lambda df, bid: process_batch(df, bid, store))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def samples(spark: SparkSession, store: str) -> DataFrame:
    """The current sample table: stored results above the detection limit."""
    return lab.usable_samples(spark.read.parquet(store).drop("batch"))
