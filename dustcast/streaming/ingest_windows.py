"""Streaming ingestion of station API responses into readings, once per station and time.

Each micro-batch adds a folder with its readings; replaying it replaces that folder alone, and
readers take the latest copy of a repeated window.  Every request's outcome (ok, empty or failed)
goes to a status table, so a failed window is visible and can be re-requested instead of silently
skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dustcast.operators.dedup import latest_per_key
from dustcast.sources import station_api
from dustcast.sources.tables import SCHEMAS


def process_batch(batch: DataFrame, batch_id: int, stations: DataFrame, readings: str, status: str) -> None:
    mine = f"batch={batch_id}"
    station_api.window_status(batch).write.mode("overwrite").parquet(os.path.join(status, mine))
    station_api.typed_points(batch, stations).write.mode("overwrite").parquet(os.path.join(readings, mine))


def run(spark: SparkSession, source: str, stations: DataFrame, state_dir: str) -> str:
    """Process all responses available under ``source``; returns the readings table path."""
    readings = os.path.join(state_dir, "readings")
    status = os.path.join(state_dir, "status")
    query = (
        spark.readStream.schema(SCHEMAS["station_windows"]).parquet(source).writeStream
        .foreachBatch(lambda df, bid: process_batch(df, bid, stations, readings, status))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return readings


def read_readings(spark: SparkSession, readings: str) -> DataFrame:
    """One row per station and epoch second, from its latest request."""
    return latest_per_key(spark.read.parquet(readings), ["station_id", "ts"], ["requested_at", "request_id"]).select(
        *station_api.READING_COLUMNS)
