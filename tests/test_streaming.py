"""Streams over landed files equal the batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dustcast.operators.rollup import daily_rollup
from dustcast.sources.tables import SCHEMAS, read_table
from dustcast.streaming import clean_dust as clean_stream
from dustcast.sources import lab
from tests.oracle import mismatches, spark_frame


def _late_rows(spark):
    # made up for the test: a re-fetch of a stored reading with more rain, loaded weeks later,
    # and a reading for an old day that arrives late
    schema = SCHEMAS["weather_readings"]
    return spark.createDataFrame([
        (9_000_001, 1000, dt.datetime(2021, 1, 1, 0, 0), 5.0, 50, 2.5, 3, 6, "api",
         dt.datetime(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc)),
        (9_000_002, 1000, dt.datetime(2021, 1, 1, 0, 0), 5.0, 50, 7.5, 3, 6, "api",
         dt.datetime(2024, 2, 2, 0, 0, tzinfo=dt.timezone.utc)),
        (9_000_003, 1001, dt.datetime(2021, 1, 2, 23, 59), None, None, None, None, None, "api",
         dt.datetime(2024, 2, 3, 0, 0, tzinfo=dt.timezone.utc)),
    ], schema)


def test_clean_dust_stream_applies_later_flags(spark, data_dir, scratch):
    responses = read_table(spark, str(data_dir / "sf0.01"), "lab_responses")
    landing = str(scratch / "lab")
    ordered = [r.response_id for r in responses.orderBy("requested_at", "response_id").select("response_id").collect()]
    half = len(ordered) // 2
    responses.where(F.col("response_id").isin(ordered[:half])).write.parquet(os.path.join(landing, "a"))
    state = str(scratch / "state")
    store = clean_stream.run(spark, os.path.join(landing, "*"), state)
    responses.where(F.col("response_id").isin(ordered[half:])).write.parquet(os.path.join(landing, "b"))
    clean_stream.run(spark, os.path.join(landing, "*"), state)
    got = spark_frame(clean_stream.samples(spark, store))
    want = spark_frame(lab.clean_samples(responses))
    assert not mismatches(got, want, ["sample_id"])
