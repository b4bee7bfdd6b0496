"""Upkeep of the readings: days to fetch again, and repaired values on rows built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dustcast.operators.interpolate import interpolate
from dustcast.plans.ingest import MEASURES
from dustcast.plans.upkeep import missed_windows
from dustcast.sources.tables import Tables


def test_landed_windows_leave_nothing_to_fetch(spark, data_dir):
    tables = Tables(spark, str(data_dir / "odd"))
    missed = missed_windows(tables.stations, tables.station_windows)
    assert missed.count() > 0
    # responses made up for the test: one reading for each missed day
    landed = missed.select(
        F.monotonically_increasing_id().alias("request_id"), "station_id", "start_ts", "end_ts", F.current_timestamp().alias("requested_at"),
        F.lit(200).alias("status"), F.array(F.struct(F.lit(1).alias("lsid"), F.lit(1).alias("sensor_type"), F.array(F.struct(
            F.col("start_ts").alias("ts"), *[F.lit(1.0).alias(c) for c in MEASURES])).alias("data"))).alias("sensors"))
    assert missed_windows(tables.stations, tables.station_windows.unionByName(landed)).count() == 0


def test_values_are_interpolated_across_midnight_within_reach(spark):
    at = lambda day, hour, minute=0: dt.datetime(2023, 5, day, hour, minute)
    rows = [(1, at(1, 22, 30), 10.0), (1, at(1, 23, 30), None), (1, at(2, 0, 30), None), (1, at(2, 1, 30), 40.0),  # exactly three hours
            (1, at(2, 3), None), (1, at(2, 4, 31), 50.0),  # a minute too far
            (1, at(2, 5), None), (2, at(2, 5), 7.0), (2, at(2, 5, 1), float("nan"))]
    df = spark.createDataFrame(rows, "s long, t timestamp_ntz, v double")
    got = interpolate(df, "s", "t", {"v": F.col("v").between(0, 100)}).orderBy("s", "t").collect()
    assert [r.v for r in got] == [10, 20, 30, 40, None, 50, None, 7, None]
    assert [r.repaired for r in got] == [0, 1, 1, 0, 0, 0, 0, 0, 0]
    assert interpolate(df.limit(0), "s", "t", {"v": F.lit(True)}).count() == 0
