"""Station service responses: one request per station and local day (a 24-hour window).

Each response holds a list of sensors; only the first is the weather station.  Readings carry
epoch seconds and decimal values; they become wall-clock readings in the station's own zone
with humidity and wind rounded half to even, as the typed readings table stores integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustcast.functions.timeparse import epoch_to_wall
from dustcast.operators.dedup import latest_per_key

READING_COLUMNS = ["station_id", "ts", "date_time", "temp_out", "hum_out", "rainfall_mm", "wind_speed_avg",
                   "wind_speed_hi"]


def _usable(windows: DataFrame) -> DataFrame:
    return windows.where((F.col("status") == 200) & (F.size("sensors") > 0))


def window_status(windows: DataFrame) -> DataFrame:
    """One status row per request: failed (non-200), empty (no sensor or no data) or ok, with
    the number of points of the first sensor."""
    points = F.coalesce(F.size(F.element_at("sensors", 1).getField("data")), F.lit(0))
    usable = (F.col("status") == 200) & F.coalesce(F.size("sensors") > 0, F.lit(False))
    state = F.when(F.col("status") != 200, F.lit("failed")).when(~usable | (points <= 0), F.lit("empty")).otherwise(
        F.lit("ok"))
    return windows.select("request_id", "station_id", "start_ts", "end_ts", "requested_at", "status",
                          F.when(usable, points).otherwise(F.lit(0)).alias("n_points"), state.alias("state"))


def sensor_points(windows: DataFrame) -> DataFrame:
    """Points of the first sensor of every usable response, one row per point with a time."""
    first = _usable(windows).select("request_id", "station_id", "requested_at",
                                    F.element_at("sensors", 1).getField("data").alias("data"))
    return first.select("request_id", "station_id", "requested_at", F.inline("data")).where(F.col("ts").isNotNull())


def typed_points(windows: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed readings, one per station and epoch second (repeated windows carry the same data,
    the most recent copy is kept), with the request they came from."""
    points = latest_per_key(sensor_points(windows), ["station_id", "ts"], ["requested_at", "request_id"])
    zones = stations.select("station_id", "tz")
    rounded = {c: F.bround(F.col(c), 0).try_cast("int") for c in ["hum_out", "wind_speed_avg", "wind_speed_hi"]}
    return points.join(zones, "station_id").select(
        "station_id", "ts",
        epoch_to_wall("ts", "tz").alias("date_time"),
        F.col("temp_out"),
        rounded["hum_out"].alias("hum_out"),
        F.col("rainfall_mm"),
        rounded["wind_speed_avg"].alias("wind_speed_avg"),
        rounded["wind_speed_hi"].alias("wind_speed_hi"),
        "requested_at", "request_id",
    )


def ingest(windows: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed readings, one per station and epoch second."""
    return typed_points(windows, stations).select(*READING_COLUMNS)
