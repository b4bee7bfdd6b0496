"""Upkeep of the readings: windows to fetch again, faulty values to repair, and a comparison with the sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.timeparse import epoch_to_wall
from dustcast.operators.dedup import DEDUP_READINGS_SQL, dedup_readings, latest_per_key
from dustcast.operators.interpolate import interpolate
from dustcast.plans.ingest import (API_START, ARCHIVE_MISSING_AS_NULL_SQL, AS_OF, INGEST_STATION_WINDOWS_SQL, MEASURES,
                                   station_days)
from dustcast.sources import archive, station_api
from dustcast.sources.tables import Tables


def missed_windows(stations: DataFrame, windows: DataFrame, start: dt.date = API_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Station-days without a response that holds readings, with the number of attempts and the last status.

    Days run from ``start`` or the station's installation to the day before ``as_of`` or its retirement.
    A response belongs to the local day on which its window starts.
    """
    last = F.date_sub(F.lit(as_of), 1)
    days = station_days(stations.select("station_id", "tz", F.greatest(F.lit(start), "installed_on").alias("lo"),
                                        F.least(last, "retired_on").alias("hi")))
    readings = F.get("sensors", F.lit(0))["data"]["ts"]
    landed = (F.col("status") == 200) & F.coalesce(F.exists(readings, lambda ts: ts.isNotNull()), F.lit(False))
    tried = windows.join(stations.select("station_id", "tz"), "station_id").groupBy(
        "station_id", F.to_date(epoch_to_wall("start_ts", "tz")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(landed).alias("landed"),
        F.max_by("status", F.struct("requested_at", "request_id")).alias("last_status"))
    return days.join(tried, ["station_id", "day"], "left").where(~F.coalesce("landed", F.lit(False))).select(
        "station_id", "day", "start_ts", "end_ts", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def plan_missed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days to request again, as their response failed, came empty or never came."""
    t = Tables(spark, folder)
    return missed_windows(t.stations, t.station_windows)


def repair_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with missing and impossible temperatures, humidities and mean winds interpolated."""
    rows = dedup_readings(Tables(spark, folder).weather_readings.select("reading_id", "station_id", "date_time", *MEASURES, "ingested_at"))
    temp = F.col("temp_out")  # NaN is above every number, so the range leaves it out
    good = {"temp_out": temp.between(-60, 60), "hum_out": F.col("hum_out").between(0, 100), "wind_speed_avg": F.col("wind_speed_avg").isNotNull()}
    return interpolate(rows.drop("ingested_at"), "station_id", "date_time", good)


DIFFERENCES = dict(zip(["temp_diff", "hum_diff", "rain_diff", "wind_diff", "gust_diff"], MEASURES))


def reconcile_weather_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and source: readings, those that the stored table lacks, and the mean differences of the rest."""
    t = Tables(spark, folder)
    api = latest_per_key(station_api.ingest(t.station_windows, t.stations), ["station_id", "date_time"], ["ts"])
    sources = archive.clean(t.archive_rows, missing="null").select("station_id", "date_time", *MEASURES, F.lit("archive").alias("source"))
    sources = sources.unionByName(api.select("station_id", "date_time", *MEASURES, F.lit("api").alias("source")))
    stored = dedup_readings(t.weather_readings.select("station_id", "date_time", *MEASURES, "ingested_at", "reading_id"))
    stored = stored.select("station_id", "date_time", F.struct(*MEASURES).alias("stored"))
    return sources.join(stored, ["station_id", "date_time"], "left").groupBy("station_id", "source").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("stored").isNull(), 1)).alias("missing"),
        *[F.avg(F.col(c).cast("double") - F.col(f"stored.{c}")).alias(name) for name, c in DIFFERENCES.items()])


PLAN_MISSED_WINDOWS_SQL = """
WITH days AS (
  SELECT station_id, tz, CAST(unnest(generate_series(greatest(DATE '2022-11-13', installed_on),
         least(DATE '2023-12-31', coalesce(retired_on, DATE '2023-12-31')), INTERVAL 1 DAY)) AS DATE) AS day FROM stations),
tried AS (
  SELECT w.station_id, CAST(timezone(s.tz, to_timestamp(w.start_ts)) AS DATE) AS day, count(*) AS attempts,
         bool_or(status = 200 AND coalesce(len(list_filter(sensors[1].data, lambda d: d.ts IS NOT NULL)), 0) > 0) AS landed,
         arg_max(status, (requested_at, request_id)) AS last_status
  FROM station_windows w JOIN stations s USING (station_id) GROUP BY 1, 2)
SELECT station_id, day, CAST(epoch(timezone(tz, CAST(day AS TIMESTAMP))) AS BIGINT) AS start_ts,
       CAST(epoch(timezone(tz, CAST(day AS TIMESTAMP))) AS BIGINT) + 86400 AS end_ts,
       coalesce(attempts, 0) AS attempts, last_status
FROM days LEFT JOIN tried USING (station_id, day) WHERE NOT coalesce(landed, false)
"""

_REPAIRED = """
  CASE WHEN good_{c} THEN CAST({c} AS DOUBLE)
       WHEN epoch(next_{c}.t) - epoch(last_{c}.t) <= 10800
       THEN last_{c}.v + (next_{c}.v - last_{c}.v) * (epoch(date_time) - epoch(last_{c}.t)) / (epoch(next_{c}.t) - epoch(last_{c}.t)) END"""
_NEIGHBOURS = """
  last_value(CASE WHEN good_{c} THEN {{'t': date_time, 'v': CAST({c} AS DOUBLE)}} END IGNORE NULLS) OVER past AS last_{c},
  first_value(CASE WHEN good_{c} THEN {{'t': date_time, 'v': CAST({c} AS DOUBLE)}} END IGNORE NULLS) OVER future AS next_{c}"""
_REPAIRABLE = ["temp_out", "hum_out", "wind_speed_avg"]

REPAIR_READINGS_SQL = f"""
WITH r AS ({DEDUP_READINGS_SQL}),
g AS (SELECT *, coalesce(temp_out BETWEEN -60 AND 60, false) AS good_temp_out, coalesce(hum_out BETWEEN 0 AND 100, false) AS good_hum_out,
             wind_speed_avg IS NOT NULL AS good_wind_speed_avg FROM r),
n AS (SELECT *, {", ".join(_NEIGHBOURS.format(c=c) for c in _REPAIRABLE)} FROM g
      WINDOW past AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             future AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
v AS (SELECT * EXCLUDE ({", ".join(_REPAIRABLE)}), {", ".join(_REPAIRED.format(c=c) + f" AS {c}" for c in _REPAIRABLE)} FROM n)
SELECT reading_id, station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi,
       {" + ".join(f"CAST(NOT good_{c} AND {c} IS NOT NULL AS INTEGER)" for c in _REPAIRABLE)} AS repaired FROM v
"""

RECONCILE_WEATHER_SOURCES_SQL = f"""
WITH stored AS ({DEDUP_READINGS_SQL}), archived AS ({ARCHIVE_MISSING_AS_NULL_SQL}), api AS ({INGEST_STATION_WINDOWS_SQL}),
sources AS (
  SELECT station_id, date_time, {", ".join(MEASURES)}, 'archive' AS source FROM archived
  UNION ALL SELECT station_id, date_time, {", ".join(MEASURES)}, 'api'
  FROM (SELECT * FROM api QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY ts DESC) = 1))
SELECT s.station_id, s.source, count(*) AS n, count(*) - count(r.reading_id) AS missing,
       {", ".join(f"avg(CAST(s.{c} AS DOUBLE) - r.{c}) AS {name}" for name, c in DIFFERENCES.items())}
FROM sources s LEFT JOIN stored r ON r.station_id = s.station_id AND r.date_time = s.date_time GROUP BY 1, 2
"""
