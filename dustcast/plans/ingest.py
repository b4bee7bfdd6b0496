"""Ingestion jobs: raw lab responses, archive exports and station API windows to typed tables,
the incremental catch-up and the full rebuild of the readings table."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.functions.signing import hmac_sha256_hex, station_request_message
from dustcast.functions.timeparse import day_epoch_bounds
from dustcast.operators.dedup import DEDUP_READINGS_SQL, dedup_readings, latest_per_key
from dustcast.operators.ids import consecutive_ids
from dustcast.session import scratch_path, stored as write_and_read
from dustcast.sources import archive, lab, station_api
from dustcast.sources.snapshots import SnapshotTable
from dustcast.sources.tables import SCHEMAS, Tables

AS_OF = dt.date(2024, 1, 1)
API_START = dt.date(2022, 11, 13)
MEASURES = ["temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]
READINGS_TABLE_COLUMNS = ["reading_id", "station_id", "date_time", *MEASURES, "source"]
READINGS_TABLE_SCHEMA = T.StructType([SCHEMAS["weather_readings"][name] for name in READINGS_TABLE_COLUMNS])


# ---- lab service ---------------------------------------------------------------------------

def parse_lab_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every result element of every status-200 lab response, flattened, nothing filtered."""
    return lab.parse_envelope(Tables(spark, folder).lab_responses)


def quarantine_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Lab results that cannot become samples, with the first reason, and failed responses."""
    return lab.quarantine(Tables(spark, folder).lab_responses)


def clean_dust(spark: SparkSession, folder: str) -> DataFrame:
    """The typed dust sample table built from raw lab responses."""
    return lab.clean_samples(Tables(spark, folder).lab_responses)


# ---- station archive -----------------------------------------------------------------------

def parse_archive_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock timestamp of every archive data row (header rows dropped, repeats kept)."""
    return archive.parse_timestamps(Tables(spark, folder).archive_rows)


def archive_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive file's distinct data rows in numeric row-index order."""
    return archive.row_order(Tables(spark, folder).archive_rows)


def clean_weather_archive(spark: SparkSession, folder: str, cutoff: dt.date = archive.API_CUTOFF) -> DataFrame:
    """Typed archive readings before the API cutoff, '---' filled from the previous reading."""
    return archive.clean(Tables(spark, folder).archive_rows, cutoff, missing="ffill")


def archive_missing_as_null(spark: SparkSession, folder: str, cutoff: dt.date = archive.API_CUTOFF) -> DataFrame:
    """Typed archive readings before the API cutoff with '---' left null."""
    return archive.clean(Tables(spark, folder).archive_rows, cutoff, missing="null")


# ---- station service -----------------------------------------------------------------------

def ingest_station_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the station API responses, in each station's wall time."""
    t = Tables(spark, folder)
    return station_api.ingest(t.station_windows, t.stations)


def last_stored_day(readings: DataFrame) -> DataFrame:
    """Per station, the latest calendar day of stored wall times (the catch-up high-water mark)."""
    return readings.groupBy("station_id").agg(F.max(F.to_date("date_time")).alias("last_day"))


def _fetch_range(stations: DataFrame, readings: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Per station: first and last local day to fetch (last stored day, or ``start``, through
    the day before ``as_of``)."""
    return (
        stations.select("station_id", "tz")
        .join(last_stored_day(readings), "station_id", "left")
        .select("station_id", "tz",
                F.coalesce("last_day", F.lit(start)).alias("lo"),
                F.date_sub(F.lit(as_of), 1).alias("hi"))
    )


def station_days(ranges: DataFrame) -> DataFrame:
    """A row for each station and local day from ``lo`` through ``hi``, with the day's bounds in epoch seconds."""
    # sequence() counts down when lo > hi, so an empty range must be guarded
    days = ranges.select("station_id", "tz", F.explode(
        F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi")).otherwise(F.array().cast("array<date>"))
    ).alias("day"))
    lo, hi = day_epoch_bounds("day", "tz")
    return days.select("station_id", "day", lo.alias("start_ts"), hi.alias("end_ts"))


def plan_station_requests(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, start: dt.date = API_START,
                          api_key: str = "demo-key", secret: str = "demo-secret") -> DataFrame:
    """Every station-day to request, from the last stored day through yesterday, with the
    window bounds in epoch seconds and the request signature."""
    t = Tables(spark, folder)
    ranges = _fetch_range(t.stations, t.weather_readings, start, as_of)
    planned = station_days(ranges)
    message = station_request_message(api_key, F.col("station_id"), F.col("start_ts"), F.col("end_ts"),
                                      F.col("start_ts"))
    return planned.withColumn("signature", hmac_sha256_hex(message, secret))


def catch_up_rows(stored: DataFrame, windows: DataFrame, stations: DataFrame, as_of: dt.date = AS_OF,
                  start: dt.date = API_START) -> DataFrame:
    """API readings from each station's last stored day (or ``start``) through the day before
    ``as_of`` that are not stored yet.  Re-running after appending them yields nothing.

    The earliest of those days is looked up first, so that both scans skip what lies before it.
    """
    ranges = write_and_read(_fetch_range(stations, stored, start, as_of).drop("tz"), "fetch-ranges")
    earliest = ranges.agg(F.min("lo")).first()[0] or start
    stored = stored.where(F.col("date_time") >= F.lit(earliest).cast("timestamp_ntz"))
    # a window lasts a day and time zones differ by about one
    since = calendar.timegm((earliest - dt.timedelta(days=3)).timetuple())
    incoming = station_api.ingest(windows.where(F.col("start_ts") >= since), stations)
    day = F.to_date("date_time")
    wanted = incoming.join(ranges, "station_id").where((day >= F.col("lo")) & (day <= F.col("hi")))
    # two instants of an autumn clock change share a wall time: the later one stays
    wanted = latest_per_key(wanted, ["station_id", "date_time"], ["ts"])
    fresh = wanted.join(stored.select("station_id", "date_time"), ["station_id", "date_time"], "left_anti")
    return fresh.select("station_id", "date_time", *MEASURES)


def incremental_catch_up(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                         start: dt.date = API_START) -> DataFrame:
    """Readings to append to the stored table from the station API, never twice."""
    t = Tables(spark, folder)
    return catch_up_rows(t.weather_readings, t.station_windows, t.stations, as_of, start)


def merge_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: one row per (station_id, date_time) of either side; incoming values replace
    stored ones and mark the row 'api'.  Written as a union and a keep-latest aggregate (one
    shuffle) instead of a full outer join; applying it twice changes nothing."""
    s = dedup_readings(stored).select("station_id", "date_time", *MEASURES, "source", F.lit(0).alias("__prio"), F.lit(0).cast("long").alias("ts"))
    i = incoming.select("station_id", "date_time", *MEASURES, F.lit("api").alias("source"), F.lit(1).alias("__prio"), "ts")
    return latest_per_key(s.unionByName(i), ["station_id", "date_time"], ["__prio", "ts"]).drop("__prio", "ts")


def merge_api_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings with the API readings upserted into them."""
    t = Tables(spark, folder)
    return merge_readings(t.weather_readings, station_api.ingest(t.station_windows, t.stations))


def rebuild_rows(archive_rows: DataFrame, windows: DataFrame, stations: DataFrame,
                 cutoff: dt.date = archive.API_CUTOFF) -> DataFrame:
    """The full readings table: archive before ``cutoff``, API from it on (API wins a clash),
    numbered 1..n by station and time."""
    old = archive.clean(archive_rows, cutoff).select("station_id", "date_time", *MEASURES,
                                                     F.lit("archive").alias("source"), F.lit(0).alias("__prio"), F.lit(0).cast("long").alias("ts"))
    new = station_api.ingest(windows, stations).where(F.col("date_time") >= F.lit(cutoff).cast("timestamp_ntz"))
    new = new.select("station_id", "date_time", *MEASURES, F.lit("api").alias("source"), F.lit(1).alias("__prio"), "ts")
    rows = latest_per_key(old.unionByName(new), ["station_id", "date_time"], ["__prio", "ts"]).drop("__prio", "ts")
    return consecutive_ids(rows, ["station_id", "date_time"], id_col="reading_id").select(*READINGS_TABLE_COLUMNS)


def rebuild_weather_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The readings table under ``table``, its whole content replaced by readings rebuilt from both sources.

    Readers see the old content until all new rows are stored, so a failed rebuild changes nothing.
    """
    t = Tables(spark, folder)
    readings = SnapshotTable(spark, table or scratch_path(spark, "readings"), READINGS_TABLE_SCHEMA)
    readings.replace(rebuild_rows(t.archive_rows, t.station_windows, t.stations))
    return readings.read()


# ---- DuckDB statements of the same results ----------------------------------------------------

LAB_ELEMENTS_SQL = """
SELECT response_id, requested_at, CAST(pos AS INTEGER) AS pos,
       json_extract(body, '$.results[' || CAST(pos AS VARCHAR) || ']') AS r
FROM (SELECT response_id, requested_at, body,
             unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS pos
      FROM lab_responses WHERE status = 200 AND body IS NOT NULL)
"""

PARSE_LAB_ENVELOPE_SQL = f"""
SELECT response_id, pos, CAST(json_extract(r, '$.id') AS BIGINT) AS result_id,
       json_extract_string(r, '$.muestra.fecha') AS fecha_text,
       json_extract_string(r, '$.muestra.punto_de_muestreo_nombre') AS sitio,
       json_extract_string(r, '$.representar_valor') AS representar_valor,
       json_extract_string(r, '$.valor') AS valor_text,
       CAST(json_extract(r, '$.limite_deteccion') AS BOOLEAN) AS limite_deteccion
FROM ({LAB_ELEMENTS_SQL})
"""

QUARANTINE_LAB_RESULTS_SQL = f"""
WITH e AS ({PARSE_LAB_ENVELOPE_SQL})
SELECT response_id, pos, result_id, reason FROM (
  SELECT response_id, pos, result_id,
    CASE WHEN try_strptime(substr(fecha_text, 1, 10), '%Y-%m-%d') IS NULL THEN 'no_date'
         WHEN sitio IS NULL OR trim(sitio) = '' THEN 'no_site'
         WHEN TRY_CAST(trim(representar_valor) AS DOUBLE) IS NULL THEN 'bad_value'
         WHEN limite_deteccion IS NULL THEN 'no_flag' END AS reason
  FROM e) WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, NULL, NULL, 'status_' || CAST(status AS VARCHAR) FROM lab_responses WHERE status <> 200
"""

CLEAN_DUST_SQL = f"""
WITH e AS (SELECT x.*, p.requested_at FROM ({PARSE_LAB_ENVELOPE_SQL}) x
           JOIN lab_responses p USING (response_id)),
w AS (SELECT * FROM e WHERE result_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1)
SELECT result_id AS sample_id, limite_deteccion, TRY_CAST(trim(representar_valor) AS DOUBLE) AS valor,
       CAST(try_strptime(substr(fecha_text, 1, 10), '%Y-%m-%d') AS DATE) AS fecha, sitio
FROM w WHERE limite_deteccion = false
"""

ARCHIVE_TIMESTAMPS_SQL = """
SELECT *, CAST(d AS TIMESTAMP) + to_minutes(CAST(
         (CAST(regexp_extract(time_raw, '^\\s*(\\d{1,2}):(\\d{2})\\s*([aApP])', 1) AS INTEGER) % 12
          + CASE WHEN lower(regexp_extract(time_raw, '^\\s*(\\d{1,2}):(\\d{2})\\s*([aApP])', 3)) = 'p' THEN 12 ELSE 0 END) * 60
         + CAST(regexp_extract(time_raw, '^\\s*(\\d{1,2}):(\\d{2})\\s*([aApP])', 2) AS INTEGER) AS BIGINT)) AS date_time,
       TRY_CAST(trim(row_idx) AS BIGINT) AS row_num
FROM (
  SELECT *, CASE
    WHEN regexp_matches(trim(date_raw), '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(try_strptime(trim(date_raw), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(date_raw), '^-?\\d{9,}$') THEN CAST(make_timestamp(CAST(trim(date_raw) AS BIGINT) * 1000) AS DATE)
    WHEN regexp_matches(trim(date_raw), '^\\d{1,2}/\\d{1,2}/\\d{2}$') THEN CAST(try_strptime(trim(date_raw), '%d/%m/%y') AS DATE)
    WHEN regexp_matches(trim(date_raw), '^\\d{1,2}/\\d{1,2}/\\d{4}$') THEN CAST(try_strptime(trim(date_raw), '%d/%m/%Y') AS DATE)
  END AS d FROM archive_rows) WHERE d IS NOT NULL
"""

PARSE_ARCHIVE_TIMESTAMPS_SQL = f"SELECT station_id, file_name, row_idx, date_time FROM ({ARCHIVE_TIMESTAMPS_SQL})"

ARCHIVE_ROW_ORDER_SQL = f"""
SELECT file_name, row_idx, row_number() OVER (PARTITION BY file_name ORDER BY row_num, row_idx) AS position, station_id
FROM (SELECT DISTINCT file_name, row_idx, row_num, station_id FROM ({ARCHIVE_TIMESTAMPS_SQL}))
"""


def _archive_clean_sql(fill: bool) -> str:
    def cell(c: str) -> str:
        good = f"CASE WHEN {c} <> '---' THEN {c} END"
        if not fill:
            return good
        return (f"CASE WHEN {c} = '---' THEN last_value({good} IGNORE NULLS) OVER (PARTITION BY station_id "
                f"ORDER BY date_time, row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE {c} END")
    return f"""
WITH a AS (SELECT * FROM ({ARCHIVE_TIMESTAMPS_SQL})
           QUALIFY row_number() OVER (PARTITION BY file_name, row_idx) = 1),
k AS (SELECT * FROM a WHERE CAST(date_time AS DATE) < DATE '2022-11-13' AND date_time IS NOT NULL),
f AS (SELECT station_id, date_time, {cell('out')} AS out, {cell('hum')} AS hum, {cell('rain')} AS rain,
             {cell('speed')} AS speed, {cell('speed_1')} AS speed_1 FROM k)
SELECT station_id, date_time,
       TRY_CAST(trim(out) AS DOUBLE) AS temp_out,
       CAST(trunc(TRY_CAST(trim(hum) AS DOUBLE)) AS INTEGER) AS hum_out,
       TRY_CAST(trim(rain) AS DOUBLE) AS rainfall_mm,
       CAST(trunc(TRY_CAST(trim(speed) AS DOUBLE)) AS INTEGER) AS wind_speed_avg,
       CAST(trunc(TRY_CAST(trim(speed_1) AS DOUBLE)) AS INTEGER) AS wind_speed_hi
FROM f
"""


CLEAN_WEATHER_ARCHIVE_SQL = _archive_clean_sql(fill=True)
ARCHIVE_MISSING_AS_NULL_SQL = _archive_clean_sql(fill=False)

INGEST_STATION_WINDOWS_SQL = """
WITH p AS (
  SELECT station_id, requested_at, request_id, unnest(sensors[1].data) AS d
  FROM station_windows WHERE status = 200 AND len(sensors) > 0),
k AS (SELECT station_id, d.* FROM p WHERE d.ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, d.ts ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT k.station_id, k.ts, timezone(s.tz, to_timestamp(k.ts)) AS date_time, k.temp_out,
       CAST(round_even(k.hum_out, 0) AS INTEGER) AS hum_out, k.rainfall_mm,
       CAST(round_even(k.wind_speed_avg, 0) AS INTEGER) AS wind_speed_avg,
       CAST(round_even(k.wind_speed_hi, 0) AS INTEGER) AS wind_speed_hi
FROM k JOIN stations s USING (station_id)
"""

INCREMENTAL_CATCH_UP_SQL = f"""
WITH i AS ({INGEST_STATION_WINDOWS_SQL}),
last AS (SELECT station_id, max(CAST(date_time AS DATE)) AS last_day FROM weather_readings GROUP BY 1),
r AS (SELECT s.station_id, coalesce(l.last_day, DATE '2022-11-13') AS lo, DATE '2023-12-31' AS hi
      FROM stations s LEFT JOIN last l USING (station_id))
SELECT i.station_id, i.date_time, i.temp_out, i.hum_out, i.rainfall_mm, i.wind_speed_avg, i.wind_speed_hi
FROM i JOIN r USING (station_id)
WHERE CAST(i.date_time AS DATE) BETWEEN r.lo AND r.hi
  AND NOT EXISTS (SELECT 1 FROM weather_readings w WHERE w.station_id = i.station_id AND w.date_time = i.date_time)
"""

MERGE_API_READINGS_SQL = f"""
WITH s AS ({DEDUP_READINGS_SQL}),
i AS ({INGEST_STATION_WINDOWS_SQL}),
u AS (SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, source, 0 AS prio FROM s
      UNION ALL
      SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, 'api', 1 FROM i)
SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, source FROM u
QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY prio DESC) = 1
"""

REBUILD_WEATHER_TABLE_SQL = f"""
WITH a AS ({CLEAN_WEATHER_ARCHIVE_SQL}),
i AS ({INGEST_STATION_WINDOWS_SQL}),
u AS (SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, 'archive' AS source, 0 AS prio FROM a
      UNION ALL
      SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, 'api', 1 FROM i
      WHERE date_time >= TIMESTAMP '2022-11-13 00:00:00'),
k AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY prio DESC) = 1)
SELECT row_number() OVER (ORDER BY station_id, date_time) AS reading_id, station_id, date_time,
       temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi, source FROM k
"""
