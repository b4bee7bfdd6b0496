"""Reports over the stored readings table: deduplication, daily rollup, catch-up high-water
marks, gaps, lateness and sensor quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.timeparse import wall_to_epoch
from dustcast.operators import dedup as dd
from dustcast.operators.rollup import DAILY_COLUMNS, daily_rollup as rollup
from dustcast.operators.stats import profile
from dustcast.sources.tables import Tables

MEASURES = ["temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station and wall time: the latest load, then the highest reading id."""
    return dd.dedup_readings(Tables(spark, folder).weather_readings)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: mean temperature, humidity and wind, total rain, highest gust."""
    return rollup(Tables(spark, folder).weather_readings).select(*DAILY_COLUMNS)


def last_loaded_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: the latest stored calendar day and the number of days with readings."""
    r = Tables(spark, folder).weather_readings
    return r.groupBy("station_id").agg(
        F.max(F.to_date("date_time")).alias("last_day"),
        F.count_distinct(F.to_date("date_time")).alias("n_days"),
    )


def missing_days_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Days without any reading inside each station's first-to-last recorded span."""
    r = Tables(spark, folder).weather_readings
    present = r.select("station_id", F.to_date("date_time").alias("day")).distinct()
    spans = present.groupBy("station_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = spans.select("station_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(present, ["station_id", "day"], "left_anti")


def profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the readings table in order: type, values present, rows."""
    return profile(Tables(spark, folder).weather_readings).orderBy("position").drop("position")


def ingest_lag_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """How long API readings take to reach the table, per station (repeats included)."""
    t = Tables(spark, folder)
    stations = t.stations.select("station_id", "tz")
    api = t.weather_readings.where(F.col("source") == "api").join(stations, "station_id")
    lag = F.unix_seconds("ingested_at") - wall_to_epoch("date_time", "tz")
    return (
        api.select("station_id", lag.alias("lag"))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("lag").cast("long").alias("max_lag_seconds"),
            F.count(F.when(F.col("lag") > 86_400, 1)).alias("late_1d"),
        )
        .withColumn("share_late", F.col("late_1d") / F.col("n"))
    )


def latest_reading_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent reading of every station, in its latest load; each task passes on one row
    per station."""
    r = Tables(spark, folder).weather_readings.select("station_id", "date_time", *MEASURES, "ingested_at", "reading_id")
    return dd.latest_per_key(r, ["station_id"], ["date_time", "ingested_at", "reading_id"]).drop("ingested_at", "reading_id")


def reading_quality_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: missing values and physically impossible ones among deduplicated readings."""
    r = dd.dedup_readings(Tables(spark, folder).weather_readings)
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("temp_out").isNull(), 1)).alias("null_temp"),
        F.count(F.when(F.col("hum_out").isNull(), 1)).alias("null_hum"),
        F.count(F.when(F.col("rainfall_mm").isNull(), 1)).alias("null_rain"),
        F.count(F.when(F.col("wind_speed_avg").isNull(), 1)).alias("null_wind"),
        F.count(F.when(~F.col("hum_out").between(0, 100), 1)).alias("bad_hum"),
        F.count(F.when((F.col("temp_out") < -60) | (F.col("temp_out") > 60), 1)).alias("bad_temp"),
        F.count(F.when(F.col("wind_speed_hi") < F.col("wind_speed_avg"), 1)).alias("bad_gust"),
    )


_DEDUP = f"({dd.DEDUP_READINGS_SQL})"

DEDUP_READINGS_SQL = dd.DEDUP_READINGS_SQL

LAST_LOADED_DAY_SQL = """
SELECT station_id, max(CAST(date_time AS DATE)) AS last_day, count(DISTINCT CAST(date_time AS DATE)) AS n_days
FROM weather_readings GROUP BY station_id
"""

MISSING_DAYS_BY_STATION_SQL = """
WITH present AS (SELECT DISTINCT station_id, CAST(date_time AS DATE) AS day FROM weather_readings),
spans AS (SELECT station_id, min(day) AS lo, max(day) AS hi FROM present GROUP BY 1),
spine AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT s.station_id, s.day FROM spine s ANTI JOIN present p USING (station_id, day)
"""

INGEST_LAG_BY_STATION_SQL = """
WITH api AS (
  SELECT r.station_id,
         CAST(floor(epoch(r.ingested_at)) AS BIGINT)
           - CAST(epoch(timezone(s.tz, r.date_time)) AS BIGINT) AS lag
  FROM weather_readings r JOIN stations s USING (station_id) WHERE r.source = 'api')
SELECT station_id, count(*) AS n, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400) AS late_1d,
       count(*) FILTER (WHERE lag > 86400) / count(*) AS share_late
FROM api GROUP BY station_id
"""

LATEST_READING_PER_STATION_SQL = f"""
SELECT station_id, date_time, temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi
FROM {_DEDUP} QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC) = 1
"""

READING_QUALITY_BY_STATION_SQL = f"""
SELECT station_id, count(*) AS n,
  count(*) FILTER (WHERE temp_out IS NULL) AS null_temp,
  count(*) FILTER (WHERE hum_out IS NULL) AS null_hum,
  count(*) FILTER (WHERE rainfall_mm IS NULL) AS null_rain,
  count(*) FILTER (WHERE wind_speed_avg IS NULL) AS null_wind,
  count(*) FILTER (WHERE hum_out < 0 OR hum_out > 100) AS bad_hum,
  count(*) FILTER (WHERE temp_out < -60 OR temp_out > 60) AS bad_temp,
  count(*) FILTER (WHERE wind_speed_hi < wind_speed_avg) AS bad_gust
FROM {_DEDUP} GROUP BY station_id
"""

PROFILE_READINGS_SQL = """
WITH c AS (SELECT count(*) AS rows, count(reading_id) AS reading_id, count(station_id) AS station_id,
  count(date_time) AS date_time, count(temp_out) AS temp_out, count(hum_out) AS hum_out,
  count(rainfall_mm) AS rainfall_mm, count(wind_speed_avg) AS wind_speed_avg,
  count(wind_speed_hi) AS wind_speed_hi, count(source) AS source, count(ingested_at) AS ingested_at
  FROM weather_readings)
SELECT * FROM (VALUES
  ('reading_id', 'bigint', (SELECT reading_id FROM c), (SELECT rows FROM c)),
  ('station_id', 'bigint', (SELECT station_id FROM c), (SELECT rows FROM c)),
  ('date_time', 'timestamp_ntz', (SELECT date_time FROM c), (SELECT rows FROM c)),
  ('temp_out', 'double', (SELECT temp_out FROM c), (SELECT rows FROM c)),
  ('hum_out', 'int', (SELECT hum_out FROM c), (SELECT rows FROM c)),
  ('rainfall_mm', 'double', (SELECT rainfall_mm FROM c), (SELECT rows FROM c)),
  ('wind_speed_avg', 'int', (SELECT wind_speed_avg FROM c), (SELECT rows FROM c)),
  ('wind_speed_hi', 'int', (SELECT wind_speed_hi FROM c), (SELECT rows FROM c)),
  ('source', 'string', (SELECT source FROM c), (SELECT rows FROM c)),
  ('ingested_at', 'timestamp', (SELECT ingested_at FROM c), (SELECT rows FROM c))
) AS t(column_name, data_type, non_null, rows)
"""


def station_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month with readings: distinct wall times recorded against the number
    its nominal logging interval implies for the whole month, to find stations that stop or
    thin out before their gaps distort the daily means."""
    t = Tables(spark, folder)
    present = (
        t.weather_readings.groupBy("station_id", F.trunc(F.to_date("date_time"), "month").alias("month"))
        .agg(F.count_distinct("date_time").alias("n_readings"))
    )
    intervals = t.stations.select("station_id", "interval_min")
    minutes = F.datediff(F.add_months("month", 1), F.col("month")) * F.lit(1440)
    expected = F.floor(minutes / F.col("interval_min")).cast("long")
    return present.join(intervals, "station_id").select(
        "station_id", "month", "n_readings", expected.alias("expected"),
        (F.col("n_readings") / expected).alias("coverage"))


STATION_COVERAGE_BY_MONTH_SQL = """
SELECT r.station_id, r.month, r.n_readings,
       CAST(floor(date_diff('day', r.month, r.month + INTERVAL 1 MONTH) * 1440 / s.interval_min) AS BIGINT) AS expected,
       r.n_readings / CAST(floor(date_diff('day', r.month, r.month + INTERVAL 1 MONTH) * 1440 / s.interval_min) AS BIGINT)
         AS coverage
FROM (SELECT station_id, CAST(date_trunc('month', date_time) AS DATE) AS month, count(DISTINCT date_time) AS n_readings
      FROM weather_readings GROUP BY 1, 2) r
JOIN stations s USING (station_id)
"""
