"""The training table: every usable dust sample with its station's weather on the sampling day.

A sample is usable when it is the current version of its lab result (latest ``loaded_at``), is
above the detection limit (``limite_deteccion`` false) and has a date and a site name.  The site
name is matched in normalised form to a site that has a weather station, and the sample is
inner-joined to that station's daily rollup for the sampling day.

Readings are reduced to the station-days that samples need before deduplication and rollup, so
on a large readings table only the sampled days are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.names import NORMALIZE_SITE_SQL, normalize_site
from dustcast.operators.dedup import CURRENT_SAMPLES_SQL, current_samples
from dustcast.operators.membership import key_bitmap, probably_in
from dustcast.operators.rollup import DAILY_ROLLUP_SQL, daily_rollup
from dustcast.sources.tables import Tables

WEATHER = ["temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]
TRAINING_COLUMNS = ["sample_id", "fecha", "sitio", "station_id", *WEATHER, "valor"]


def site_lookup(sites: DataFrame) -> DataFrame:
    """Sites that have a station, keyed by normalised name (the lowest site_id wins a clash)."""
    return (
        sites.where(F.col("station_id").isNotNull())
        .groupBy(normalize_site("sitio").alias("site_key"))
        .agg(F.min_by(F.struct("sitio", "station_id"), F.col("site_id")).alias("s"))
        .select("site_key", F.col("s.sitio").alias("site_name"), F.col("s.station_id").alias("station_id"))
    )


def above_limit(samples: DataFrame) -> DataFrame:
    """Samples above the detection limit with a sampling date."""
    return samples.where(~F.col("limite_deteccion") & F.col("fecha").isNotNull())


def usable_samples(samples: DataFrame) -> DataFrame:
    """Current samples above the detection limit with a sampling date."""
    return above_limit(current_samples(samples))


def with_station(samples: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Samples with the station of their site (``how='left'`` keeps unmatched ones)."""
    lookup = site_lookup(sites)
    if how == "inner":
        samples = samples.where(F.col("sitio").isNotNull())
    return samples.join(lookup, normalize_site("sitio") == F.col("site_key"), how)


def matched_samples(samples: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Usable samples with the station of their site (``how='left'`` keeps unmatched ones)."""
    return with_station(usable_samples(samples), sites, how)


def daily_weather_for(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily rollup of the (station_id, day) pairs in ``keys``, and of a few more: readings of other days are left out
    where they are read, by a bitmap, so that a join has to follow."""
    pair = F.xxhash64("station_id", "day")
    wanted = keys.where(F.col("station_id").isNotNull())
    return daily_rollup(probably_in(readings.withColumn("day", F.to_date("date_time")), pair, key_bitmap(wanted, pair)))


def with_weather(matched: DataFrame, readings: DataFrame, how: str = "inner") -> DataFrame:
    """Samples with their station's weather on the sampling day."""
    keys = matched.select("station_id", F.col("fecha").alias("day"))
    daily = daily_weather_for(readings, keys).withColumnRenamed("station_id", "w_station_id")
    cond = (matched.station_id == daily.w_station_id) & (matched.fecha == daily.day)
    return matched.join(daily, cond, how)


def training_rows(t: Tables) -> DataFrame:
    """The training table as a DataFrame, one row per kept sample."""
    matched = matched_samples(t.dust_samples, t.sites, "inner")
    return with_weather(matched, t.weather_readings, "inner").select(
        "sample_id", "fecha", F.col("site_name").alias("sitio"), "station_id", *WEATHER, "valor"
    )


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable dust sample with its station's weather on the sampling day."""
    return training_rows(Tables(spark, folder))


def samples_with_weather_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable sample once, with the daily weather of its site's station when there is
    one, nulls otherwise; ``sitio`` as stored."""
    t = Tables(spark, folder)
    matched = matched_samples(t.dust_samples, t.sites, "left")
    return with_weather(matched, t.weather_readings, "left").select(
        "sample_id", "fecha", "sitio", "station_id", *WEATHER, "valor"
    )


def write_training_table(rows: DataFrame, out_dir: str) -> None:
    """Store the training table ordered by sampling date, with a JSON copy (ISO dates)."""
    ordered = rows.orderBy(F.col("fecha").asc_nulls_last(), F.col("sample_id"))
    ordered.write.mode("overwrite").parquet(f"{out_dir}/training_table")
    ordered.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(f"{out_dir}/training_table_json")


_NORM_S = NORMALIZE_SITE_SQL.format(c="s.sitio")
_NORM_SITES = NORMALIZE_SITE_SQL.format(c="sitio")

# DuckDB: usable samples, the site lookup and the daily rollup shared by the oracle queries.
TRAINING_INPUTS_SQL = f"""
cur AS ({CURRENT_SAMPLES_SQL}),
usable AS (SELECT * FROM cur WHERE limite_deteccion = false AND fecha IS NOT NULL),
lookup AS (
  SELECT {_NORM_SITES} AS site_key, arg_min(sitio, site_id) AS site_name,
         arg_min(station_id, site_id) AS station_id
  FROM sites WHERE station_id IS NOT NULL GROUP BY 1),
daily AS ({DAILY_ROLLUP_SQL})
"""

TRAINING_TABLE_SQL = f"""
WITH {TRAINING_INPUTS_SQL},
training AS (
  SELECT s.sample_id, s.fecha, l.site_name AS sitio, l.station_id,
         d.temp_out, d.hum_out, d.rainfall_mm, d.wind_speed_avg, d.wind_speed_hi, s.valor
  FROM usable s
  JOIN lookup l ON {_NORM_S} = l.site_key
  JOIN daily d ON d.station_id = l.station_id AND d.day = s.fecha
  WHERE s.sitio IS NOT NULL)
SELECT * FROM training
"""

SAMPLES_WITH_WEATHER_LEFT_SQL = f"""
WITH {TRAINING_INPUTS_SQL}
SELECT s.sample_id, s.fecha, s.sitio, l.station_id,
       d.temp_out, d.hum_out, d.rainfall_mm, d.wind_speed_avg, d.wind_speed_hi, s.valor
FROM usable s
LEFT JOIN lookup l ON {_NORM_S} = l.site_key
LEFT JOIN daily d ON d.station_id = l.station_id AND d.day = s.fecha
"""


def training_sql(select: str) -> str:
    """A DuckDB query over the training rows, exposed as the view ``training``."""
    return TRAINING_TABLE_SQL.replace("SELECT * FROM training", select)
