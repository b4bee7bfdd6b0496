"""Publishing and scoring: the training table as JSON, and predictions for unsampled days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.functions.labels import FEATURES
from dustcast.functions.names import normalize_site
from dustcast.ml import models as M
from dustcast.ml.dataset import assemble
from dustcast.operators.dedup import current_samples
from dustcast.operators.rollup import daily_rollup
from dustcast.plans.training import training_rows
from dustcast.session import scratch_path
from dustcast.sources.tables import Tables

TRAINING_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("sitio", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("temp_out", T.DoubleType()),
    T.StructField("hum_out", T.DoubleType()),
    T.StructField("rainfall_mm", T.DoubleType()),
    T.StructField("wind_speed_avg", T.DoubleType()),
    T.StructField("wind_speed_hi", T.IntegerType()),
    T.StructField("valor", T.DoubleType()),
])


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines, dates as ``yyyy-mm-dd`` and wall times to the second."""
    (rows.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType = TRAINING_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def export_training_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the training table as JSON and return it as read back with a fixed schema."""
    target = path or scratch_path(spark, "training-json")
    write_json(training_rows(Tables(spark, folder)), target)
    return read_json(spark, target)


def unsampled_days(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Site-days in [start, end] whose station has complete weather and no current sample."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    readings = t.weather_readings.where((F.col("date_time") >= lo) & (F.col("date_time") < hi))
    daily = daily_rollup(readings).dropna(subset=FEATURES)
    sites = t.sites.where(F.col("station_id").isNotNull()).select(
        "sitio", "station_id", normalize_site("sitio").alias("site_key"))
    sampled = current_samples(t.dust_samples).where(F.col("sitio").isNotNull() & F.col("fecha").isNotNull()).select(
        normalize_site("sitio").alias("site_key"), F.col("fecha").alias("day")).distinct()
    return daily.join(sites, "station_id").join(sampled, ["site_key", "day"], "left_anti")


def score_days(model, t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """The model's prediction for every site-day in [start, end] without a sample."""
    return M.scored(model, M.spread(assemble(unsampled_days(t, start, end)))).select("sitio", "day", "prediction", "p1")


def score_unsampled_days(spark: SparkSession, folder: str, start: dt.date = dt.date(2023, 12, 1),
                         end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Exceedance predicted by the saved model for recent site-days without a lab result."""
    return score_days(M.stored_model(spark, folder), Tables(spark, folder), start, end)


def write_scores(scores: DataFrame, path: str) -> None:
    """Store predictions partitioned by day."""
    scores.write.mode("overwrite").partitionBy("day").parquet(path)
