"""Fixed schemas of the stored tables and a reader that applies them.

Each table lives as Parquet under a folder passed in by the caller.  Reading with an explicit
schema keeps types stable across loads and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_POINT = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("temp_out", T.DoubleType()),
    T.StructField("hum_out", T.DoubleType()),
    T.StructField("rainfall_mm", T.DoubleType()),
    T.StructField("wind_speed_avg", T.DoubleType()),
    T.StructField("wind_speed_hi", T.DoubleType()),
])

SENSOR = T.StructType([
    T.StructField("lsid", T.LongType()),
    T.StructField("sensor_type", T.IntegerType()),
    T.StructField("data", T.ArrayType(SENSOR_POINT)),
])

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("interval_min", T.IntegerType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]),
    "sites": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("sitio", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "weather_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("temp_out", T.DoubleType()),
        T.StructField("hum_out", T.IntegerType()),
        T.StructField("rainfall_mm", T.DoubleType()),
        T.StructField("wind_speed_avg", T.IntegerType()),
        T.StructField("wind_speed_hi", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "station_windows": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("start_ts", T.LongType()),
        T.StructField("end_ts", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("sensors", T.ArrayType(SENSOR)),
    ]),
    "archive_rows": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_idx", T.StringType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("time_raw", T.StringType()),
        T.StructField("out", T.StringType()),
        T.StructField("hum", T.StringType()),
        T.StructField("rain", T.StringType()),
        T.StructField("speed", T.StringType()),
        T.StructField("speed_1", T.StringType()),
    ]),
    "lab_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("fecha_de_inicio", T.StringType()),
        T.StructField("fecha_de_fin", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "dust_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("limite_deteccion", T.BooleanType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("sitio", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
