"""Every version of each lab sample with the time it was valid, so that a report or a model can be made again
from the values known at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.session import scratch_path, stored
from dustcast.sources.snapshots import SnapshotTable
from dustcast.sources.tables import SCHEMAS, Tables

VALUES = ["limite_deteccion", "valor", "fecha", "sitio"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()), T.StructField("version", T.IntegerType()),
    *[SCHEMAS["dust_samples"][name] for name in VALUES],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


def sample_versions(samples: DataFrame) -> DataFrame:
    """One row per run of equal loads of a sample.  Null equals null and NaN equals NaN; a value that
    returns after a change is a new version."""
    loads = samples.groupBy("sample_id", "loaded_at").agg(F.max(F.struct(*VALUES)).alias("now"))  # copies are equal
    in_order = Window.partitionBy("sample_id").orderBy("loaded_at")
    changes = loads.withColumn("before", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select("sample_id", F.row_number().over(in_order).alias("version"), "now.*", F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(in_order).alias("valid_to"))


def update_history(history: SnapshotTable, samples: DataFrame) -> bool:
    """Brings the stored history up to the loads in ``samples``: closes replaced versions and adds new ones.

    Loads that arrive out of order find their place, as versions follow from all loads.  Without a
    difference nothing is written; returns whether there was one.
    """
    versions, known = stored(sample_versions(samples), "versions"), history.read()
    if history.version() and versions.subtract(known).isEmpty() and known.subtract(versions).isEmpty():
        return False
    history.replace(versions)
    return True


def as_known_at(history: DataFrame, moment) -> DataFrame:
    """The samples with the values that were current at ``moment``."""
    moment = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def sample_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The history table after it has taken in all stored loads."""
    history = SnapshotTable(spark, table or scratch_path(spark, "sample-history"), HISTORY_SCHEMA)
    update_history(history, Tables(spark, folder).dust_samples)
    return history.read()


SAMPLE_HISTORY_SQL = """
WITH loads AS (SELECT DISTINCT sample_id, loaded_at, limite_deteccion, valor, fecha, sitio FROM dust_samples),
marked AS (
  SELECT *, lag(loaded_at) OVER w IS NULL OR limite_deteccion IS DISTINCT FROM lag(limite_deteccion) OVER w
            OR valor IS DISTINCT FROM lag(valor) OVER w OR fecha IS DISTINCT FROM lag(fecha) OVER w
            OR sitio IS DISTINCT FROM lag(sitio) OVER w AS changed
  FROM loads WINDOW w AS (PARTITION BY sample_id ORDER BY loaded_at))
SELECT sample_id, row_number() OVER v AS version, limite_deteccion, valor, fecha, sitio,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM marked WHERE changed WINDOW v AS (PARTITION BY sample_id ORDER BY loaded_at)
"""
