"""The stored sample table and its upsert from lab responses.

The store holds one folder per merge, each with only the rows that the merge added or replaced.
Readers take the latest version of a sample, so no merge rewrites rows of an earlier one, and a merge
that fails half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.operators.dedup import CURRENT_SAMPLES_SQL, current_samples, latest_per_key
from dustcast.plans.ingest import LAB_ELEMENTS_SQL
from dustcast.session import scratch_path
from dustcast.sources import lab
from dustcast.sources.tables import SCHEMAS, Tables

COLUMNS = SCHEMAS["dust_samples"].fieldNames()


def create_store(samples: DataFrame, store: str) -> None:
    """A new store with the current version of each sample."""
    current_samples(samples).select(*COLUMNS).write.parquet(f"{store}/merge=0")


def _versions(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS["dust_samples"].fields, T.StructField("merge", T.LongType())])
    return spark.read.schema(schema).parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per sample: the latest load, of equal loads the one merged last."""
    return latest_per_key(_versions(spark, store), ["sample_id"], ["loaded_at", "merge"]).select(*COLUMNS)


def merge_responses(spark: SparkSession, store: str, responses: DataFrame) -> None:
    """Adds results that are new, were requested after their stored version, or differ from a version
    of the same time.  Results below the detection limit are kept too, as they may replace a
    usable version.  Merging the same responses again adds nothing."""
    incoming = lab.current_results(lab.typed_results(responses)).withColumnRenamed("requested_at", "loaded_at")
    known = read_store(spark, store).select("sample_id", F.struct(*COLUMNS).alias("known"))
    wins = (F.col("known").isNull() | (F.col("loaded_at") > F.col("known.loaded_at"))
            | ((F.col("loaded_at") == F.col("known.loaded_at")) & ~F.struct(*COLUMNS).eqNullSafe(F.col("known"))))
    changed = incoming.select(*COLUMNS).join(known, "sample_id", "left").where(wins).select(*COLUMNS)
    last = _versions(spark, store).agg(F.max("merge")).first()[0] or 0
    changed.write.mode("overwrite").parquet(f"{store}/merge={last + 1}")


def merge_lab_results(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The sample table after new and corrected lab results have been merged into it."""
    t = Tables(spark, folder)
    store = store or scratch_path(spark, "samples")
    create_store(t.dust_samples, store)
    merge_responses(spark, store, t.lab_responses)
    return read_store(spark, store)


MERGE_LAB_RESULTS_SQL = f"""
WITH incoming AS (
  SELECT CAST(json_extract(r, '$.id') AS BIGINT) AS sample_id,
         CAST(json_extract(r, '$.limite_deteccion') AS BOOLEAN) AS limite_deteccion,
         TRY_CAST(trim(json_extract_string(r, '$.representar_valor')) AS DOUBLE) AS valor,
         CAST(try_strptime(substr(json_extract_string(r, '$.muestra.fecha'), 1, 10), '%Y-%m-%d') AS DATE) AS fecha,
         json_extract_string(r, '$.muestra.punto_de_muestreo_nombre') AS sitio, requested_at AS loaded_at
  FROM ({LAB_ELEMENTS_SQL}) WHERE CAST(json_extract(r, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1),
both_sides AS (
  SELECT sample_id, limite_deteccion, valor, fecha, sitio, loaded_at, 0 AS side FROM ({CURRENT_SAMPLES_SQL})
  UNION ALL SELECT *, 1 FROM incoming)
SELECT * EXCLUDE (side) FROM both_sides
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC, side DESC) = 1
"""
