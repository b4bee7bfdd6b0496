"""Lab service responses: parse the JSON envelope, set aside unusable results, build samples.

A status-200 body is ``{"count", "next", "previous", "results": [...]}``.  Bodies are parsed
with an explicit schema (no inference pass over the data), and each element of ``results``
becomes a row.  Consecutive responses overlap, so a result id can appear in several responses;
the occurrence from the latest request wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.functions.numbers import number
from dustcast.operators.dedup import latest_per_key

SAMPLE = T.StructType([
    T.StructField("fecha", T.StringType()),
    T.StructField("punto_de_muestreo_nombre", T.StringType()),
    T.StructField("codigo", T.StringType()),
])

RESULT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("muestra", SAMPLE),
    T.StructField("parametro_por_matriz", T.StringType()),
    T.StructField("parametro_nombre", T.StringType()),
    T.StructField("valor", T.StringType()),
    # read as text: a JSON number keeps its written form, numeric text stays text
    T.StructField("representar_valor", T.StringType()),
    T.StructField("limite_deteccion", T.BooleanType()),
    T.StructField("observaciones", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("next", T.StringType()),
    T.StructField("previous", T.StringType()),
    T.StructField("results", T.ArrayType(RESULT)),
])

SAMPLE_COLUMNS = ["sample_id", "limite_deteccion", "valor", "fecha", "sitio"]


def ok_responses(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def explode_results(responses: DataFrame) -> DataFrame:
    """One row per result element of every status-200 response, with its 0-based position."""
    parsed = ok_responses(responses).select(
        "response_id", "requested_at", F.from_json("body", ENVELOPE).alias("env"))
    return parsed.select("response_id", "requested_at", F.posexplode("env.results").alias("pos", "r"))


def parse_envelope(responses: DataFrame) -> DataFrame:
    """Flattened result elements, repeats included and nothing filtered."""
    return explode_results(responses).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("result_id"),
        F.col("r.muestra.fecha").alias("fecha_text"),
        F.col("r.muestra.punto_de_muestreo_nombre").alias("sitio"),
        F.col("r.representar_valor").alias("representar_valor"),
        F.col("r.valor").alias("valor_text"),
        F.col("r.limite_deteccion").alias("limite_deteccion"),
    )


def sample_date(fecha_text: Column) -> Column:
    """The date in the first ten characters (``2022-11-10`` or ``2022-11-10T00:00:00``)."""
    return F.try_to_date(F.substring(fecha_text, 1, 10), "yyyy-MM-dd")


def numeric_value(text: Column) -> Column:
    """A JSON number or numeric text as a double; other text (``n/d``, ``5d``) or null gives null."""
    return number(text)


def quarantine(responses: DataFrame) -> DataFrame:
    """Results that cannot become samples, with the first failing check, plus one row per
    response whose status is not 200."""
    rows = parse_envelope(responses)
    reason = (
        F.when(sample_date(F.col("fecha_text")).isNull(), F.lit("no_date"))
        .when(F.col("sitio").isNull() | (F.trim(F.col("sitio")) == ""), F.lit("no_site"))
        .when(numeric_value(F.col("representar_valor")).isNull(), F.lit("bad_value"))
        .when(F.col("limite_deteccion").isNull(), F.lit("no_flag"))
    )
    bad = rows.select("response_id", "pos", "result_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    failed = responses.where(F.col("status") != 200).select(
        "response_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("result_id"),
        F.concat(F.lit("status_"), F.col("status").cast("string")).alias("reason"))
    return bad.unionByName(failed)


def typed_results(responses: DataFrame) -> DataFrame:
    """Every result with an id, typed, repeats included, with the columns that order its versions."""
    return explode_results(responses).select(
        "response_id", "requested_at", "pos", F.col("r.id").alias("sample_id"),
        F.col("r.limite_deteccion").alias("limite_deteccion"),
        numeric_value(F.col("r.representar_valor")).alias("valor"),
        sample_date(F.col("r.muestra.fecha")).alias("fecha"),
        F.col("r.muestra.punto_de_muestreo_nombre").alias("sitio"),
    ).where(F.col("sample_id").isNotNull())


def current_results(results: DataFrame) -> DataFrame:
    """One row per result id: latest request, then highest response id, then later position wins."""
    return latest_per_key(results, ["sample_id"], ["requested_at", "response_id", "pos"])


def usable_samples(results: DataFrame) -> DataFrame:
    """Current results above the detection limit."""
    return current_results(results).where(F.col("limite_deteccion") == F.lit(False)).select(*SAMPLE_COLUMNS)


def clean_samples(responses: DataFrame) -> DataFrame:
    """The typed sample table: the current version of each result, kept only when above the
    detection limit."""
    return usable_samples(typed_results(responses))
