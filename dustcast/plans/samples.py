"""Reports over the dust sample table: current versions, site names and sampling coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.names import NORMALIZE_SITE_SQL, normalize_site
from dustcast.operators.dedup import CURRENT_SAMPLES_SQL, current_samples
from dustcast.sources.tables import Tables

MIN_SAMPLES_PER_MONTH = 3


def site_names(sites: DataFrame) -> DataFrame:
    """Every site keyed by normalised name, with its canonical name (lowest site_id on a clash)."""
    return (
        sites.groupBy(normalize_site("sitio").alias("site_key"))
        .agg(F.min_by(F.col("sitio"), F.col("site_id")).alias("site_name"))
    )


def current_dust_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lab sample, the latest load winning; all columns as stored."""
    return current_samples(Tables(spark, folder).dust_samples)


def distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised site names in the sample table with their number of distinct samples."""
    s = Tables(spark, folder).dust_samples.where(F.col("sitio").isNotNull())
    return s.groupBy(normalize_site("sitio").alias("site")).agg(F.count_distinct("sample_id").alias("n_samples"))


def unmatched_sample_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sample site names (normalised) that match no known site, with their row counts."""
    t = Tables(spark, folder)
    names = t.dust_samples.groupBy(normalize_site("sitio").alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = t.sites.select(normalize_site("sitio").alias("name")).distinct()
    return names.join(known, "name", "left_anti")


def exceedance_by_site_month(spark: SparkSession, folder: str, limit: float = 150.0) -> DataFrame:
    """Per normalised site and month: usable samples, how many reach the limit and the share."""
    s = current_samples(Tables(spark, folder).dust_samples)
    v = F.col("valor")
    usable = s.where(~F.col("limite_deteccion") & F.col("fecha").isNotNull() & F.col("sitio").isNotNull()
                     & v.isNotNull() & ~F.isnan(v))
    return (
        usable.groupBy(normalize_site("sitio").alias("site"), F.trunc("fecha", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(v >= limit, 1)).alias("exceed"))
        .withColumn("rate", F.col("exceed") / F.col("n"))
    )


def sites_below_sampling_rate(spark: SparkSession, folder: str,
                              minimum: int = MIN_SAMPLES_PER_MONTH) -> DataFrame:
    """Site-months, between each site's first and last sampled month, with fewer than
    ``minimum`` samples (months without any sample included)."""
    t = Tables(spark, folder)
    names = site_names(t.sites)
    s = current_samples(t.dust_samples).where(F.col("fecha").isNotNull())
    counts = (
        s.join(names, normalize_site("sitio") == F.col("site_key"))
        .groupBy(F.col("site_name").alias("sitio"), F.trunc("fecha", "month").alias("month"))
        .agg(F.count_distinct("sample_id").alias("n"))
    )
    spans = counts.groupBy("sitio").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = spans.select("sitio", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (
        spine.join(counts, ["sitio", "month"], "left")
        .select("sitio", "month", F.coalesce("n", F.lit(0)).alias("n"))
        .where(F.col("n") < minimum)
    )


_NORM = NORMALIZE_SITE_SQL.format(c="sitio")

CURRENT_DUST_SAMPLES_SQL = CURRENT_SAMPLES_SQL

DISTINCT_SITES_SQL = f"""
SELECT {_NORM} AS site, count(DISTINCT sample_id) AS n_samples
FROM dust_samples WHERE sitio IS NOT NULL GROUP BY 1
"""

UNMATCHED_SAMPLE_SITES_SQL = f"""
SELECT {_NORM} AS name, count(*) AS n_rows FROM dust_samples
WHERE sitio IS NULL OR {_NORM} NOT IN (SELECT {_NORM} FROM sites)
GROUP BY 1
"""

EXCEEDANCE_BY_SITE_MONTH_SQL = f"""
WITH cur AS ({CURRENT_SAMPLES_SQL})
SELECT {_NORM} AS site, CAST(date_trunc('month', fecha) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE valor >= 150) AS exceed,
       count(*) FILTER (WHERE valor >= 150) / count(*) AS rate
FROM cur WHERE limite_deteccion = false AND fecha IS NOT NULL AND sitio IS NOT NULL
  AND valor IS NOT NULL AND NOT isnan(valor)
GROUP BY 1, 2
"""

SITES_BELOW_SAMPLING_RATE_SQL = f"""
WITH cur AS ({CURRENT_SAMPLES_SQL}),
names AS (SELECT {_NORM} AS k, arg_min(sitio, site_id) AS site_name FROM sites GROUP BY 1),
counts AS (
  SELECT n.site_name AS sitio, CAST(date_trunc('month', c.fecha) AS DATE) AS month,
         count(DISTINCT c.sample_id) AS n
  FROM cur c JOIN names n ON {NORMALIZE_SITE_SQL.format(c="c.sitio")} = n.k
  WHERE c.fecha IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT sitio, min(month) AS lo, max(month) AS hi FROM counts GROUP BY 1),
spine AS (SELECT sitio, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT s.sitio, s.month, coalesce(c.n, 0) AS n
FROM spine s LEFT JOIN counts c USING (sitio, month)
WHERE coalesce(c.n, 0) < 3
"""
