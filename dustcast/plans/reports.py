"""Reports over the training rows: label counts, correlations, trends, histograms, filters
and ordered extracts.  Each takes a Spark session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES, TARGET_SQL, threshold_label
from dustcast.functions.names import normalize_site
from dustcast.operators.ids import seeded_hash
from dustcast.operators.stats import joint_histograms, least_squares, pearson_pairs
from dustcast.plans.training import training_rows, training_sql
from dustcast.sources.tables import Tables

VARIABLES = [*FEATURES, "valor", "target"]
VIEW_COLUMNS = ["sample_id", "fecha", "sitio", *FEATURES, "valor"]


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(Tables(spark, folder)).withColumn("target", threshold_label("valor"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows below (0) and at or above (1) the PM10 limit."""
    return labelled(spark, folder).groupBy("target").agg(F.count(F.lit(1)).alias("n"))


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r over pairwise-complete rows for every ordered pair of features, value and label."""
    return pearson_pairs(labelled(spark, folder), VARIABLES, VARIABLES)


def corr_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, Pearson r of the dust value with each daily weather feature."""
    r = pearson_pairs(labelled(spark, folder), FEATURES, ["valor"], groups=["sitio"])
    return r.select("sitio", F.col("x").alias("feature"), "r", "n")


def trend_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and feature, the least-squares line of dust value on the feature."""
    return least_squares(labelled(spark, folder), "valor", FEATURES, groups=["sitio"])


def pair_distributions(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Joint equal-width histograms of every ordered pair of weather features, by label."""
    return joint_histograms(labelled(spark, folder), FEATURES, "target", bins).select(
        "x", "y", "target", "x_bin", "y_bin", "n")


def filter_value_ceiling(spark: SparkSession, folder: str, ceiling: float = 400.0) -> DataFrame:
    """Training rows with a value of at most ``ceiling`` (null and NaN excluded)."""
    v = F.col("valor")
    return training_rows(Tables(spark, folder)).where((v <= F.lit(ceiling)) & ~F.isnan(v)).select(*VIEW_COLUMNS)


def filter_site(spark: SparkSession, folder: str, site: str = "PM-N000-00 (PM-N000-00)") -> DataFrame:
    """Training rows of one site, matched on the normalised name."""
    rows = training_rows(Tables(spark, folder))
    return rows.where(normalize_site("sitio") == normalize_site(F.lit(site))).select(*VIEW_COLUMNS)


def _ranked(top: DataFrame, order: list) -> DataFrame:
    # ``top`` holds at most n rows, so a window without partitions is bounded by n.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sample_id", "fecha", "valor")


def first_training_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The earliest n training rows by sampling date, then sample id."""
    rows = training_rows(Tables(spark, folder))
    order = [F.col("fecha").asc(), F.col("sample_id").asc()]
    return _ranked(rows.orderBy(*order).limit(n), order)


def sample_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible random handful: the n rows with the smallest MD5 of 'seed:sample_id'."""
    rows = training_rows(Tables(spark, folder)).withColumn("__h", seeded_hash(seed, "sample_id"))
    order = [F.col("__h").asc(), F.col("sample_id").asc()]
    return _ranked(rows.orderBy(*order).limit(n), order)


_LAB = f"(SELECT *, {TARGET_SQL} AS target FROM training)"

CLASS_COUNTS_SQL = training_sql(f"SELECT target, count(*) AS n FROM {_LAB} GROUP BY target")


def _pair_sql(x: str, y: str, source: str, groups: str = "") -> str:
    fx = f"CASE WHEN NOT isnan({x}) THEN CAST({x} AS DOUBLE) END"
    fy = f"CASE WHEN NOT isnan({y}) THEN CAST({y} AS DOUBLE) END"
    g = f"{groups}, " if groups else ""
    gb = f" GROUP BY {groups}" if groups else ""
    return (f"SELECT {g}'{x}' AS x, '{y}' AS y, regr_count({fy}, {fx}) AS n, regr_sxy({fy}, {fx}) AS sxy, "
            f"regr_sxx({fy}, {fx}) AS sxx, regr_syy({fy}, {fx}) AS syy FROM {source}{gb}")


def _corr_select(pairs_sql: str, groups: str = "") -> str:
    g = f"{groups}, " if groups else ""
    return (f"SELECT {g}x, y, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN "
            f"CASE WHEN x = y THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r, "
            f"CAST(n AS BIGINT) AS n FROM ({pairs_sql})")


CORR_MATRIX_SQL = training_sql(_corr_select(" UNION ALL ".join(
    _pair_sql(x, y, _LAB) for x in VARIABLES for y in VARIABLES)))

CORR_BY_SITE_SQL = training_sql(
    "SELECT sitio, x AS feature, r, n FROM ("
    + _corr_select(" UNION ALL ".join(_pair_sql(f, "valor", _LAB, "sitio") for f in FEATURES), "sitio") + ")")

TREND_BY_SITE_SQL = training_sql(" UNION ALL ".join(
    f"""SELECT sitio, '{f}' AS feature, CAST(regr_count(fy, fx) AS BIGINT) AS n,
       CASE WHEN regr_count(fy, fx) >= 2 AND regr_sxx(fy, fx) > 0 THEN regr_sxy(fy, fx) / regr_sxx(fy, fx) END AS slope,
       CASE WHEN regr_count(fy, fx) >= 2 AND regr_sxx(fy, fx) > 0
            THEN regr_avgy(fy, fx) - regr_sxy(fy, fx) / regr_sxx(fy, fx) * regr_avgx(fy, fx) END AS intercept,
       CASE WHEN regr_count(fy, fx) >= 2 AND regr_sxx(fy, fx) > 0 AND regr_syy(fy, fx) > 0
            THEN regr_sxy(fy, fx) * regr_sxy(fy, fx) / (regr_sxx(fy, fx) * regr_syy(fy, fx)) END AS r2
    FROM (SELECT sitio, CASE WHEN NOT isnan(valor) THEN valor END AS fy,
                 CASE WHEN NOT isnan({f}) THEN CAST({f} AS DOUBLE) END AS fx FROM training) GROUP BY sitio"""
    for f in FEATURES))


def _bin_sql(f: str) -> str:
    return (f"CASE WHEN {f} IS NOT NULL AND (SELECT max({f}) - min({f}) FROM training) > 0 THEN "
            f"CAST(least(10, floor(10 * ({f} - (SELECT min({f}) FROM training)) / "
            f"((SELECT max({f}) FROM training) - (SELECT min({f}) FROM training))) + 1) AS INTEGER) END")


PAIR_DISTRIBUTIONS_SQL = training_sql(
    "SELECT x, y, target, x_bin, y_bin, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, {TARGET_SQL} AS target, {_bin_sql(x)} AS x_bin, {_bin_sql(y)} AS y_bin FROM training"
        for x in FEATURES for y in FEATURES if x != y)
    + ") GROUP BY ALL")

FILTER_VALUE_CEILING_SQL = training_sql(
    f"SELECT {', '.join(VIEW_COLUMNS)} FROM training WHERE valor <= 400 AND NOT isnan(valor)")

FILTER_SITE_SQL = training_sql(
    f"SELECT {', '.join(VIEW_COLUMNS)} FROM training WHERE "
    "upper(regexp_replace(trim(replace(sitio, '‐', '-')), ' +', ' ', 'g')) = 'PM-N000-00 (PM-N000-00)'")

FIRST_TRAINING_ROWS_SQL = training_sql(
    "SELECT CAST(row_number() OVER (ORDER BY fecha, sample_id) AS INTEGER) AS rank, sample_id, fecha, valor "
    "FROM training ORDER BY fecha, sample_id LIMIT 10")

SAMPLE_ROWS_SQL = training_sql(
    "SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS INTEGER) AS rank, "
    "sample_id, fecha, valor FROM training ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id LIMIT 5")
