"""Weather beyond the sampling day: the weeks before each sample, and how far new weather differs from the learned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustcast.operators.rollup import DAILY_ROLLUP_SQL, daily_rollup
from dustcast.plans.training import (TRAINING_COLUMNS, TRAINING_TABLE_SQL, WEATHER, matched_samples, training_rows)
from dustcast.sources.tables import Tables

HISTORY = ["days_before", "rain_before", "wind_before", "gust_before", "dry_days"]
CUT = dt.date(2023, 1, 1)


def with_days_before(daily: DataFrame, span: int = 30) -> DataFrame:
    """Station-days with the weather of the ``span`` calendar days before, the day itself left out.

    ``dry_days`` counts from the latest earlier day with rain, however long ago, and is null without one.
    Days that lack a row are neither dry nor wet.
    """
    by_day = Window.partitionBy("station_id").orderBy(F.unix_date("day"))
    before, ever = by_day.rangeBetween(-span, -1), by_day.rangeBetween(Window.unboundedPreceding, -1)
    rained = (F.col("rainfall_mm") > 0) & ~F.isnan("rainfall_mm")
    return daily.select(
        "*", F.count(F.lit(1)).over(before).alias("days_before"), F.sum("rainfall_mm").over(before).alias("rain_before"),
        F.avg("wind_speed_avg").over(before).alias("wind_before"), F.max("wind_speed_hi").over(before).alias("gust_before"),
        F.date_diff("day", F.max(F.when(rained, F.col("day"))).over(ever)).alias("dry_days"))


def training_table_with_history(spark: SparkSession, folder: str, span: int = 30) -> DataFrame:
    """The training table with the weather of the weeks before each sample."""
    t = Tables(spark, folder)
    samples = matched_samples(t.dust_samples, t.sites)
    readings = t.weather_readings.join(samples.select("station_id").distinct(), "station_id", "left_semi")
    daily = with_days_before(daily_rollup(readings), span).withColumnRenamed("day", "fecha")
    return (samples.drop("sitio").withColumnRenamed("site_name", "sitio").join(daily, ["station_id", "fecha"])
            .select(*TRAINING_COLUMNS, *HISTORY))


def _values(rows: DataFrame, day: str) -> DataFrame:
    """One row per feature of each row, with its month; NaN becomes null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.nanvl(F.col(c).cast("double"), F.lit(None)), 6).alias("value")) for c in WEATHER])
    return rows.select(F.trunc(day, "month").alias("month"), F.inline(pairs))


def greatest_gap(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the greatest difference between two groups' shares of values at most x, over all x.

    ``counts`` has one row per group and value, with its counts ``new`` and ``learned``.  Running totals
    are taken within whole numbers and then across them, so a large group spreads over tasks.
    """
    sides = ["new", "learned"]
    rows = counts.withColumn("whole", F.floor("value"))
    lower = Window.partitionBy(*groups).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    below = rows.groupBy(*groups, "whole").agg(*[F.sum(c).alias(c) for c in sides]).select(
        *groups, "whole", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in sides],
        *[F.sum(c).over(Window.partitionBy(*groups)).alias(f"{c}_all") for c in sides])
    within = Window.partitionBy(*groups, "whole").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: F.try_divide(F.col(f"{c}_below") + F.col(f"{c}_run"), F.col(f"{c}_all")) for c in sides}
    return (rows.select(*groups, "whole", *[F.sum(c).over(within).alias(f"{c}_run") for c in sides]).join(below, [*groups, "whole"])
            .groupBy(*groups).agg(F.max(F.abs(share["new"] - share["learned"])).alias("drift")))


def weather_drift_by_month(spark: SparkSession, folder: str, cut: dt.date = CUT) -> DataFrame:
    """Per month from ``cut`` on and feature: how far the weather at sampled stations is from what was learned before.

    ``drift`` compares with the same month of earlier years; ``outside`` is the share of values beyond the whole learned range.
    """
    t = Tables(spark, folder)
    learned = _values(training_rows(t).where(F.col("fecha") < F.lit(cut)), "fecha").where(F.col("value").isNotNull())
    learned = learned.groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("learned"))
    readings = t.weather_readings.where(F.col("date_time") >= F.lit(cut).cast("timestamp_ntz"))
    readings = readings.join(t.sites.select("station_id").distinct(), "station_id", "left_semi")
    new = _values(daily_rollup(readings), "day").groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("new"))

    months = new.select("month").distinct()
    past = learned.withColumnRenamed("month", "then")
    same_season = past.join(months, (F.month("then") == F.month("month")) & (F.year("then") < F.year("month")))
    both = new.where(F.col("value").isNotNull()).withColumn("learned", F.lit(0)).unionByName(
        same_season.select("month", "feature", "value", "learned").withColumn("new", F.lit(0)))
    both = both.groupBy("month", "feature", "value").agg(F.sum("new").alias("new"), F.sum("learned").alias("learned"))

    ranges = learned.groupBy("feature").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    beyond = (F.col("value") < F.col("least")) | (F.col("value") > F.col("most"))
    usable = F.when(F.col("value").isNotNull(), F.col("new")).otherwise(0)
    counted = new.join(ranges, "feature", "left").groupBy("month", "feature").agg(
        F.sum(usable).alias("n_new"), F.sum(F.when(beyond, F.col("new")).when(F.col("least").isNotNull(), 0)).alias("n_beyond"))
    seasons = same_season.groupBy("month", "feature").agg(F.sum("learned").alias("n_learned"))
    return counted.join(seasons, ["month", "feature"], "left").join(greatest_gap(both, ["month", "feature"]), ["month", "feature"], "left").select(
        "month", "feature", "n_new", F.coalesce("n_learned", F.lit(0)).alias("n_learned"), "drift",
        F.try_divide("n_beyond", "n_new").alias("outside"))


TRAINING_TABLE_WITH_HISTORY_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), d AS ({DAILY_ROLLUP_SQL})
SELECT t.*, h.* FROM t, LATERAL (
  SELECT count(*) FILTER (day >= fecha - 30) AS days_before, sum(d.rainfall_mm) FILTER (day >= fecha - 30) AS rain_before,
         avg(d.wind_speed_avg) FILTER (day >= fecha - 30) AS wind_before, max(d.wind_speed_hi) FILTER (day >= fecha - 30) AS gust_before,
         t.fecha - max(day) FILTER (d.rainfall_mm > 0 AND NOT isnan(d.rainfall_mm)) AS dry_days
  FROM d WHERE d.station_id = t.station_id AND day < t.fecha) h
"""

_LONG = "unnest([{}]) AS p".format(", ".join(f"{{'feature': '{c}', 'value': CAST({c} AS DOUBLE)}}" for c in WEATHER))

WEATHER_DRIFT_BY_MONTH_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), d AS ({DAILY_ROLLUP_SQL}),
l AS (SELECT month, p.feature AS feature, round(p.value, 6) AS value FROM (
        SELECT date_trunc('month', fecha) AS month, {_LONG} FROM t WHERE fecha < DATE '2023-01-01')
      WHERE p.value IS NOT NULL AND NOT isnan(p.value)),
n AS (SELECT month, p.feature AS feature, CASE WHEN NOT isnan(p.value) THEN round(p.value, 6) END AS value FROM (
        SELECT date_trunc('month', day) AS month, {_LONG} FROM d
        WHERE day >= DATE '2023-01-01' AND station_id IN (SELECT station_id FROM sites))),
g AS (SELECT month, feature, list(value) FILTER (value IS NOT NULL) AS fresh FROM n GROUP BY 1, 2),
s AS (SELECT g.month, g.feature, any_value(fresh) AS fresh, list(l.value) FILTER (l.value IS NOT NULL) AS known
      FROM g LEFT JOIN l ON l.feature = g.feature AND month(l.month) = month(g.month) AND year(l.month) < year(g.month) GROUP BY 1, 2),
x AS (SELECT month, feature, fresh, known, unnest(list_distinct(list_concat(fresh, known))) AS x FROM s),
k AS (SELECT month, feature, max(abs(len(list_filter(fresh, lambda v: v <= x)) / len(fresh) - len(list_filter(known, lambda v: v <= x)) / len(known))) AS drift
      FROM x GROUP BY 1, 2),
r AS (SELECT feature, min(value) AS least, max(value) AS most FROM l GROUP BY 1)
SELECT CAST(s.month AS DATE) AS month, s.feature, coalesce(len(fresh), 0) AS n_new, coalesce(len(known), 0) AS n_learned, drift,
       CASE WHEN len(fresh) > 0 AND least IS NOT NULL THEN len(list_filter(fresh, lambda v: v < least OR v > most)) / len(fresh) END AS outside
FROM s LEFT JOIN k ON k.month = s.month AND k.feature = s.feature LEFT JOIN r ON r.feature = s.feature
"""
