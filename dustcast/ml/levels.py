"""The dust level that the weather lets one expect, and what sites have beyond it.

A forest regresses the measured level on the five daily weather features.  Expectations for measured rows
come from forests that never saw the row's own group (such as its site and month), so that a level
doesn't explain itself.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES
from dustcast.ml import models as M
from dustcast.ml.dataset import assemble
from dustcast.operators.ids import rank_by_hash
from dustcast.operators.rollup import daily_rollup
from dustcast.plans.training import training_rows
from dustcast.session import stored
from dustcast.sources.tables import Tables

FOLDS = 5
CUT = dt.date(2023, 1, 1)


def level_forest() -> RandomForestRegressor:
    """Moderate trees with leaves of ten rows: levels scatter widely around what the weather explains."""
    return RandomForestRegressor(labelCol="valor", featuresCol="features", numTrees=60, maxDepth=7, minInstancesPerNode=10,
                                 subsamplingRate=0.8, seed=M.SEED, maxMemoryInMB=M.tree_memory_mb())


def measured_rows(rows: DataFrame) -> DataFrame:
    """Training rows with complete weather and a usable level, with their month."""
    return rows.dropna(subset=[*FEATURES, "valor"]).withColumn("month", F.trunc("fecha", "month"))


def _laid_out(rows: DataFrame) -> DataFrame:
    """Assembled rows in places that depend on their ids alone, as seeded forests draw rows by place."""
    parts = max(1, math.ceil(rows.count() / M.ROWS_PER_PARTITION))
    return assemble(rows).repartition(parts, "sample_id").sortWithinPartitions("sample_id").cache()


def expected_levels(rows: DataFrame, groups: list[str], folds: int = FOLDS) -> DataFrame:
    """``rows`` with ``expected``, learned from rows of other groups; null where there are none."""
    names = rows.select(*groups).distinct().withColumn("name", F.to_json(F.struct(*groups)))
    folded = rank_by_hash(names, [], "levels", "name").withColumn("fold", F.pmod("rank", F.lit(folds)).cast("int"))
    data = _laid_out(stored(rows.join(folded.select(*groups, "fold"), groups), "measured-levels"))
    present = sorted(r.fold for r in data.select("fold").distinct().collect())
    if len(present) < 2:
        return data.drop("fold", "features").withColumn("expected", F.lit(None).cast("double"))

    def held_out(fold: int) -> DataFrame:
        model = level_forest().fit(data.where(F.col("fold") != fold))
        return model.transform(data.where(F.col("fold") == fold)).withColumnRenamed("prediction", "expected")

    scored = M.fit_in_parallel([lambda fold=fold: held_out(fold) for fold in present])
    return reduce(DataFrame.unionByName, scored).drop("fold", "features")


def weather_adjusted_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and month: the mean level, the one to expect in that weather, and the excess of the first."""
    rows = expected_levels(measured_rows(training_rows(Tables(spark, folder))), ["sitio", "month"])
    return rows.groupBy("sitio", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("valor").alias("observed"), F.avg("expected").alias("expected")).withColumn(
        "excess", F.col("observed") - F.col("expected"))


def level_ranges(measured: DataFrame, weather: DataFrame, certainty: float = 0.9) -> DataFrame:
    """``weather`` with ``level``, the median to expect, and ``low`` and ``high``, which hold a level with ``certainty``.

    The forest gives the mean.  How far levels lie from it, in proportion, is taken from station-months that
    the forest didn't see.  Without rows to learn from, all three are null.
    """
    names = ["low", "level", "high"]
    scored = expected_levels(measured, ["station_id", "month"]).where(F.col("expected") > 0)
    edge = (1 - certainty) / 2
    ratios = scored.agg(F.percentile_approx(F.col("valor") / F.col("expected"), [edge, 0.5, 1 - edge], 10_000)).first()[0]
    if not ratios:
        return weather.select("*", *[F.lit(None).cast("double").alias(name) for name in names])
    model = level_forest().fit(_laid_out(measured))
    return model.transform(assemble(weather)).select(*weather.columns, *[
        F.greatest(F.lit(0.0), F.col("prediction") * ratio).alias(name) for name, ratio in zip(names, ratios)])


def dust_level_range(spark: SparkSession, folder: str, cut: dt.date = CUT) -> DataFrame:
    """Likely dust levels at every site on days from ``cut`` on, learned from the samples before."""
    t = Tables(spark, folder)
    measured = stored(measured_rows(training_rows(t).where(F.col("fecha") < F.lit(cut))), "earlier-levels")
    sites = t.sites.where(F.col("station_id").isNotNull()).select("site_id", "sitio", "station_id")
    readings = t.weather_readings.where(F.col("date_time") >= F.lit(cut).cast("timestamp_ntz"))
    days = daily_rollup(readings.join(sites.select("station_id").distinct(), "station_id", "left_semi")).dropna(subset=FEATURES)
    ranges = level_ranges(measured, days.select("station_id", "day", *FEATURES))
    return sites.join(ranges, "station_id").select("site_id", "sitio", "day", "level", "low", "high")
