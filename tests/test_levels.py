"""Expected dust levels: what they may depend on, and how well their ranges hold for later samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dustcast.ml import levels
from dustcast.plans.training import training_table


@pytest.fixture(scope="module")
def measured(spark, data_dir):
    return levels.measured_rows(training_table(spark, str(data_dir / "sf0.1"))).cache()


def test_excess_is_smaller_than_the_spread_of_levels(spark, data_dir, measured):
    months = levels.weather_adjusted_dust(spark, str(data_dir / "sf0.1")).toPandas()
    assert months.n.sum() == measured.count()
    mean = lambda column: (column * months.n).sum() / months.n.sum()
    assert abs(mean(months.observed) - mean(months.expected)) <= 0.1 * mean(months.observed)
    assert mean(months.excess ** 2) < mean((months.observed - mean(months.observed)) ** 2)


def test_expectation_ignores_levels_of_its_own_group(spark, data_dir):
    rows = levels.measured_rows(training_table(spark, str(data_dir / "sf0.01")))
    site, month = rows.orderBy("sitio", "month").select("sitio", "month").first()
    own = (F.col("sitio") == site) & (F.col("month") == month)
    changed = rows.withColumn("valor", F.when(own, 9999.0).otherwise(F.col("valor")))
    first, second = [{r.sample_id: r.expected for r in levels.expected_levels(x, ["sitio", "month"]).where(own).collect()} for x in (rows, changed)]
    assert first and first == pytest.approx(second)


def test_single_group_and_empty_table_have_no_expectation(spark):
    schema = "sample_id long, sitio string, fecha date, station_id long, valor double, " + ", ".join(f"{c} double" for c in levels.FEATURES)
    one = spark.createDataFrame([(1, "a", dt.date(2022, 5, 1), 7, 3.0, *[1.0] * 5)], schema)
    assert [r.expected for r in levels.expected_levels(levels.measured_rows(one), ["sitio", "month"]).collect()] == [None]
    none = levels.measured_rows(one.where("false"))
    assert [(r.low, r.level, r.high) for r in levels.level_ranges(none, one.select(*levels.FEATURES)).collect()] == [(None, None, None)]


def test_ranges_hold_for_later_samples(spark, data_dir, measured):
    ranges = levels.dust_level_range(spark, str(data_dir / "sf0.1"))
    checked = measured.join(ranges.withColumnRenamed("day", "fecha").drop("site_id"), ["sitio", "fecha"]).toPandas()
    assert len(checked) >= 400
    assert 0.85 <= ((checked.valor >= checked.low) & (checked.valor <= checked.high)).mean() <= 0.95
    assert 0.4 <= (checked.valor > checked.level).mean() <= 0.6
    learned = measured.where(F.col("fecha") < F.lit(levels.CUT)).toPandas().valor
    assert (checked.high - checked.low).mean() < learned.quantile(0.95) - learned.quantile(0.05)
    assert ((0 <= checked.low) & (checked.low <= checked.level) & (checked.level <= checked.high)).all()
