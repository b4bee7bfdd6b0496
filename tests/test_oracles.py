"""Each query against an independent DuckDB statement of what it returns, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dustcast.plans import ingest, readings, reports, sample_history, samples, training
from dustcast.operators.rollup import DAILY_ROLLUP_SQL
from tests.oracle import duck, mismatches, spark_frame

CASES = {
    "training_table": (training.training_table, training.TRAINING_TABLE_SQL, ["sample_id"]),
    "samples_with_weather_left": (training.samples_with_weather_left, training.SAMPLES_WITH_WEATHER_LEFT_SQL, ["sample_id"]),
    "daily_rollup": (readings.daily_rollup, DAILY_ROLLUP_SQL, ["station_id", "day"]),
    "dedup_readings": (readings.dedup_readings, readings.DEDUP_READINGS_SQL, ["station_id", "date_time"]),
    "last_loaded_day": (readings.last_loaded_day, readings.LAST_LOADED_DAY_SQL, ["station_id"]),
    "missing_days_by_station": (readings.missing_days_by_station, readings.MISSING_DAYS_BY_STATION_SQL, ["station_id", "day"]),
    "ingest_lag_by_station": (readings.ingest_lag_by_station, readings.INGEST_LAG_BY_STATION_SQL, ["station_id"]),
    "latest_reading_per_station": (readings.latest_reading_per_station, readings.LATEST_READING_PER_STATION_SQL, ["station_id"]),
    "reading_quality_by_station": (readings.reading_quality_by_station, readings.READING_QUALITY_BY_STATION_SQL, ["station_id"]),
    "profile_readings": (readings.profile_readings, readings.PROFILE_READINGS_SQL, ["column_name"]),
    "station_coverage_by_month": (readings.station_coverage_by_month, readings.STATION_COVERAGE_BY_MONTH_SQL,
                                  ["station_id", "month"]),
    "current_dust_samples": (samples.current_dust_samples, samples.CURRENT_DUST_SAMPLES_SQL, ["sample_id"]),
    "distinct_sites": (samples.distinct_sites, samples.DISTINCT_SITES_SQL, ["site"]),
    "unmatched_sample_sites": (samples.unmatched_sample_sites, samples.UNMATCHED_SAMPLE_SITES_SQL, ["name"]),
    "exceedance_by_site_month": (samples.exceedance_by_site_month, samples.EXCEEDANCE_BY_SITE_MONTH_SQL, ["site", "month"]),
    "sites_below_sampling_rate": (samples.sites_below_sampling_rate, samples.SITES_BELOW_SAMPLING_RATE_SQL, ["sitio", "month"]),
    "class_counts": (reports.class_counts, reports.CLASS_COUNTS_SQL, ["target"]),
    "corr_matrix": (reports.corr_matrix, reports.CORR_MATRIX_SQL, ["x", "y"]),
    "corr_by_site": (reports.corr_by_site, reports.CORR_BY_SITE_SQL, ["sitio", "feature"]),
    "trend_by_site": (reports.trend_by_site, reports.TREND_BY_SITE_SQL, ["sitio", "feature"]),
    "pair_distributions": (reports.pair_distributions, reports.PAIR_DISTRIBUTIONS_SQL, ["x", "y", "target", "x_bin", "y_bin"]),
    "filter_value_ceiling": (reports.filter_value_ceiling, reports.FILTER_VALUE_CEILING_SQL, ["sample_id"]),
    "filter_site": (reports.filter_site, reports.FILTER_SITE_SQL, ["sample_id"]),
    "first_training_rows": (reports.first_training_rows, reports.FIRST_TRAINING_ROWS_SQL, ["rank"]),
    "sample_rows": (reports.sample_rows, reports.SAMPLE_ROWS_SQL, ["rank"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, data_dir, name, scale):
    fn, sql, key = CASES[name]
    folder = str(data_dir / scale)
    actual = spark_frame(fn(spark, folder))
    expected = duck(folder, sql)
    assert list(actual.columns) == [c for c in actual.columns if c in expected.columns]
    assert not mismatches(actual, expected, key, rel=1e-6), mismatches(actual, expected, key, rel=1e-6)
