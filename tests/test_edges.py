"""Edge cases of the scalar functions and operators on rows built in the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from dustcast.functions.labels import threshold_label
from dustcast.functions.names import normalize_site
from dustcast.functions.signing import hmac_sha256_hex
from dustcast.functions.timeparse import (clock_minutes, combine_date_clock, day_epoch_bounds, epoch_to_wall,
                                          parse_archive_date)
from dustcast.operators.fill import forward_fill_sentinels
from dustcast.operators.ids import consecutive_ids
from dustcast.operators.rollup import daily_rollup
from dustcast.operators.stats import least_squares, pearson_pairs
from dustcast.sources.tables import read_table


def test_label_is_inclusive_and_rejects_missing(spark):
    df = spark.createDataFrame([(149.99,), (150.0,), (None,), (float("nan"),)], "valor double")
    assert [r.t for r in df.select(threshold_label("valor").alias("t")).collect()] == [0, 1, 0, 0]


def test_site_names_normalise(spark):
    df = spark.createDataFrame([("  pm‐n000-00   (pm-n000‐00) ",), (None,)], "s string")
    assert [r.n for r in df.select(normalize_site("s").alias("n")).collect()] == ["PM-N000-00 (PM-N000-00)", None]


def test_twelve_hour_clock_and_date_forms(spark):
    df = spark.createDataFrame([("2022-11-10", "12:30 a"), ("10/11/22", "12:00 p"), ("1668038400000", "1:05 p"),
                                ("Date", "Time"), ("", "")], "d string, t string")
    got = df.select(combine_date_clock(parse_archive_date("d"), clock_minutes("t")).alias("ts")).collect()
    assert [r.ts for r in got] == [dt.datetime(2022, 11, 10, 0, 30), dt.datetime(2022, 11, 10, 12, 0),
                                   dt.datetime(2022, 11, 10, 13, 5), None, None]


def test_epoch_and_wall_time_round_trip(spark):
    zone = "America/Santiago"
    day = dt.date(2023, 3, 5)
    expected = int(dt.datetime(2023, 3, 5, tzinfo=ZoneInfo(zone)).timestamp())
    df = spark.createDataFrame([(day, zone)], "day date, tz string")
    lo, hi = day_epoch_bounds("day", "tz")
    row = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row.lo, row.hi) == (expected, expected + 86_400)
    wall = spark.createDataFrame([(expected, zone)], "ts long, tz string").select(epoch_to_wall("ts", "tz").alias("w"))
    assert wall.first().w == dt.datetime(2023, 3, 5, 0, 0)


def test_signature_matches_standard_hmac(spark):
    # made-up key and message for the test
    message = "api-keydemo-keyend-timestamp1668384000start-timestamp1668297600station-id1001t1668297600"
    want = hmac.new(b"demo-secret", message.encode("latin-1"), hashlib.sha256).hexdigest()
    got = spark.createDataFrame([(message,)], "m string").select(hmac_sha256_hex(F.col("m"), "demo-secret")).first()[0]
    assert got == want
    long_key = "k" * 100
    want = hmac.new(long_key.encode(), b"x", hashlib.sha256).hexdigest()
    assert spark.createDataFrame([("x",)], "m string").select(hmac_sha256_hex(F.col("m"), long_key)).first()[0] == want


def test_forward_fill_crosses_day_buckets(spark):
    rows = [(1, dt.datetime(2022, 1, 31, 23, 0), 1, "---"), (1, dt.datetime(2022, 1, 31, 23, 30), 2, "3"),
            (1, dt.datetime(2022, 2, 1, 0, 0), 3, "---"), (1, dt.datetime(2022, 2, 2, 0, 0), 4, "---"),
            (1, dt.datetime(2022, 2, 3, 0, 0), 5, "5"), (2, dt.datetime(2022, 2, 3, 0, 0), 1, "---")]
    df = spark.createDataFrame(rows, "s long, ts timestamp_ntz, i long, v string")
    got = forward_fill_sentinels(df, "s", "ts", "i", ["v"]).orderBy("s", "ts").collect()
    assert [r.v for r in got] == [None, "3", "3", "3", "5", None]


def test_null_rain_day_sums_to_null(spark):
    rows = [(1, 1, dt.datetime(2022, 1, 1, 1), 1.0, 10, None, 1, 2, "api", dt.datetime(2022, 1, 2)),
            (2, 1, dt.datetime(2022, 1, 1, 2), 3.0, 20, None, 3, 4, "api", dt.datetime(2022, 1, 2)),
            (3, 1, dt.datetime(2022, 1, 1, 2), 5.0, 30, None, 5, 9, "api", dt.datetime(2022, 1, 3))]
    schema = ("reading_id long, station_id long, date_time timestamp_ntz, temp_out double, hum_out int, "
              "rainfall_mm double, wind_speed_avg int, wind_speed_hi int, source string, ingested_at timestamp")
    got = daily_rollup(spark.createDataFrame(rows, schema)).first()
    assert got.rainfall_mm is None and got.n_readings == 2 and got.temp_out == 3.0 and got.wind_speed_hi == 9


def test_readings_are_shuffled_once_for_daily_weather(spark, data_dir):
    daily = daily_rollup(read_table(spark, str(data_dir / "odd"), "weather_readings"))
    assert daily._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_constant_column_gives_null_statistics(spark):
    df = spark.createDataFrame([("a", 1.0, 0.0), ("a", 2.0, 0.0), ("a", 4.0, 0.0)], "g string, y double, x double")
    r = pearson_pairs(df, ["x"], ["y"], ["g"]).first()
    assert r.r is None and r.n == 3
    line = least_squares(df, "y", ["x"], ["g"]).first()
    assert line.slope is None and line.intercept is None and line.r2 is None


def test_consecutive_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    out = consecutive_ids(df, ["k"], id_col="rid", groups=["g"], num_partitions=5).collect()
    for g in range(3):
        mine = sorted((r.k, r.rid) for r in out if r.g == g)
        assert [rid for _, rid in mine] == list(range(1, len(mine) + 1))
