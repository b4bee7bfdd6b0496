"""The daily run merges without repeats, and a stored model belongs to the rows it was tuned on."""

from __future__ import annotations

import datetime as dt
from dustcast.plans import refresh
from dustcast.sources.tables import read_table


def test_second_daily_run_adds_no_rows(spark, data_dir, scratch):
    folder, lake = str(data_dir / "sf0.01"), str(scratch / "lake")
    first = {r.stage: r for r in refresh.run(spark, folder, lake).collect()}
    second = {r.stage: r for r in refresh.run(spark, folder, lake).collect()}
    assert first == second
    assert first["weather_readings"].rows >= read_table(spark, folder, "weather_readings").count()
    assert 0.5 < first["accuracy_test"].accuracy <= 1 and first["accuracy_train"].rows > first["accuracy_test"].rows
    status = spark.read.parquet(f"{lake}/tables/window_status")
    windows = read_table(spark, folder, "station_windows")
    assert status.count() == windows.count()
    assert status.where("state = 'failed'").count() == windows.where("status <> 200").count()
    assert spark.read.parquet(f"{lake}/tables/missed_windows").count() > 0
    scores = spark.read.parquet(f"{lake}/scores")
    assert scores.count() > 0 and scores.where("prediction not in (0, 1)").count() == 0


def test_newer_versions_are_new_keys_and_later_loads(spark):
    day = [dt.date(2024, 1, n) for n in range(1, 5)]
    table = spark.createDataFrame([(1, day[1]), (1, day[0]), (2, day[1])], "id long, loaded date")
    rows = spark.createDataFrame([(1, day[1]), (2, day[2]), (3, day[0])], "id long, loaded date")
    assert {r.id for r in refresh.newer_versions(rows, table, ["id"], "loaded").collect()} == {2, 3}
