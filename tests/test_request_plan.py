"""The station request plan against a direct Python computation of days, bounds and HMACs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from dustcast.plans.ingest import plan_station_requests


def test_plan_matches_python(spark, data_dir):
    folder = data_dir / "sf0.001"
    as_of, start = dt.date(2024, 1, 1), dt.date(2022, 11, 13)
    stations = pq.read_table(folder / "stations.parquet").to_pandas()
    readings = pq.read_table(folder / "weather_readings.parquet", columns=["station_id", "date_time"]).to_pandas()
    last = readings.assign(day=readings.date_time.dt.date).groupby("station_id").day.max().to_dict()
    want = set()
    for sid, tz in zip(stations.station_id, stations.tz):
        day = last.get(sid, start)
        while day <= as_of - dt.timedelta(days=1):
            lo = int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())
            msg = f"api-keydemo-keyend-timestamp{lo + 86400}start-timestamp{lo}station-id{sid}t{lo}"
            sig = hmac.new(b"demo-secret", msg.encode("latin-1"), hashlib.sha256).hexdigest()
            want.add((int(sid), day, lo, lo + 86400, sig))
            day += dt.timedelta(days=1)
    got = {(r.station_id, r.day, r.start_ts, r.end_ts, r.signature)
           for r in plan_station_requests(spark, str(folder)).collect()}
    assert got == want


def test_start_after_end_plans_nothing(spark, data_dir):
    plan = plan_station_requests(spark, str(data_dir / "sf0.001"), as_of=dt.date(2020, 1, 1),
                                 start=dt.date(2022, 11, 13))
    assert plan.count() == 0
