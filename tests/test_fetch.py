"""Fetching: each request is sent once, failures become rows, and a stopped fetch goes on."""

import urllib.parse
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dustcast.functions.signing import hmac_sha256_hex, station_request_message
from dustcast.sources import fetch


class Recorded:
    """A made-up service that notes its calls in a folder; some stations have trouble."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, params):
        station = params["station_id"]
        with open(f"{self.folder}/calls", "a") as calls:
            calls.write(f"{station}\n")
        if station == 3:
            raise TimeoutError("timed out")
        if station == 5 and (self.folder / "stop").exists():
            raise SystemExit("stopped")
        return (500, "down") if station == 4 else (200, f"body {station}")


def calls(folder) -> Counter:
    return Counter(map(int, (folder / "calls").read_text().split()))


def test_each_request_is_sent_once_and_a_stopped_fetch_goes_on(spark, scratch):
    requests = spark.range(20).select(F.col("id").alias("station_id"))
    requests = requests.union(requests.where("station_id = 1"))
    answer = fetch.called(lambda: Recorded(scratch), ["station_id"], callers=2, tries=2, pause=0)
    landing = str(scratch / "landing")
    (scratch / "stop").touch()
    with pytest.raises(Exception):
        fetch.fetch(requests, ["station_id"], answer, landing)
    landed = {r.station_id for r in spark.read.parquet(landing).collect()}
    (scratch / "stop").unlink()
    before = calls(scratch)
    result = fetch.fetch(requests, ["station_id"], answer, landing)
    after = calls(scratch)
    assert {r.station_id: (r.status, r.body) for r in result.collect()} == {
        i: {3: (0, "TimeoutError: timed out"), 4: (500, "down")}.get(i, (200, f"body {i}")) for i in range(20)}
    assert result.count() == 20 and calls(scratch) == after  # reading calls nothing
    for i in set(range(20)) - {3, 4}:  # those that failed are tried again
        assert after[i] - before[i] == (i not in landed)
    fetch.fetch(requests, ["station_id"], answer, landing)
    assert set(calls(scratch) - after) == {3, 4}


def test_stored_responses_answer_requests_with_missing_parameters(spark, scratch):
    stored = spark.createDataFrame([("a", None, 200, "one"), (None, None, 503, None)], "lo string, hi string, status int, body string")
    requests = spark.createDataFrame([("a", None), (None, None), ("b", None)], "lo string, hi string")
    found = fetch.fetch(requests, ["lo", "hi"], fetch.replayed(stored, ["lo", "hi"]), str(scratch / "landing"), waves=2)
    assert {(r.lo, r.status, r.body) for r in found.collect()} == {("a", 200, "one"), (None, 503, None), ("b", 404, None)}


def test_station_calls_are_signed_like_planned_requests(spark):
    url = urllib.parse.urlparse(fetch.StationService("https://weather.example/historic", "key", "made-up secret").url(
        {"station_id": 7, "start_ts": 100, "end_ts": 86500}))
    query = dict(urllib.parse.parse_qsl(url.query))
    message = station_request_message("key", F.lit(7), F.lit(100), F.lit(86500), F.lit(query["t"]))
    assert url.path == "/historic/7"
    assert query["api-signature"] == spark.range(1).select(hmac_sha256_hex(message, "made-up secret")).first()[0]
    assert fetch.HttpService("http://127.0.0.1:9", timeout=0.2).get({})[0] == fetch.NO_ANSWER
