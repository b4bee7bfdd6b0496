"""Fetching from the lab and station services as a distributed job.

``fetch`` takes a table with a request in each row and lands every response unchanged, with its status, in
waves: a wave is written when all its requests are answered.  A fetch that was stopped goes on with the
requests that have no landed answer, and reading the landed table never calls a service.

How requests are answered is a parameter: ``called`` sends them from the tasks, with retries, and
``replayed`` looks them up in responses that are stored already.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.session import path_exists

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]
WAVES = 8
# Status of a request that got no answer; its body is the reason.
NO_ANSWER = 0
# Answers that may differ on the next try.
PASSING = [NO_ANSWER, 408, 425, 429, 500, 502, 503, 504]


class HttpService:
    """GET with query parameters; anything but an answer gives the status ``NO_ANSWER``."""

    def __init__(self, base_url: str, timeout: float = 30.0, headers: dict | None = None):
        self.base_url = base_url
        self.timeout = timeout
        self.headers = headers or {}

    def url(self, params: dict) -> str:
        return f"{self.base_url}?{urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})}"

    def get(self, params: dict) -> tuple[int, str | None]:
        request = urllib.request.Request(self.url(params), headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except OSError as error:  # also timeouts and refused connections
            return NO_ANSWER, f"{type(error).__name__}: {error}"


class StationService(HttpService):
    """The weather service: the station is part of the path, and each call is signed with its own time."""

    def __init__(self, base_url: str, api_key: str, secret: str, timeout: float = 30.0):
        super().__init__(base_url, timeout)
        self.api_key, self.secret = api_key, secret

    def url(self, params: dict) -> str:
        signed = {"api-key": self.api_key, "end-timestamp": params["end_ts"], "start-timestamp": params["start_ts"],
                  "station-id": params["station_id"], "t": int(time.time())}
        text = "".join(f"{name}{signed[name]}" for name in sorted(signed))
        signature = hmac.new(self.secret.encode("latin-1"), text.encode("latin-1"), hashlib.sha256).hexdigest()
        query = {name: value for name, value in signed.items() if name != "station-id"} | {"api-signature": signature}
        return f"{self.base_url}/{params['station_id']}?{urllib.parse.urlencode(query)}"


def called(make_service: Callable[[], object], params: list[str], callers: int = 8, tries: int = 3,
           pause: float = 1.0) -> Callable[[DataFrame], DataFrame]:
    """Answers requests by calling the service from ``callers`` tasks; waits twice as long before each new try."""
    def answer(service, request: dict) -> tuple[int, str | None]:
        for i in range(tries):
            try:
                status, body = service.get(request)
            except Exception as error:  # a service of the caller's own may fail in any way; the others go on
                status, body = NO_ANSWER, f"{type(error).__name__}: {error}"
            if status not in PASSING or i == tries - 1:
                return status, body
            time.sleep(pause * 2**i)

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        service = make_service()
        for batch in batches:
            requests = [{k: None if pd.isna(v) else v for k, v in r.items()} for r in batch[params].to_dict("records")]
            found = [(*answer(service, r), pd.Timestamp(dt.datetime.now(dt.timezone.utc))) for r in requests]
            yield batch.assign(**{field.name: [x[i] for x in found] for i, field in enumerate(RESPONSE_FIELDS)})

    return lambda requests: requests.repartition(callers).mapInPandas(answers, T.StructType([*requests.schema.fields, *RESPONSE_FIELDS]))


def replayed(responses: DataFrame, params: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Answers requests from ``responses`` (the parameters, status, body), of which each request has one at most; 404 for others."""
    stored = responses.select(*[F.col(p).alias(f"__{p}") for p in params], F.lit(True).alias("__found"), "status", "body")

    def answers(requests: DataFrame) -> DataFrame:
        same = [F.col(p).eqNullSafe(F.col(f"__{p}")) for p in params]
        return requests.join(stored, same, "left").select(
            *requests.columns, F.when(F.col("__found"), F.col("status")).otherwise(404).cast("int").alias("status"), "body",
            F.current_timestamp().alias("fetched_at"))

    return answers


def request_key(params: list[str]) -> Column:
    """Digest of a request's parameters."""
    return F.sha2(F.to_json(F.struct(*params)), 256)


def fetch(requests: DataFrame, params: list[str], answer: Callable[[DataFrame], DataFrame], landing: str, waves: int = WAVES) -> DataFrame:
    """Lands the answers to all requests in the folder ``landing`` and returns what has landed there.

    Equal requests are sent once.  Requests that have an answer in ``landing`` are not sent again, unless it was a
    passing failure; the latest answer to a request counts.  If the job stops, at most the requests of one wave were sent in vain.
    """
    spark = requests.sparkSession
    schema = T.StructType([T.StructField("request", T.StringType()), *requests.schema.fields, *RESPONSE_FIELDS])
    read = lambda: spark.read.schema(schema).parquet(landing)
    wanted = requests.withColumn("request", request_key(params)).dropDuplicates(["request"])
    if path_exists(spark, landing):
        wanted = wanted.join(read().where(~F.col("status").isin(PASSING)).select("request"), "request", "left_anti")
    for wave in range(waves):
        answer(wanted.where(F.crc32("request") % waves == wave)).select(*schema.fieldNames()).write.mode("append").parquet(landing)
    latest = F.max_by(F.struct(*schema.fieldNames()), "fetched_at").alias("answer")
    return read().groupBy("request").agg(latest).select("answer.*")


def lab_requests(ranges: DataFrame, matrix: str = "308", parameter: str = "PM10") -> DataFrame:
    """Lab requests for date ranges; either bound may be absent and each is sent on its own."""
    return ranges.select(
        F.lit(matrix).alias("parametro_por_matriz"), F.lit(parameter).alias("parametro_nombre"),
        F.col("fecha_de_inicio"), F.col("fecha_de_fin"))


def serialise_sensors(windows: DataFrame) -> DataFrame:
    """A station response as the service sends it: ``{"sensors": [...]}`` JSON text."""
    return windows.select("*", F.to_json(F.struct("sensors")).alias("body"))


def parse_sensors(body):
    """The ``sensors`` list of a station response body."""
    from dustcast.sources.tables import SENSOR
    return F.from_json(body, T.StructType([T.StructField("sensors", T.ArrayType(SENSOR))])).getField("sensors")


LAB_PARAMETERS = ["parametro_por_matriz", "parametro_nombre", "fecha_de_inicio", "fecha_de_fin"]
STATION_PARAMETERS = ["station_id", "start_ts", "end_ts"]
