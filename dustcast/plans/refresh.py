"""The daily run as one job: merge new lab results and readings into the stored tables, roll up,
join, label, split, retrain, evaluate and score the days without a sample.

The stored tables stay as they are.  What the job adds goes to a lake folder and is read together
with them:  ``raw/`` (responses as received), ``tables/`` (new rows of the typed tables, rejected
lab results), ``processed/`` (training table, JSON copies), ``model_input/`` (splits), ``models/``
and ``scores/``.  Only rows that are not stored yet are added, so a run that failed is simply
started again, and a second run over the same input adds none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.ml import models as M
from dustcast.ml.dataset import prepare, write_dataset
from dustcast.ml.metrics import accuracy_by_split
from dustcast.operators.dedup import latest_per_key
from dustcast.operators.ids import consecutive_ids
from dustcast.plans.ingest import AS_OF, MEASURES
from dustcast.plans.publish import score_days, write_json, write_scores
from dustcast.plans.training import training_rows, write_training_table
from dustcast.plans.upkeep import missed_windows
from dustcast.session import path_exists, scratch_path, stored
from dustcast.sources import archive, lab, station_api
from dustcast.sources.tables import SCHEMAS, Tables, table_path

SCORED_DAYS = 31


class LakeTables(Tables):
    """The stored tables together with the rows added under the lake folder."""

    def __init__(self, spark: SparkSession, folder: str, lake: str):
        super().__init__(spark, folder)
        self.lake = lake

    def added(self, name: str) -> str:
        return f"{self.lake}/tables/{name}"

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and path_exists(self.spark, self.added(name)):
            return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.folder, name), self.added(name))
        return super().__getattr__(name)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*SCHEMAS[name].fieldNames()).write.mode("append").parquet(self.added(name))


def newer_versions(rows: DataFrame, table: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Rows whose key the table lacks or holds only in versions before theirs."""
    known = table.groupBy(*keys).agg(F.max(version).alias("__known"))
    return rows.join(known, keys, "left").where(
        F.col("__known").isNull() | (F.col(version) > F.col("__known"))).drop("__known")


def merge_samples(t: LakeTables) -> None:
    """Adds lab results that are new or were requested after their stored version; results below
    the detection limit too, as they may replace a usable version."""
    raw = f"{t.lake}/raw/lab_responses"
    t.lab_responses.write.mode("overwrite").parquet(raw)
    responses = t.spark.read.schema(SCHEMAS["lab_responses"]).parquet(raw)
    results = lab.current_results(lab.typed_results(responses)).withColumnRenamed("requested_at", "loaded_at")
    t.append("dust_samples", newer_versions(results, t.dust_samples, ["sample_id"], "loaded_at"))
    lab.quarantine(responses).write.mode("overwrite").parquet(f"{t.lake}/tables/rejected_lab_results")
    write_json(lab.clean_samples(responses), f"{t.lake}/processed/dust_samples")


def merge_readings(t: LakeTables, cutoff: dt.date = archive.API_CUTOFF) -> None:
    """Adds archive readings where the table has none, and station service readings that are new
    or were requested after their stored version."""
    keys = ["station_id", "date_time"]
    old = stored(archive.clean(t.archive_rows, cutoff), "archive-readings")
    write_json(old, f"{t.lake}/processed/archive_readings")
    old = latest_per_key(old.select(*keys, *MEASURES), keys, MEASURES)
    gaps = old.join(t.weather_readings.select(*keys), keys, "left_anti").select(
        *keys, *MEASURES, F.lit("archive").alias("source"), F.current_timestamp().alias("ingested_at"))
    new = station_api.typed_points(t.station_windows, t.stations).where(
        F.col("date_time") >= F.lit(cutoff).cast("timestamp_ntz"))
    # two instants of an autumn clock change share a wall time: the later one stays
    new = latest_per_key(new, keys, ["ts"]).select(
        *keys, *MEASURES, F.lit("api").alias("source"), F.col("requested_at").alias("ingested_at"))
    new = newer_versions(new, t.weather_readings, keys, "ingested_at")
    rows = stored(gaps.unionByName(new), "new-readings")
    top = t.weather_readings.agg(F.max("reading_id")).first()[0] or 0
    t.append("weather_readings", consecutive_ids(rows, keys, id_col="reading_id", start=top + 1))


def report_windows(t: LakeTables, as_of: dt.date) -> None:
    """Stores the outcome of every station request, and the station-days to request again."""
    station_api.window_status(t.station_windows).write.mode("overwrite").parquet(f"{t.lake}/tables/window_status")
    missed_windows(t.stations, t.station_windows, as_of=as_of).write.mode("overwrite").parquet(f"{t.lake}/tables/missed_windows")


def run(spark: SparkSession, folder: str, lake: str, as_of: dt.date = AS_OF, max_depth: int = 12,
        features: str = "sqrt") -> DataFrame:
    """Runs every stage; returns one row per stage with its rows and, for the model, the accuracy
    per split.  The forest's settings come from the searches in ``dustcast.ml.tuning``, which are
    too long for a daily job."""
    t = LakeTables(spark, folder, lake)
    merge_samples(t)
    merge_readings(t)
    report_windows(t, as_of)
    counts = [("dust_samples", t.dust_samples.count()), ("weather_readings", t.weather_readings.count())]

    rows = stored(training_rows(t), "training-rows")
    write_training_table(rows, f"{lake}/processed")
    prepared = prepare(rows)
    write_dataset(prepared, f"{lake}/model_input")
    dataset = M.model_input(spark.read.schema(prepared.schema).parquet(f"{lake}/model_input"))
    counts.append(("training_table", rows.count()))

    M.save_model(M.forest(max_depth=max_depth, features=features).fit(M.train_rows(dataset)), f"{lake}/models/forest")
    model = M.load_model(f"{lake}/models/forest")
    accuracy = accuracy_by_split(M.scored(model, dataset)).collect()
    dataset.unpersist()
    write_scores(score_days(model, t, as_of - dt.timedelta(days=SCORED_DAYS), as_of - dt.timedelta(days=1)),
                 f"{lake}/scores")
    return spark.createDataFrame(
        [(stage, n, None) for stage, n in counts] + [(f"accuracy_{r.split}", r.n, float(r.accuracy)) for r in accuracy],
        "stage string, rows long, accuracy double")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run over the stored tables, in a fresh lake folder."""
    return run(spark, folder, scratch_path(spark, "lake"))
