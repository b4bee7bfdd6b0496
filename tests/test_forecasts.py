"""Forecasts, the month-by-month test of the model, streamed predictions and repeated merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dustcast.functions.labels import FEATURES
from dustcast.ml.dataset import prepare_dataset
from dustcast.operators.rollup import daily_rollup
from dustcast.plans import sample_store
from dustcast.sources.tables import read_table
from tests.oracle import mismatches, spark_frame


def test_merging_the_same_responses_again_adds_nothing(spark, data_dir, scratch):
    folder, store = str(data_dir / "odd"), str(scratch / "samples")
    first = spark_frame(sample_store.merge_lab_results(spark, folder, store))
    sample_store.merge_responses(spark, store, read_table(spark, folder, "lab_responses"))
    assert spark.read.parquet(f"{store}/merge=2").count() == 0
    assert not mismatches(spark_frame(sample_store.read_store(spark, store)), first, ["sample_id"])
