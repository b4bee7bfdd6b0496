"""Trees grown in parts, against MLlib's and against those grown in one part."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dustcast.ml import deep_trees, models
from dustcast.ml.dataset import prepare
from dustcast.ml.deep_trees import DeepForest
from dustcast.ml.node_tables import importances


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(5)
    made = []
    for i in range(3000):
        x = [draw.random() * 50 for _ in range(3)]
        made.append((i, *x, float((x[0] + x[1] > 50) != (draw.random() < 0.1))))
    table = spark.createDataFrame(made, "sample_id long, a double, b double, c double, label double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table).repartition(3).cache()


def _p1(model, rows):
    return {r.sample_id: r.p1 for r in models.scored(model, rows).collect()}


def test_a_tree_splits_like_mllib_with_a_bin_for_each_value(rows):
    ours, theirs = models.tree(4).fit(rows), DecisionTreeClassifier(maxDepth=4, maxBins=3001).fit(rows)
    assert {i: p > 0.5 for i, p in _p1(ours, rows).items()} == {i: p > 0.5 for i, p in _p1(theirs, rows).items()}


def test_large_nodes_are_split_across_tasks_with_the_same_result(rows, monkeypatch):
    whole = _p1(models.tree(30).fit(rows), rows)
    monkeypatch.setattr(deep_trees, "ROWS_IN_TASK", 300)
    assert _p1(models.tree(30).fit(rows), rows) == whole
    assert models.tree(2).fit(rows).totalNumNodes == 7


def test_a_forest_in_parts_learns_as_well(rows, monkeypatch):
    learner = DeepForest(10, 30, "sqrt", 1, bootstrap=True)
    monkeypatch.setattr(deep_trees, "ROWS_IN_TASK", 500)
    first, again = (_p1(learner.fit(rows), rows) for _ in range(2))
    labels = {r.sample_id: r.label for r in rows.collect()}
    assert first == again and sum((first[i] > 0.5) == labels[i] for i in labels) > 0.95 * len(labels)


def test_partitions_of_model_input_grow_slower_than_small_tables(spark):
    table = spark.range(60_000).selectExpr("id as sample_id", *[f"id % {k} + 0.5 as {f}" for k, f in enumerate(models.FEATURES, 7)],
                                           "cast(id % 2 as int) as target")
    assert models.model_input(table).rdd.getNumPartitions() == 16


def test_equal_rows_are_merged_with_their_sums():
    codes = np.array([[1, 2, 3, 4, 65535], [1, 2, 3, 4, 5], [1, 2, 3, 4, 65535]], np.uint16)
    kept, count, weight = deep_trees.merged(codes, np.array([1.0, 2.0, 4.0]))
    assert {tuple(row): (n, w) for row, n, w in zip(kept.tolist(), count, weight)} == {(1, 2, 3, 4, 5): (1, 2), (1, 2, 3, 4, 65535): (2, 5)}


def test_importances_of_nodes_are_those_of_the_model(rows):
    learner = DeepForest(5, 12, "sqrt", 3, bootstrap=True)
    ours, theirs = importances(learner.nodes(rows), 3), learner.fit(rows).featureImportances
    assert np.allclose(ours.toArray(), theirs.toArray(), atol=1e-9) and abs(ours.toArray().sum() - 1) < 1e-9


def test_prepared_rows_come_from_a_stored_copy_and_name_one_model(spark):
    rows = spark.range(40).selectExpr("id as sample_id", *[f"id % {k} + 0.1D as {f}" for k, f in enumerate(models.FEATURES, 5)],
                                      "if(id % 3 = 0, 200D, 20D) as valor")
    prepared = prepare(rows)
    assert prepared.inputFiles() and all("labelled-rows" in path for path in prepared.inputFiles())
    # a mean of the same readings in another order
    other = prepared.withColumn("temp_out", F.col("temp_out") * (1 + 4e-16))
    assert other.exceptAll(prepared).count() > 0
    assert models.model_dir(spark, "", prepared) == models.model_dir(spark, "", other)
