"""A deep model, cut, against models fitted with less depth or fewer rounds."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dustcast.ml import models
from dustcast.ml.node_tables import margin_by_round, node_table, p1_by_depth


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(11)
    made = []
    for i in range(400):
        x = [float(draw.randint(0, 40)) for _ in range(4)]
        made.append((i, *x, float((x[0] + x[1] > 40) != (draw.random() < 0.2)), 1 + i % 2))
    table = spark.createDataFrame(made, "sample_id int, a double, b double, c double, d double, label double, fold int")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(table).withColumn(
        "target", F.col("label").cast("int")).coalesce(1).cache()


def test_a_cut_tree_predicts_like_one_of_that_depth(spark, rows):
    depths = [1, 2, 3, 5, 8, 30]
    cut = rows.select("sample_id", p1_by_depth(node_table(spark, models.tree(30).fit(rows)), depths).alias("p")).collect()
    for i, depth in enumerate(depths):
        direct = {r.sample_id: r.p1 for r in models.scored(models.tree(depth).fit(rows), rows).collect()}
        assert {r.sample_id: r.p[i] for r in cut} == pytest.approx(direct), depth


def test_a_cut_forest_predicts_like_one_of_that_depth(spark, rows):
    deep = models.forest(num_trees=12, max_depth=9, features="2").fit(rows)
    cut = rows.select("sample_id", p1_by_depth(node_table(spark, deep), [3, 6, 9]).alias("p")).collect()
    for i, depth in enumerate([3, 6, 9]):
        direct = {r.sample_id: r.p1 for r in models.scored(models.forest(num_trees=12, max_depth=depth, features="2").fit(rows), rows).collect()}
        assert {r.sample_id: r.p[i] for r in cut} == pytest.approx(direct), depth


def test_a_boosted_model_holds_those_of_fewer_rounds(spark, rows):
    long = node_table(spark, models.boosted(9, 3, 0.1).fit(rows))
    staged = rows.select("sample_id", margin_by_round(long, [2, 5, 9]).alias("m")).collect()
    for i, rounds in enumerate([2, 5, 9]):
        direct = models.boosted(rounds, 3, 0.1).fit(rows).transform(rows).collect()
        assert {r.sample_id: r.m[i] for r in staged} == pytest.approx({r.sample_id: r.rawPrediction[1] for r in direct})
