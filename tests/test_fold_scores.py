"""Trees and forests of all folds grown in one job, against a fit for each fold."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dustcast.ml import models
from dustcast.ml.deep_trees import DeepForest

LEARNERS = [DeepForest(), DeepForest(max_depth=4, features=1, min_rows=3, impurity="entropy"), DeepForest(30, 8, "2", bootstrap=True)]
DEPTHS = [1, 4, 8, 30]


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = []
    for i in range(900):
        # few values for one feature, so that rows repeat, and many with wide gaps for another
        x = [float(draw.randint(0, 6)), round(draw.random() ** 4 * 90, 1), float(draw.randint(0, 3))]
        made.append((i, *x, int((x[0] * 9 + x[1] > 40) != (draw.random() < 0.15)), 1 + draw.randrange(3)))
    table = spark.createDataFrame(made, "sample_id long, a double, b double, c double, target int, fold int")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table).withColumn(
        "label", F.col("target").cast("double")).repartition(3).cache()


def test_rows_to_score_lie_in_as_many_tasks_as_there_are_cores(spark):
    assert models.spread(spark.range(1000).coalesce(1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
