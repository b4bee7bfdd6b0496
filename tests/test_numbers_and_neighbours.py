"""Numbers in text, nearest neighbours over a wide gap, and trees on many distinct values."""

from __future__ import annotations

from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES
from dustcast.functions.numbers import number
from dustcast.ml import models
from dustcast.ml.knn import approx_knn_classify, knn_classify, nearest_neighbours


def test_only_plain_numbers_are_read(spark):
    texts = {"5": 5.0, " 5.5 ": 5.5, "-.5": -0.5, "1e3": 1000.0, "5.": 5.0, "5d": None, "5f": None, "NaN": None, "Infinity": None,
             "n/d": None, "": None, "0x10": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", number(F.col("t")).alias("n")).collect()} == texts


def _rows(spark, values):
    return spark.createDataFrame([(i, *[float(v)] * len(FEATURES), int(v > 1500)) for i, v in values],
                                 "sample_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", target int")


def test_rows_far_from_all_training_rows_get_a_neighbour(spark):
    for approximate in (False, True):
        got = nearest_neighbours(_rows(spark, [(1, 0), (2, 3)]), _rows(spark, [(3, 1000), (4, 1001)]), approximate=approximate).collect()
        assert {(r.sample_id, r.neighbour_id) for r in got} == ({(3, 2), (4, 2)})


def test_a_tree_finds_one_threshold_among_thousands_of_values(spark):
    data = models.model_input(_rows(spark, [(i, i) for i in range(3000)]).withColumn("split", F.lit("train")))
    fitted = models.tree(3).setMaxBins(models.bins_for(data)).fit(data)
    assert models.scored(fitted, data).where("prediction != target").count() == 0


def test_approximate_neighbours_are_at_most_a_tenth_farther(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact, near = ({r.sample_id: r.distance for r in query(spark, folder).collect()} for query in (knn_classify, approx_knn_classify))
    assert exact.keys() == near.keys() and all(exact[i] - 1e-9 <= near[i] <= 1.1 * exact[i] + 1e-9 for i in exact)
