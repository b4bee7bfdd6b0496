"""Model laws that hold whatever the data: learnable labels, probabilities, importances,
save/reload and nearest-neighbour ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES
from dustcast.ml import models as M
from dustcast.ml.knn import nearest_neighbours


def _separable(spark, n=200):
    # made up for the test: the label is set by the gust alone
    rows = [(i, float(i % 7), float(i % 11), float(i % 3), float(i % 5), float(i % 20),
             1 if i % 20 >= 10 else 0, "train" if i % 4 else "test") for i in range(n)]
    return spark.createDataFrame(rows, "sample_id long, temp_out double, hum_out double, rainfall_mm double, "
                                       "wind_speed_avg double, wind_speed_hi double, target int, split string")


def test_depth_one_tree_learns_separable_label(spark):
    data = M.model_input(_separable(spark))
    model = M.tree(1).fit(M.train_rows(data))
    scored = M.scored(model, data)
    assert scored.where(F.col("prediction") != F.col("target")).count() == 0
    importances = list(model.featureImportances.toArray())
    assert importances.index(max(importances)) == FEATURES.index("wind_speed_hi")


def test_forest_probabilities_and_importances(spark, scratch):
    data = M.model_input(_separable(spark))
    model = M.forest(num_trees=10).fit(M.train_rows(data))
    scored = M.scored(model, data)
    bad = scored.where((F.col("p1") < 0) | (F.col("p1") > 1) | ((F.col("p1") > 0.5) != (F.col("prediction") == 1)))
    assert bad.count() == 0
    table = M.importance_table(spark, model.featureImportances).collect()
    assert abs(sum(r.importance for r in table) - 1.0) < 1e-9
    assert [r.rank for r in table] == [1, 2, 3, 4, 5]
    path = str(scratch / "model")
    M.save_model(model, path)
    M.save_model(model, path)
    again = M.scored(M.load_model(path), data)
    a = {r.sample_id: r.p1 for r in scored.select("sample_id", "p1").collect()}
    b = {r.sample_id: r.p1 for r in again.select("sample_id", "p1").collect()}
    assert a == b


def test_nearest_neighbour_ties_go_to_lowest_id(spark):
    # made up for the test: two train rows share a vector with different labels
    train = spark.createDataFrame([(5, 1.0, 1.0, 0.0, 1.0, 1.0, 1), (3, 1.0, 1.0, 0.0, 1.0, 1.0, 0),
                                   (9, 50.0, 50.0, 0.0, 50.0, 50.0, 1)],
                                  "sample_id long, temp_out double, hum_out double, rainfall_mm double, "
                                  "wind_speed_avg double, wind_speed_hi double, target int")
    test = spark.createDataFrame([(100, 1.0, 1.0, 0.0, 1.0, 2.0), (101, 400.0, 400.0, 9.0, 400.0, 400.0)],
                                 "sample_id long, temp_out double, hum_out double, rainfall_mm double, "
                                 "wind_speed_avg double, wind_speed_hi double")
    got = {r.sample_id: r for r in nearest_neighbours(train, test).collect()}
    assert got[100].neighbour_id == 3 and got[100].prediction == 0 and got[100].distance == 1.0
    assert got[101].neighbour_id == 9


def test_bootstrap_leaves_out_a_third_of_the_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "sample_id").select(
        M.bag_weight(0).alias("a"), M.bag_weight(1).alias("b"))
    shares = rows.agg(F.avg((F.col("a") == 0).cast("double")), F.avg("a"), F.corr("a", "b")).first()
    assert abs(shares[0] - 0.368) < 0.02 and abs(shares[1] - 1) < 0.04 and abs(shares[2]) < 0.04


def test_out_of_bag_score_covers_train_rows_and_repeats(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    first, again = (M.oob_score(spark, folder, trees=12).first() for _ in range(2))
    train = M.prepare_dataset(spark, folder).where("split = 'train'").count()
    assert first == again and 0.9 * train <= first.scored <= train and 0 <= first.oob_accuracy <= 1
