"""Exact split sizes, fold sizes and partition independence on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from dustcast.ml.dataset import stratified_folds, stratified_split, split_quotas


def _rows(spark, n_pos, n_neg):
    data = [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(data, "sample_id long, target int")


def test_quotas_follow_largest_remainder():
    # 2,711 rows split 70/30 give 814 test rows in total
    sizes = {0: 2245, 1: 466}
    q = split_quotas(sizes)
    assert sum(q.values()) == 814
    assert q == {0: 674, 1: 140}


def test_split_is_exact_and_partition_independent(spark):
    rows = _rows(spark, 466, 2245)
    a = stratified_split(rows).where("split = 'test'")
    b = stratified_split(rows.repartition(7)).where("split = 'test'")
    assert a.count() == 814
    assert sorted(r.sample_id for r in a.collect()) == sorted(r.sample_id for r in b.collect())
    per_class = {r.target: r["count"] for r in a.groupBy("target").count().collect()}
    assert per_class == {0: 674, 1: 140}


def test_folds_have_sizes_differing_by_one_larger_first(spark):
    rows = _rows(spark, 23, 40)
    folds = stratified_folds(rows, 10)
    sizes = {(r.target, r.fold): r["count"] for r in folds.groupBy("target", "fold").count().collect()}
    assert [sizes[(1, f)] for f in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert [sizes[(0, f)] for f in range(1, 11)] == [4] * 10
    again = stratified_folds(rows.repartition(5), 10)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))


def test_single_class_and_tiny_inputs(spark):
    rows = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "sample_id long, target int")
    split = stratified_split(rows)
    assert split.where(F.col("split") == "test").count() == 1
    folds = stratified_folds(rows, 10).collect()
    assert sorted(r.fold for r in folds) == [1, 2, 3]
