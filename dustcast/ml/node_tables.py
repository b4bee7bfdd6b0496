"""Scoring a fitted tree model as if it had been fitted with less depth or fewer rounds.

A tree fitted to depth 30 holds all shallower trees: their splits are the same, and every node keeps the
classes of its training rows.  In the same way a boosted model of 180 rounds starts with the model of 60.  So
one fit answers for a whole range of depths or rounds.

A model's nodes are read from its stored form into a few arrays.  They are as large as the model, which the
driver holds anyway, and travel with the tasks that score the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.ml.deep_trees import bag_weights
from dustcast.session import scratch_path


@dataclass
class NodeTable:
    """All nodes of a model's trees; children of a leaf are the leaf itself."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray
    p1: np.ndarray

    def starts(self, rows: np.ndarray) -> np.ndarray:
        """The root of each tree, for each row."""
        return np.tile(self.roots, (len(rows), 1))

    def below(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The nodes to which rows go on from the nodes ``at``; they stay at leaves."""
        left = rows[np.arange(len(rows))[:, None], self.feature[at]] <= self.threshold[at]
        return np.where(left, self.left[at], self.right[at])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The node in which each row ends, for each tree."""
        at = self.starts(rows)
        while True:
            below = self.below(rows, at)
            if (below == at).all():
                return at
            at = below


def node_table(spark: SparkSession, model) -> NodeTable:
    """The nodes of a fitted forest or boosted model of numeric features, or of one that is only a table of nodes."""
    nodes = model
    if not isinstance(model, DataFrame):
        path = scratch_path(spark, "tree-nodes")
        model.save(path)
        nodes = spark.read.parquet(f"{path}/data")
    nodes = nodes.select("treeID", "nodeData.*")
    table = nodes.select("treeID", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").cast("short").alias("feature"),
                         F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
                         (F.get("impurityStats", F.lit(1)) / F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)).alias("p1"),
                         ).toArrow().to_pandas().sort_values(["treeID", "id"], ignore_index=True)
    own = np.arange(len(table))
    roots = np.flatnonzero(table["id"] == 0)
    offset = roots[np.searchsorted(roots, own, "right") - 1]
    leaf = table["leftChild"].to_numpy() < 0
    child = lambda c: np.where(leaf, own, table[c].to_numpy() + offset)
    return NodeTable(roots, np.array(getattr(model, "treeWeights", [1.0])), np.maximum(table["feature"].to_numpy(), 0),
                     table["threshold"].fillna(0.0).to_numpy(), child("leftChild"), child("rightChild"),
                     table["prediction"].to_numpy(), table["p1"].fillna(0.0).to_numpy())


def importances(nodes: DataFrame, width: int) -> DenseVector:
    """Impurity importance of each feature: its share of a tree's weighted gains, averaged over the trees."""
    inner = nodes.select("treeID", "nodeData.*").where("leftChild >= 0")
    weight = F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)
    gains = inner.groupBy("treeID", F.col("split.featureIndex").alias("feature")).agg(F.sum(F.col("gain") * weight).alias("gain")).toArrow().to_pandas()
    shares = gains["gain"] / gains.groupby("treeID")["gain"].transform("sum")
    found = np.bincount(gains["feature"], shares, width)
    return DenseVector(found / (found.sum() or 1.0))


def _scores(make) -> Column:
    """A column with the list that ``make`` gives for each row of features."""
    @F.pandas_udf("array<double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for features in batches:
            yield pd.Series(list(make(np.stack(features.to_list())))) if len(features) else pd.Series([], dtype=object)

    return scored(vector_to_array("features"))


def p1_by_depth(table: NodeTable, depths: Sequence[int]) -> Column:
    """Probability of class 1 from trees cut at each of ``depths``, in their order."""
    def score(rows: np.ndarray) -> np.ndarray:
        at, found = table.starts(rows), {}
        for depth in range(max(depths) + 1):
            if depth in depths:
                found[depth] = table.p1[at].mean(1)
            at = table.below(rows, at)
        return np.stack([found[depth] for depth in depths], 1)

    return _scores(score)


def margin_by_round(table: NodeTable, rounds: Sequence[int]) -> Column:
    """Sum of the weighted trees of a boosted model up to each of ``rounds``, in their order."""
    last = np.array(rounds) - 1
    return _scores(lambda rows: np.cumsum(table.prediction[table.leaves(rows)] * table.weights, 1)[:, last])


def out_of_bag_share(table: NodeTable, seed: int) -> Column:
    """Share of the trees whose bag lacks a row that vote for class 1; null if all bags hold it."""
    @F.pandas_udf("double")
    def share(features: pd.Series, keys: pd.Series) -> pd.Series:
        rows = np.stack(features.to_list())
        out = np.stack([bag_weights(keys.to_numpy(), tree, seed) == 0 for tree in range(len(table.roots))], 1)
        votes = ((table.p1[table.leaves(rows)] > 0.5) & out).sum(1)
        return pd.Series([v / n if n else None for v, n in zip(votes, out.sum(1))], dtype="float64")

    return share(vector_to_array("features"), F.xxhash64("sample_id"))
