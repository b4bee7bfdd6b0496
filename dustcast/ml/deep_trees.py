"""Trees and forests of any depth, for labels 0 and 1.

MLlib passes over all rows for every group of nodes and holds full split statistics for each node, so deep trees
cost far more than their rows.  Here only nodes of many rows are split that way: tasks count their rows by node,
feature and value, and the summed counts give the splits.  The rows of a smaller node go to one task, which grows
everything below it.  The nodes come in the layout in which MLlib stores a forest, and ``fit`` returns such a model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustcast.session import scratch_path, stored

# A node with at most so many rows is finished in one task.
ROWS_IN_TASK = 1_000_000
# Values of a feature that are told apart; beyond that, splits fall between quantiles.
MOST_VALUES = 20_000
# Places at which the large nodes of a forest may be split.
FOREST_PLACES = 256
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

BLOCKS = "tree int, root long, codes binary, bags binary"
COUNTS = "tree int, root long, counts binary"
SPLITS = "tree int, root long, n long, zeros double, ones double, feature int, code int, gain double, n_left long, n_right long"
NODES = ("tree int, root long, id int, left int, right int, feature int, threshold double, "
         "n long, zeros double, ones double, impurity double, gain double")


def mixed(*parts) -> np.ndarray:
    """A hash of whole numbers, elementwise."""
    h = np.zeros(1, np.uint64)
    for part in parts:
        h = (h ^ np.asarray(part, np.int64).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
    return h


def bag_weights(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's bootstrap holds each row: Poisson draws that depend on the row's key alone."""
    return np.searchsorted(POISSON, (mixed(seed, tree, keys) >> np.uint64(11)) / 2.0 ** 53).astype(np.uint8)


def distinct_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``codes`` comes first, and which of them each row is.  Samples taken near one station
    on one day have the same weather, so a tree has far fewer distinct rows than samples."""
    place, size = np.zeros(len(codes), np.int64), 1
    for column in codes.T:
        if size > 1 << 46:  # else the next code could overflow
            place = np.unique(place, return_inverse=True)[1]
            size = len(place)
        place, size = (place << 16) | column, size << 16
    return np.unique(place, return_index=True, return_inverse=True)[1:]


def merged(codes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``codes``, how many rows each stands for, and the sums of their ``values``."""
    first, which = distinct_rows(codes)
    return codes[first], *(np.bincount(which, v, len(first)) for v in (np.ones(len(codes)), *values))


def _tasks_table(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    names = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, names)], [name for name, _ in names])


@dataclass(frozen=True)
class DeepForest:
    """Settings of a forest; a single tree is one without bootstrap and with all features at each split."""

    trees: int = 1
    max_depth: int = 30
    features: int | str = "all"
    seed: int = 42
    bootstrap: bool = False
    min_rows: int = 1
    impurity: str = "gini"
    key: str = "sample_id"
    bins: int = MOST_VALUES

    def setMaxBins(self, bins: int) -> DeepForest:
        """The same learner, telling apart up to ``bins`` values of a feature; named as in MLlib's learners."""
        return replace(self, bins=min(bins, MOST_VALUES))

    def _per_split(self, width: int) -> int:
        return {"all": width, "sqrt": math.ceil(math.sqrt(width))}.get(self.features) or min(int(self.features), width)

    def _impurity(self, share: np.ndarray) -> np.ndarray:
        if self.impurity == "gini":
            return 2 * share * (1 - share)
        inner = np.clip(share, 1e-300, 1), np.clip(1 - share, 1e-300, 1)
        return -sum(p * np.log2(p) for p in inner)

    def _open_features(self, trees: np.ndarray, nodes: np.ndarray, width: int) -> np.ndarray:
        """Which features each node of its tree may be split by."""
        if self._per_split(width) == width:
            return np.ones((len(nodes), width), bool)
        drawn = mixed(self.seed + 1, trees[:, None], nodes[:, None], np.arange(width))
        return (drawn[:, :, None] > drawn[:, None, :]).sum(2) < self._per_split(width)

    def _best_codes(self, place, n, weight, ones, totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes with their largest gain from one feature, and the last code on its left side.

        Takes places in rising order, which are a node's number times 65536 plus a code; the rows, weight and ones of
        the node up to each place, rows only where leaves need several; and the nodes' ``totals`` of the three."""
        of = place >> 16
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        lengths, nodes = np.diff(np.append(first, len(of))), of[first]
        w_all, o_all = (np.repeat(t[nodes], lengths) for t in totals[1:])
        whole = np.repeat(self._impurity(totals[2][nodes] / totals[1][nodes]), lengths)
        w_r = np.maximum(w_all - weight, 1e-9)
        gain = whole - (weight * self._impurity(ones / weight) + w_r * self._impurity(np.clip((o_all - ones) / w_r, 0, 1))) / w_all
        gain[first + lengths - 1] = 0
        if n is not None:
            gain[(n < self.min_rows) | (np.repeat(totals[0][nodes], lengths) - n < self.min_rows)] = 0
        most = np.maximum.reduceat(gain, first)
        at = np.flatnonzero(gain == np.repeat(most, lengths))
        at = at[np.append(True, of[at[1:]] != of[at[:-1]])]
        return nodes, most, place[at] & 0xFFFF

    def grow(self, codes: np.ndarray, count: np.ndarray, weight: np.ndarray, ones: np.ndarray, trees: np.ndarray,
             node: np.ndarray | None = None, root: int = 1) -> dict[str, np.ndarray]:
        """All nodes from ``root`` down, from distinct rows.  Nodes are numbered as in a full binary tree whose top is 1.

        Several trees grow at once if ``node`` says to which of ``trees`` each row belongs; their tops come first."""
        width, nodes, levels, before = codes.shape[1], np.full(len(trees), root), [], 0
        columns, node = codes.T.astype(np.int64), np.zeros(len(codes), np.int64) if node is None else node
        both = (weight.astype(np.int64) << 32) | ones.astype(np.int64)  # summed as one number
        for depth in range(root.bit_length() - 1, self.max_depth + 1):
            m = len(nodes)
            totals = np.bincount(node, count, m), np.bincount(node, weight, m), np.bincount(node, ones, m)
            gain, feature, code = np.zeros(m), np.full(m, -1), np.zeros(m, np.int64)
            mixed_labels = (totals[2] > 0) & (totals[2] < totals[1]) & (depth < self.max_depth)
            allowed = self._open_features(trees, nodes, width) & mixed_labels[:, None]
            for f in range(width):
                rows = np.flatnonzero(allowed[node, f])
                if len(rows):
                    # sorted as one number: node, code and row
                    key = np.sort((node[rows] << 40) | (columns[f, rows] << 24) | rows)
                    place, row = key >> 24, key & 0xFFFFFF
                    ends = np.flatnonzero(np.append(place[1:] != place[:-1], True))
                    place = place[ends]
                    of = place >> 16
                    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))

                    def left(values: np.ndarray) -> np.ndarray:
                        run = np.cumsum(values[row])[ends]
                        return run - np.repeat(np.append(0, run[first[1:] - 1]), np.diff(np.append(first, len(of))))

                    sums = left(both)
                    at, most, last = self._best_codes(place, left(count) if self.min_rows > 1 else None, (sums >> 32).astype(float),
                                                      (sums & 0xFFFFFFFF).astype(float), totals)
                    better = most > gain[at] + 1e-12
                    at = at[better]
                    gain[at], feature[at], code[at] = most[better], f, last[better]
            split = feature >= 0
            number = np.cumsum(split) - 1
            child = np.where(split, before + m + 2 * number, -1)
            levels.append({"left": child, "right": np.where(split, child + 1, -1), "feature": feature, "code": code, "n": totals[0],
                           "zeros": totals[1] - totals[2], "ones": totals[2], "gain": np.where(split, gain, -1.0)})
            if not split.any():
                break
            stay = np.flatnonzero(split[node])
            columns, count, weight, ones, both, node = columns[:, stay], *(values[stay] for values in (count, weight, ones, both, node))
            right = columns[feature[node], np.arange(len(node))] > code[node]
            node, before = 2 * number[node] + right, before + m
            nodes, trees = (2 * nodes[split][:, None] + [0, 1]).ravel(), np.repeat(trees[split], 2)
        return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}

    def values(self, rows: DataFrame, width: int) -> tuple[list[np.ndarray], list[bool]]:
        """For each feature its values, or its quantiles if it has too many values; and whether these are all values."""
        values = rows.select(F.posexplode("x").alias("feature", "value")).distinct()
        sizes = {r.feature: r["count"] for r in values.groupBy("feature").count().collect()}
        few = [f for f in range(width) if sizes.get(f, 0) <= self.bins]
        found = values.where(F.col("feature").isin(few)).toArrow().to_pandas()
        lists = {f: np.sort(found["value"][found["feature"] == f].to_numpy()) for f in few}
        many = [f for f in range(width) if f not in lists]
        if many:
            parts = [i / self.bins for i in range(self.bins)]
            quantiles = rows.agg(*[F.percentile_approx(F.get("x", F.lit(f)), parts, 2 * self.bins) for f in many]).first()
            lists |= {f: np.unique(q) for f, q in zip(many, quantiles)}
        return [lists[f] for f in range(width)], [f in few for f in range(width)]

    def _thresholds(self, rows: DataFrame, width: int) -> list[np.ndarray]:
        """For each feature the thresholds between its values, or between its quantiles if it has too many values."""
        return [(values[1:] + values[:-1]) / 2 for values in self.values(rows, width)[0]]

    def _bagged(self, batches: Iterator[pa.RecordBatch], thresholds: list[np.ndarray], tops: dict):
        """For each batch and tree: the codes of the rows in its bag, their weights, labels and nodes."""
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            codes = np.stack([np.searchsorted(t, x[:, f]) for f, t in enumerate(thresholds)], 1).astype(np.uint16)
            labels, keys = batch["y"].to_numpy().astype(np.uint8), batch["key"].to_numpy()
            for tree in range(self.trees):
                bag = bag_weights(keys, tree, self.seed) if self.bootstrap else np.ones(len(keys), np.uint8)
                inside = np.flatnonzero(bag)
                node, c = np.ones(len(inside), np.int64), codes[inside]
                for top, (feature, code) in sorted(tops.get(tree, {}).items()):
                    at = np.flatnonzero(node == top)
                    node[at] = 2 * top + (c[at, feature] > code)
                yield tree, c, bag[inside], labels[inside], node

    def _split_large(self, rows: DataFrame, thresholds: list[np.ndarray]) -> tuple[dict, list]:
        """Splits of all nodes with more than ROWS_IN_TASK rows, by tree and node, and what is known of these nodes."""
        width = len(thresholds)
        step = 1 if self.trees == 1 else math.ceil((max(map(len, thresholds)) + 1) / FOREST_PLACES)
        places = max(map(len, thresholds)) // step + 1
        tops, known = {}, []
        large = {(tree, 1) for tree in range(self.trees)}
        while large:
            def counted(batches, tops=tops, large=large):
                sums = {}
                for tree, codes, bag, labels, node in self._bagged(batches, thresholds, tops):
                    for root in np.unique(node).tolist():
                        if (tree, root) in large:
                            at = np.flatnonzero(node == root)
                            total = sums.setdefault((tree, root), np.zeros((3, width, places)))
                            for f in range(width):
                                place = codes[at, f] // step
                                for i, value in enumerate((None, bag[at], bag[at] * labels[at])):
                                    total[i, f] += np.bincount(place, value, places)
                for (tree, root), total in sums.items():
                    yield _tasks_table(COUNTS, [[tree], [root], [total.astype(np.int32).tobytes()]])

            def best(table: pa.Table) -> pa.Table:
                tree, root = table["tree"][0].as_py(), table["root"][0].as_py()
                total = sum(np.frombuffer(c.as_py(), np.int32).astype(float).reshape(3, width, places) for c in table["counts"])
                n, weight, ones = (total[i, 0].sum() for i in range(3))
                found = (0.0, -1, -1, 0, 0)
                inner = root.bit_length() <= self.max_depth
                for f in np.flatnonzero(self._open_features(np.array([tree]), np.array([root]), width)[0] & inner).tolist():
                    at = np.flatnonzero(total[0, f])
                    _, gain, code = self._best_codes(at, *total[:, f, at].cumsum(1), [np.array([v]) for v in (n, weight, ones)])
                    if gain[0] > found[0] + 1e-12:
                        left = int(total[0, f, :code[0] + 1].sum())
                        found = float(gain[0]), f, int(code[0] + 1) * step - 1, left, int(n) - left
                gain, f, code, left, right = found
                row = [tree, root, int(n), weight - ones, ones, f, code, gain, left, right]
                return pa.Table.from_batches([_tasks_table(SPLITS, [[v] for v in row])])

            found = rows.mapInArrow(counted, COUNTS).groupBy("tree", "root").applyInArrow(best, SPLITS).collect()
            known += found
            large = set()
            for s in found:
                if s.feature >= 0:
                    tops.setdefault(s.tree, {})[s.root] = (s.feature, s.code)
                    large |= {(s.tree, 2 * s.root + i) for i, n in enumerate((s.n_left, s.n_right)) if n > ROWS_IN_TASK}
        return tops, known

    def nodes(self, data: DataFrame) -> DataFrame:
        """The nodes of the forest grown on ``data`` (features, label, key), as MLlib stores them."""
        spark = data.sparkSession
        rows = data.select(vector_to_array("features").alias("x"), F.col("label").alias("y"), F.xxhash64(self.key).alias("key"))
        n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        thresholds = self._thresholds(rows, width)
        tops, known = self._split_large(rows, thresholds) if n > ROWS_IN_TASK else ({}, [])
        ended = {(s.tree, s.root) for s in known if s.feature < 0}

        def packed(batches):
            for tree, codes, bag, labels, node in self._bagged(batches, thresholds, tops):
                roots = [root for root in np.unique(node).tolist() if (tree, root) not in ended]
                parts = [np.flatnonzero(node == root) for root in roots]
                yield _tasks_table(BLOCKS, [[tree] * len(roots), roots, [codes[at].tobytes() for at in parts],
                                            [(2 * bag[at] + labels[at]).tobytes() for at in parts]])

        def finished(table: pa.Table) -> pa.Table:
            tree, root = table["tree"][0].as_py(), table["root"][0].as_py()
            codes, bags = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("codes", np.uint16), ("bags", np.uint8)))
            weight = (bags >> 1).astype(float)
            t = self.grow(*merged(codes.reshape(-1, width), weight, weight * (bags & 1)), np.array([tree]), root=root)
            size, threshold = len(t["n"]), np.zeros(len(t["n"]))
            for f in range(width):
                at = t["feature"] == f
                threshold[at] = thresholds[f][t["code"][at]]
            impurity = self._impurity(t["ones"] / (t["zeros"] + t["ones"]))
            return pa.Table.from_batches([_tasks_table(NODES, [
                np.full(size, tree), np.full(size, root), np.arange(size), t["left"], t["right"], t["feature"], threshold,
                t["n"], t["zeros"], t["ones"], impurity, t["gain"]])])

        # few bytes, but much work: dealt to more tasks than the planner would take
        tasks = min(self.trees * math.ceil(n / ROWS_IN_TASK), int(spark.conf.get("spark.sql.shuffle.partitions")))
        grown = stored(rows.mapInArrow(packed, BLOCKS).repartition(tasks, "tree", "root").groupBy("tree", "root").applyInArrow(finished, NODES), "tree-nodes")
        if known:
            grown = self._joined(grown, known, thresholds)
        split = F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(
            F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
        return grown.select(F.col("tree").alias("treeID"), F.struct(
            "id", (F.col("ones") > F.col("zeros")).cast("double").alias("prediction"), "impurity", F.array("zeros", "ones").alias("impurityStats"),
            F.col("n").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
            split.alias("split")).alias("nodeData"))

    def _joined(self, grown: DataFrame, known: list, thresholds: list[np.ndarray]) -> DataFrame:
        """Large nodes first, then what was grown below them, with ids that count through each tree."""
        ids, ends = {}, dict.fromkeys(range(self.trees), 0)
        for s in sorted(known, key=lambda s: s.root):
            ids[s.tree, s.root] = ends[s.tree]
            ends[s.tree] += 1
        below = []
        for r in sorted(grown.groupBy("tree", "root").count().collect()):
            ids[r.tree, r.root] = ends[r.tree]
            below.append((r.tree, r.root, ends[r.tree]))
            ends[r.tree] += r["count"]
        rows = []
        for s in known:
            inner = s.feature >= 0
            children = [ids[s.tree, 2 * s.root + i] if inner else -1 for i in (0, 1)]
            rows.append((s.tree, s.root, ids[s.tree, s.root], *children, s.feature, float(thresholds[s.feature][s.code]) if inner else 0.0, s.n,
                         s.zeros, s.ones, float(self._impurity(np.array(s.ones / (s.zeros + s.ones)))), s.gain if inner else -1.0))
        spark = grown.sparkSession
        shift = lambda c: F.when(F.col(c) >= 0, F.col(c) + F.col("start")).otherwise(-1).cast("int").alias(c)
        lower = grown.join(F.broadcast(spark.createDataFrame(below, "tree int, root long, start int")), ["tree", "root"])
        return lower.select(*[shift(c) if c in ("id", "left", "right") else c for c in grown.columns]).union(spark.createDataFrame(rows, NODES))

    def fit(self, data: DataFrame) -> RandomForestClassificationModel:
        """The forest as an MLlib model.  MLlib reads models from their stored form only, so that of a forest with
        the same settings, fitted on two rows, gets the nodes grown here."""
        spark, path = data.sparkSession, scratch_path(data.sparkSession, "forest")
        nodes = self.nodes(data)
        width = len(data.select("features").first()[0])
        two = spark.createDataFrame([(Vectors.dense([float(y)] * width), float(y)) for y in (0, 1)], ["features", "label"])
        RandomForestClassifier(numTrees=self.trees, maxDepth=self.max_depth, featureSubsetStrategy=str(self.features), seed=self.seed,
                               bootstrap=self.bootstrap, minInstancesPerNode=self.min_rows, impurity=self.impurity).fit(two).save(path)
        nodes.write.mode("overwrite").parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)
