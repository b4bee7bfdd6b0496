"""Nearest-neighbour labelling without comparing every test row to every train row.

Train rows are first collapsed to distinct feature vectors (same-day samples share their
weather, so identical vectors are common); a vector keeps its lowest sample id and that row's
label, which is the tie rule.  Vectors are then placed in a grid of cubic cells of width ``w``
and each test row is compared only with train vectors in its own and the adjacent cells
(3^d cells), an equi-join on the cell key.  A train vector outside that block differs by more
than ``w`` in some coordinate, so a best candidate within distance ``w`` is the exact nearest
neighbour.  Rows without such a certified answer move on to a grid twice as coarse; the last
grid covers the whole data range, so every row is answered exactly.

``approximate=True`` also accepts a candidate up to ``SLACK`` times the cell width away.  A nearer
vector outside the block would still be more than one width away, so no row's distance exceeds
the exact one by more than that factor.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES
from dustcast.ml.dataset import cut_dataset
from dustcast.session import cut_lineage

START_WIDTH = 2.0
GROWTH = 2.0
SLACK = 1.1


def distinct_train_vectors(train: DataFrame, features=FEATURES, key: str = "sample_id",
                           label: str = "target") -> DataFrame:
    """One row per distinct feature vector: its lowest id and that row's label."""
    best = F.min_by(F.struct(F.col(key).alias("nid"), F.col(label).alias("nlabel")), F.col(key))
    return train.groupBy(*[F.col(f).cast("double").alias(f) for f in features]).agg(best.alias("b")).select(
        *features, "b.nid", "b.nlabel")


def _cells(df: DataFrame, features, width: float) -> list:
    return [F.floor(F.col(f) / F.lit(width)).cast("long").alias(f"c{i}") for i, f in enumerate(features)]


def _round(test: DataFrame, train_vectors: DataFrame, features, width: float) -> DataFrame:
    """Best candidate per test row among train vectors in the adjacent cells of a grid."""
    d = len(features)
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in itertools.product((-1, 0, 1), repeat=d)])
    probes = test.select("sample_id", *[F.col(f).cast("double").alias(f"q_{f}") for f in features],
                         *_cells(test, features, width)).withColumn("off", F.explode(offsets))
    probes = probes.select("sample_id", *[f"q_{f}" for f in features],
                           *[(F.col(f"c{i}") + F.col("off").getItem(i)).alias(f"c{i}") for i in range(d)])
    cells = train_vectors.select("nid", "nlabel", *features, *_cells(train_vectors, features, width))
    pairs = probes.join(cells, [f"c{i}" for i in range(d)])
    d2 = sum((F.col(f"q_{f}") - F.col(f)) * (F.col(f"q_{f}") - F.col(f)) for f in features)
    best = F.min_by(F.struct("nid", "nlabel", "__d2"), F.struct("__d2", "nid"))
    return pairs.withColumn("__d2", d2).groupBy("sample_id").agg(best.alias("b")).select(
        "sample_id", F.col("b.nid").alias("neighbour_id"), F.col("b.__d2").alias("d2"),
        F.col("b.nlabel").alias("prediction"))


def nearest_neighbours(train: DataFrame, test: DataFrame, features=FEATURES, approximate: bool = False,
                       start_width: float = START_WIDTH) -> DataFrame:
    """For every test row: the nearest train row (Euclidean, unscaled), its distance and label."""
    vectors = distinct_train_vectors(train, features).cache()
    both = vectors.select(*features).unionByName(test.select(*features))  # the sides may lie far apart
    span = both.agg(*[(F.max(f) - F.min(f)).alias(f) for f in features]).first()
    reach = max([float(span[f] or 0.0) for f in features] + [start_width])
    widths, w = [], start_width
    while True:
        widths.append(w)
        if w > reach:
            break
        w *= GROWTH
    pending = cut_lineage(test.select("sample_id", *features))
    answered = []
    for width in widths:
        best = _round(pending, vectors, features, width)
        # the last grid's adjacent cells hold every train vector, so its best is exact as it is
        certain = width == widths[-1]
        trusted = width * (SLACK if approximate else 1.0)
        # each round is checkpointed, so plans stay the same size however many rounds run
        done = cut_lineage(best if certain else best.where(F.col("d2") <= F.lit(trusted * trusted)))
        answered.append(done)
        pending = cut_lineage(pending.join(done.select("sample_id"), "sample_id", "left_anti"))
        if pending.isEmpty():
            break
    out = answered[0]
    for more in answered[1:]:
        out = out.unionByName(more)
    return out.select("sample_id", "neighbour_id", F.sqrt("d2").alias("distance"), F.col("prediction").cast("int"))


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each row after the date cut labelled by its exact nearest row before it."""
    rows = cut_dataset(spark, folder)
    return nearest_neighbours(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))


def approx_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """As ``knn_classify``, but a neighbour may be up to a tenth farther away than the nearest."""
    rows = cut_dataset(spark, folder)
    return nearest_neighbours(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                              approximate=True)
