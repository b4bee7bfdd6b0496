"""Model inputs: labelled training rows, the exact stratified 70/30 split and stratified folds.

``randomSplit`` and ``sampleBy`` only approximate sizes and change with partitioning.  Here the
split is exact and reproducible: within each class, rows are ranked by a seeded MD5 of their id
(``rank_by_hash`` spreads the ranking over hash-prefix buckets, never one task per class) and the
first ``quota`` ranks go to test.  Quotas follow the largest-remainder rule, so the test set has
exactly ``ceil(0.3 n)`` rows shared between classes in proportion.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.labels import FEATURES, threshold_label
from dustcast.operators.ids import rank_by_hash
from dustcast.plans.training import training_rows
from dustcast.session import stored
from dustcast.sources.tables import Tables

SPLIT_SEED = 42
TEST_FRACTION = Fraction(3, 10)
CUT_DATE = dt.date(2023, 1, 1)
DATASET_COLUMNS = ["sample_id", *FEATURES, "target", "split"]


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Training rows with a complete feature vector and the exceedance label."""
    return rows.dropna(subset=FEATURES).withColumn("target", threshold_label("valor"))


def split_quotas(class_sizes: dict[int, int], fraction: Fraction = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ``ceil(fraction * n)`` in total, shared by largest remainder of
    ``fraction * n_c`` (ties to the larger class, then the smaller label)."""
    total = math.ceil(fraction * sum(class_sizes.values()))
    base = {c: math.floor(fraction * n) for c, n in class_sizes.items()}
    extra = total - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(fraction * class_sizes[c] - base[c]), -class_sizes[c], c))
    for c in order[:extra]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, seed: int = SPLIT_SEED, fraction: Fraction = TEST_FRACTION,
                     label: str = "target", key: str = "sample_id") -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class test quotas."""
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, fraction)
    ranked = rank_by_hash(rows, [label], seed, key, rank_col="__rank")
    limit = F.lit(0)
    for c, q in quotas.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("__rank") <= limit, "test").otherwise("train")).drop("__rank")


def fold_of_rank(rank, size, k: int):
    """Fold 1..k of the ``rank``-th of ``size`` rows: sizes differ by at most one and the
    larger folds come first."""
    base = F.floor(size / k)
    big = size - base * k
    cut = big * (base + 1)
    return F.when(rank <= cut, F.floor((rank - 1) / (base + 1)) + 1).otherwise(
        big + F.floor((rank - cut - 1) / F.greatest(base, F.lit(1))) + 1).cast("int")


def stratified_folds(rows: DataFrame, k: int, seed: int | str = f"{SPLIT_SEED}-folds", label: str = "target",
                     key: str = "sample_id") -> DataFrame:
    """Add ``fold`` (1..k), stratified by ``label`` and independent of partitioning."""
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    ranked = rank_by_hash(rows, [label], seed, key, rank_col="__rank").join(F.broadcast(sizes), label)
    return ranked.withColumn("fold", fold_of_rank(F.col("__rank"), F.col("__size"), k)).drop("__rank", "__size")


def prepare(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Label and split training rows: sample_id, the five features, target, split.

    The split reads its rows several times, so they are stored first: else each time would join all readings anew."""
    labelled = stored(labelled_rows(rows).select("sample_id", *FEATURES, "target"), "labelled-rows")
    return stratified_split(labelled, seed).select(*DATASET_COLUMNS)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled, split model input built from the stored tables."""
    return prepare(training_rows(Tables(spark, folder)))


def write_dataset(dataset: DataFrame, path: str) -> None:
    """Store the model input with one folder per split."""
    dataset.write.mode("overwrite").partitionBy("split").parquet(path)


def cut_dataset(spark: SparkSession, folder: str, cut: dt.date = CUT_DATE) -> DataFrame:
    """Labelled rows split by date instead: before ``cut`` is train, the rest test."""
    rows = labelled_rows(training_rows(Tables(spark, folder)))
    return rows.withColumn("split", F.when(F.col("fecha") < F.lit(cut), "train").otherwise("test"))


def assemble(df: DataFrame, output: str = "features") -> DataFrame:
    """The five weather features as one vector column; a null feature is an error."""
    return VectorAssembler(inputCols=FEATURES, outputCol=output, handleInvalid="error").transform(df)
