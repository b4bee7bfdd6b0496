"""MLlib classifiers on the prepared data set: fit on train rows, score every row.

The prepared data set is small next to the readings (one row per usable sample), so it is
cached once and shared by every fit.  Single trees and forests are grown by ``deep_trees``, boosted ones by MLlib.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.functions.labels import FEATURES
from dustcast.ml import deep_trees
from dustcast.ml.dataset import assemble, prepare_dataset
from dustcast.ml.deep_trees import DeepForest
from dustcast.ml.node_tables import importances, node_table, out_of_bag_share, p1_by_depth
from dustcast.session import ensure_checkpoint_dir, path_exists

SEED = 42
MAX_ENGINE_DEPTH = 30  # MLlib's deepest tree; "unlimited" depth maps to it
FOREST_TREES = 100
PARALLEL_FITS = 8


# Small tables get a partition for so many rows, up to PARTITIONS; large ones have partitions of MOST_ROWS.
ROWS_PER_PARTITION, PARTITIONS, MOST_ROWS = 2_500, 16, 50_000
# memory for split statistics per fit: with more of it, deep trees need far fewer passes over
# the data
TREE_MEMORY_MB = 1024

# Split points that a single tree tries for a feature; its memory grows with them.
MAX_BINS = 20_000


def _local_heap_mb() -> int | None:
    spark = SparkSession.getActiveSession()
    if spark is None or not spark.sparkContext.master.startswith("local"):
        return None
    return int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024))


def parallel_fits() -> int:
    """How many fits run at once: on a cluster, PARALLEL_FITS; in local mode all fits share one
    heap, so about one per GB of it."""
    heap_mb = _local_heap_mb()
    if heap_mb is None:
        return PARALLEL_FITS
    return max(1, min(PARALLEL_FITS, heap_mb // 1024))


def tree_memory_mb() -> int:
    """Split-statistics memory per fit.  On a cluster each executor has its own heap; in local
    mode every concurrent fit shares the one JVM, so the budget is a slice of that heap."""
    heap_mb = _local_heap_mb()
    if heap_mb is None:
        return TREE_MEMORY_MB
    return int(max(64, min(TREE_MEMORY_MB, heap_mb // (4 * parallel_fits()))))


def model_input(dataset: DataFrame) -> DataFrame:
    """Assembled features, label as double, cached for repeated fits.

    Partitions are sized to the row count: tree learners run one job per tree level, so a
    small data set spread over many tiny partitions pays task overhead on every level.
    """
    out = assemble(dataset).withColumn("label", F.col("target").cast("double"))
    n = out.count()
    # the same rows always lie in the same places, so that seeded fits do not depend on the layout of the input
    partitions = max(1, min(math.ceil(n / ROWS_PER_PARTITION), PARTITIONS), math.ceil(n / MOST_ROWS))
    return out.repartition(partitions, "sample_id").sortWithinPartitions("sample_id").cache()


def train_rows(data: DataFrame) -> DataFrame:
    return data.where(F.col("split") == "train")


def p1(prob_col: str = "probability"):
    return vector_to_array(F.col(prob_col)).getItem(1)


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly to all cores: they are few bytes, so they would lie in one or two tasks, but a forest
    takes long over each."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def scored(model, data: DataFrame) -> DataFrame:
    """Predictions with the class-1 probability; the label is 1 exactly when p1 > 0.5."""
    out = model.transform(data).withColumn("p1", p1())
    return out.withColumn("prediction", (F.col("p1") > 0.5).cast("int"))


def tree(max_depth: int, seed: int = SEED) -> DeepForest:
    return DeepForest(max_depth=min(max_depth, MAX_ENGINE_DEPTH), seed=seed)


def forest(num_trees: int = FOREST_TREES, max_depth: int = MAX_ENGINE_DEPTH, features: str = "sqrt", seed: int = SEED) -> DeepForest:
    return DeepForest(num_trees, min(max_depth, MAX_ENGINE_DEPTH), features, seed, bootstrap=True)


def boosted(rounds: int = 100, max_depth: int = 3, step: float = 0.1, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(labelCol="label", featuresCol="features", lossType="logistic", maxIter=rounds,
                         maxDepth=max_depth, stepSize=step, seed=seed, maxMemoryInMB=tree_memory_mb())


def fit_in_parallel(tasks, parallelism: int | None = None) -> list:
    """Run independent fits concurrently; each submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=parallelism or parallel_fits()) as pool:
        return list(pool.map(lambda task: task(), tasks))


def bins_for(train: DataFrame, most: int = MAX_BINS) -> int:
    """Enough bins for a split between any two values of a feature, up to ``most``; beyond that,
    splits fall between quantiles."""
    distinct = train.agg(*[F.countDistinct(f).alias(f) for f in FEATURES]).first()
    return max(32, min(most, max(distinct) + 1))


def decision_tree(spark: SparkSession, folder: str, max_depth: int = 3) -> DataFrame:
    """A depth-limited classification tree fit on train rows, predicting every row."""
    data = model_input(prepare_dataset(spark, folder))
    return scored(tree(max_depth).fit(train_rows(data)), data).select("sample_id", "split", "target", "prediction")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 trees with square-root feature sampling, fit on train rows, scoring every row."""
    data = model_input(prepare_dataset(spark, folder))
    nodes = node_table(spark, forest().nodes(train_rows(data)))
    rows = data.select("sample_id", "split", F.get(p1_by_depth(nodes, [MAX_ENGINE_DEPTH]), F.lit(0)).alias("p1"))
    return rows.select("sample_id", "split", (F.col("p1") > 0.5).cast("int").alias("prediction"), "p1")


def boosted_trees(spark: SparkSession, folder: str, rounds: int = 100, max_depth: int = 3,
                  step: float = 0.1) -> DataFrame:
    """Gradient-boosted trees with logistic loss, fit on train rows, scoring every row."""
    data = model_input(prepare_dataset(spark, folder))
    model = boosted(rounds, max_depth, step).setMaxBins(bins_for(train_rows(data))).fit(train_rows(data))
    return scored(model, data).select("sample_id", "split", "prediction", "p1")


def importance_table(spark: SparkSession, shares) -> DataFrame:
    """Feature, impurity importance and rank (descending, ties by name)."""
    values = [float(v) for v in shares.toArray()]
    total = sum(values) or 1.0
    rows = sorted(((f, v / total) for f, v in zip(FEATURES, values)), key=lambda fv: (-fv[1], fv[0]))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                           T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)], schema)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The five features ranked by impurity importance in the 100-tree forest."""
    data = model_input(prepare_dataset(spark, folder))
    return importance_table(spark, importances(forest().nodes(train_rows(data)), len(FEATURES)))


# ---- stored model ----------------------------------------------------------------------------

def model_dir(spark: SparkSession, folder: str, dataset: DataFrame | None = None) -> str:
    """Where the model tuned on a data folder's train rows is stored: under
    ``spark.dustcast.model.dir`` when set, else under the shared checkpoint folder.  The name holds
    a fingerprint of the rows, so changed tables lead to a new search instead of an old model.
    Features count as floats there, as the last digits of a mean change with the order of its readings.
    ``dataset``: the folder's prepared rows, if they are at hand."""
    base = spark.conf.get("spark.dustcast.model.dir", None) or f"{ensure_checkpoint_dir(spark).rstrip('/')}/models"
    train = train_rows(prepare_dataset(spark, folder) if dataset is None else dataset)
    values = F.xxhash64("sample_id", *[F.col(f).cast("float") for f in FEATURES], "target")
    rows = train.agg(F.count(F.lit(1)).alias("n"), F.sum(values.cast("decimal(38,0)")).alias("total")).first()
    return f"{base}/exceedance-forest-{hashlib.md5(f'{rows.n} {rows.total}'.encode()).hexdigest()[:16]}"


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    """Write the model over any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def stored_model(spark: SparkSession, folder: str, dataset: DataFrame | None = None) -> RandomForestClassificationModel:
    """The saved tuned model for ``folder``; tuned and saved first if there is none yet."""
    dataset = prepare_dataset(spark, folder) if dataset is None else dataset
    path = model_dir(spark, folder, dataset)
    if not path_exists(spark, f"{path}-search/_SUCCESS"):
        from dustcast.ml.tuning import tune_and_save
        tune_and_save(spark, folder, dataset=dataset)
    return load_model(path)


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted exceedance of every prepared row from the reloaded saved model."""
    dataset = prepare_dataset(spark, folder)
    return scored(stored_model(spark, folder, dataset), spread(assemble(dataset))).select("sample_id", "prediction")


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities of every prepared row from the reloaded saved model."""
    dataset = prepare_dataset(spark, folder)
    probs = stored_model(spark, folder, dataset).transform(spread(assemble(dataset))).withColumn("__p", vector_to_array("probability"))
    return probs.select("sample_id", F.col("__p").getItem(0).alias("p0"), F.col("__p").getItem(1).alias("p1"))


# ---- out-of-bag accuracy -----------------------------------------------------------------------

def bag_weight(tree: int, seed: int = SEED) -> Column:
    """How often a tree's bootstrap holds a row, drawn from a seeded hash of the row's id so that
    the bags do not depend on partitioning."""
    @F.pandas_udf("double")
    def drawn(keys: pd.Series) -> pd.Series:
        return pd.Series(deep_trees.bag_weights(keys.to_numpy(), tree, seed).astype(float))

    return drawn(F.xxhash64("sample_id"))


def oob_score(spark: SparkSession, folder: str, trees: int = FOREST_TREES, seed: int = SEED) -> DataFrame:
    """Out-of-bag accuracy of a forest of ``trees`` bootstrap trees on the train rows: each row is voted on only
    by the trees whose bag lacks it."""
    data = train_rows(model_input(prepare_dataset(spark, folder)))
    grown = node_table(spark, forest(trees, seed=seed).nodes(data))
    votes = data.select("target", out_of_bag_share(grown, seed).alias("share")).where(F.col("share").isNotNull())
    return votes.agg(F.avg(((F.col("share") > 0.5).cast("int") == F.col("target")).cast("double")).alias("oob_accuracy"),
                     F.count(F.lit(1)).alias("scored"))
