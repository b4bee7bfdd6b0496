"""Classification metrics over any scored table (columns ``target``, ``prediction``, ``score``)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.ml.dataset import cut_dataset, prepare_dataset

RULE_THRESHOLD = 12


def accuracy_by_split(scored: DataFrame) -> DataFrame:
    """Rows and share of correct predictions per split."""
    hit = (F.col("prediction") == F.col("target")).cast("double")
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def confusion(scored: DataFrame) -> DataFrame:
    """Counts for all four (target, prediction) cells, zero for an empty cell."""
    cells = [(t, p) for t in (0, 1) for p in (0, 1)]
    wide = scored.agg(*[F.count(F.when((F.col("target") == t) & (F.col("prediction") == p), 1)).alias(f"c{t}{p}")
                        for t, p in cells])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(p).alias("prediction"), F.col(f"c{t}{p}").alias("n"))
        for t, p in cells])))


def roc_auc(scored: DataFrame, score: str = "score") -> DataFrame:
    """Area under the ROC curve (ties count one half) with the class counts; null when a
    class is absent.  The area comes from MLlib's exact, distributed ROC computation."""
    counts = scored.agg(F.count(F.when(F.col("target") == 1, 1)).alias("n_pos"),
                        F.count(F.when(F.col("target") == 0, 1)).alias("n_neg")).first()
    auc = None
    if counts["n_pos"] > 0 and counts["n_neg"] > 0:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="target",
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                                     F.col("target").cast("double").alias("target"))))
    schema = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("n_pos", T.LongType()),
                           T.StructField("n_neg", T.LongType())])
    return scored.sparkSession.createDataFrame([(auc, counts["n_pos"], counts["n_neg"])], schema)


def rule_scored(df: DataFrame, threshold: int = RULE_THRESHOLD) -> DataFrame:
    """A fixed rule as a scorer: predict an exceedance on windy days."""
    return df.withColumn("score", F.col("wind_speed_avg")).withColumn(
        "prediction", (F.col("wind_speed_avg") >= threshold).cast("int"))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per split of the wind rule over the prepared data set."""
    return accuracy_by_split(rule_scored(prepare_dataset(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the wind rule on the rows after the date cut."""
    test = rule_scored(cut_dataset(spark, folder)).where(F.col("split") == "test")
    return confusion(test)


def roc_auc_query(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the average wind speed as a score on the rows after the date cut."""
    test = rule_scored(cut_dataset(spark, folder)).where(F.col("split") == "test")
    return roc_auc(test)


def positive_rate_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exceedances and their share in each split of the prepared data set."""
    return prepare_dataset(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").cast("long").alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("n"))
