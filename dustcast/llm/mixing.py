"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Each source gets a target number of words.  Whole multiples of a source are taken as complete
epochs; the rest is a weighted sample without replacement: every document draws an exponential
key divided by its quality weight, and documents are taken in key order until the running sum of
their sizes reaches the rest.  Draws come from a hash of the id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustcast.llm.text import read_table, word_count
from dustcast.session import stored

# Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words.
BUDGET_SHARE = 1.5
# No source is seen more often than this.
MAX_EPOCHS = 2
SEED = 20


def plausible_words(text: Column, words: Column) -> Column:
    """Quality weight: 1 for a mean word length of 3 to 10 characters, as in prose, else 1/4."""
    mean = F.try_divide(F.length(text), words) - 1
    return F.when(mean.between(3, 10), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = BUDGET_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``number`` (rank of the source, null last) and ``target`` to (source, source_size).

    The budget is shared by weight.  No target exceeds ``max_epochs`` times its source; what that
    leaves over is shared again among the others.  This ends at one level L where every target
    is min(limit, weight * L).  With sources ordered by limit / weight, the level that would hold
    if exactly the sources before one were at their limit is highest for the right one.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / left
    return (sizes.withColumn("number", number - 1)
            .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs))
            .withColumn("level", level)
            .select("source", "source_size", "number",
                    F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target")))


def mix_sources(docs: DataFrame, size: Column, quality: Column, id_col: str = "doc_id", seed: int = SEED,
                weights: Sequence[float] = SOURCE_WEIGHTS, share: float = BUDGET_SHARE,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each row: (doc_id, size, source_size, target, copies).

    ``size`` may be a column over ``docs`` with null for none; ``quality`` has to be positive.
    A null source is a source of its own.  Rows of size 0 are taken in complete epochs only.
    Repeated rows are separate documents.  An empty table gives an empty mix.  A sample ends with
    the document nearest to the target, so a source misses its target by at most half a document.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 1) / float(1 << 53)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), "source", F.coalesce(size, F.lit(0)).alias("size"),
                              (-F.log(uniform) / quality).alias("key")), "mix-keys")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, max_epochs), "mix-targets")
    keyed = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .drop("source", "of"))

    # Running sums within a source: sources are cut into ranges of keys, so that a large one
    # spreads over many tasks, and each range starts from the sum of the ranges before it.
    ranged = stored(keyed.repartitionByRange("number", "key", "doc_id")
                    .withColumn("range", F.spark_partition_id()), "mix-ranges")
    in_source = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("number", "range").agg(F.sum("size").alias("in_range"))
              .select("number", "range", F.coalesce(F.sum("in_range").over(in_source), F.lit(0)).alias("start")))
    in_range = Window.partitionBy("number", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("start") + F.col("sum") - F.col("size") / 2
    sampled = (F.col("size") > 0) & (middle <= F.col("target") - epochs * F.col("source_size"))
    return (ranged.withColumn("sum", F.sum("size").over(in_range))
            .join(starts, ["number", "range"])
            .select("doc_id", "size", "source_size", "target", (epochs + sampled.cast("int")).alias("copies")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text", word_count(F.col("text")).alias("words"))
    mix = mix_sources(docs, F.col("words"), plausible_words(F.col("text"), F.col("words")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
