"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm import packing
from dustcast.llm.line_dedup import remove_repeated_lines
from dustcast.operators.membership import without_few
from dustcast.llm.minhash import link_similar
from dustcast.llm.mixing import mix_sources, plausible_words
from dustcast.llm.text import read_table, word_count
from dustcast.llm.toxicity import THRESHOLD, fit_on_labels
from dustcast.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the folder's labels, does not reject."""
    scores = fit_on_labels(docs, read_table(spark, folder, "labels")).score(docs)
    return without_few(docs, stored(scores.where(F.col("score") >= THRESHOLD), "toxic-documents"), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without multi-line passages that occur in earlier ones."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = link_similar(docs, percent=80)
    return without_few(docs, stored(groups.where("doc_id != component_id"), "near-copies"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    counted = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("words"))
    copies = mix_sources(counted, F.col("words"), plausible_words(F.col("text"), F.col("words")))
    taken = copies.where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies"))
    return (docs.join(taken.withColumnRenamed("doc_id", "__id"), F.col("doc_id").eqNullSafe(F.col("__id"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The parts of all documents with their sequence and their place in it."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the folder's documents; each stage's result is stored for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
