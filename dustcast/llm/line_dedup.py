"""Line dedup by runs of neighbouring lines.

A passage of several lines that occurs twice shares every run of ``min_lines`` neighbouring lines
with its first occurrence, so comparing all such runs finds each repeated passage from its first
to its last line, wherever it stands.  Runs are recognised by a short hash first; only those whose
hash occurs more than once are compared, by the digest of their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.operators.membership import join_few, key_bitmap, probably_in
from dustcast.llm.text import read_table
from dustcast.session import stored

MIN_LINES = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def _runs(text: Column, min_lines: int, key: Callable[[Column], Column]) -> Column:
    """(first, n_lines, key of the text) of each run of ``min_lines`` lines that are not blank, with
    the blank lines between them."""
    def bounds(full: Column) -> Column:
        length = lambda first, k: F.get(full, k + (min_lines - 1)) - first + 1
        return F.filter(F.transform(full, lambda first, k: F.struct(first.alias("first"), length(first, k).alias("n_lines"))),
                        lambda x: x["n_lines"].isNotNull())

    def keyed(lines: Column) -> Column:
        full = F.array_compact(F.transform(lines, lambda x, i: F.when(F.trim(x) != "", i)))
        own = lambda x: F.array_join(F.slice(lines, x["first"] + 1, x["n_lines"]), "\n")
        return F.transform(_with(full, bounds), lambda x: F.struct(x["first"].alias("first"), x["n_lines"].alias("n_lines"),
                                                                   key(own(x)).alias("key")))

    return _with(_lines(text), keyed)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", min_lines: int = MIN_LINES) -> DataFrame:
    """(id, repeated): per document, the (first, n_lines) of each run that occurs before, in a
    document with a smaller id or earlier in the same one without a line in common."""
    def runs(key: Callable[[Column], Column]) -> DataFrame:
        return docs.select(F.col(id_col).alias("id"), F.explode(_runs(F.col("text"), min_lines, key)).alias("run")).select("id", "run.*")

    shared = runs(F.xxhash64).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    both = runs(lambda text: F.struct(F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest")))
    suspects = stored(probably_in(both.select("id", "first", "n_lines", "key.*"), F.col("hash"), key_bitmap(shared, F.col("key")))
                      .drop("hash"), "repeated-runs")
    originals = stored(suspects.groupBy("digest").agg(F.min(F.struct("id", "first")).alias("original"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"), "original-runs")
    apart = (F.col("id") != F.col("original.id")) | (F.col("first") >= F.col("original.first") + F.col("n_lines"))
    return (suspects.join(originals, "digest").where(apart)
            .groupBy("id").agg(F.collect_set(F.struct("first", "n_lines")).alias("repeated")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without the passages of at least ``min_lines`` lines that occur before; all columns
    but ``text`` stay as they are.

    Blank lines do not count towards ``min_lines`` and go only from within a passage.  Rows that
    share an id count as one document, so repeated rows do not remove each other's lines.  Null
    and empty texts stay.  An empty table gives an empty result.
    """
    repeated = stored(repeated_lines(docs, id_col, min_lines)
                      .select(F.col("id").alias(id_col), F.col("repeated").alias("__repeated")), "repeated-lines")
    gone = F.flatten(F.transform("__repeated", lambda x: F.sequence(x["first"], x["first"] + x["n_lines"] - 1)))
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))
    text = F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(F.array_join(_with(_lines(F.col("text")), left), "\n"))
    return join_few(docs, repeated, id_col).withColumn("text", text).select(docs.columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the multi-line passages that occur in earlier documents."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
