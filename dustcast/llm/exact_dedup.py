"""Exact deduplication by progressive refinement.

Texts can only be equal when their lengths are, then when a hash of their first characters is.
Groups that fail either step drop out before any full text is hashed:

1. count rows per length,
2. among shared lengths, count rows per (length, prefix hash),
3. hash the full text of rows in groups that are still shared, and group by that hash.

Step 3 recognises its rows where they are read (see ``membership``), so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.operators.membership import key_bitmap, probably_in
from dustcast.llm.text import one_spaced, read_table
from dustcast.session import stored

PREFIX_CHARS = 256


def _shared(keys: DataFrame, *columns: str) -> DataFrame:
    return keys.groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 1")


def duplicate_groups(docs: DataFrame, text: Column, id_col: str = "doc_id",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of at least two rows with equal ``text``: (text_sha256, keep_id, group_size).

    ``keep_id`` is the smallest id of the group.  Null text counts as empty, so empty and null
    texts form one group; repeated rows count once each.  An empty table gives no groups.  Other
    columns of ``docs`` are not read, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("id", "text", F.length("text").alias("length"),
                       F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"))
    shapes = stored(rows.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")), "text-shapes")
    same_length = shapes.join(_shared(shapes, "length").select("length"), "length", "left_semi")
    surviving = _shared(same_length, "length", "prefix")

    shape = F.xxhash64("length", "prefix")
    return (probably_in(rows, shape, key_bitmap(surviving, shape))
            .groupBy(F.sha2("text", 256).alias("text_sha256"))
            .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text.

    Texts are compared after white space is evened out; the smallest doc_id of equal texts stays.
    """
    docs = read_table(spark, folder, "documents")
    text = one_spaced(F.col("text"))
    groups = stored(duplicate_groups(docs, text), "duplicate-groups")
    digests = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return (digests.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == keep).alias("kept"), "text_sha256"))
