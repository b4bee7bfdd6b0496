"""Exact, partition-independent ranks and consecutive ids without a single-task window.

A global ``row_number()`` with no partition clause funnels every row through one task.  Both
helpers here keep the work spread out:

* ``rank_by_hash`` ranks rows inside groups by a seeded MD5, using a prefix of the hash as a
  bucket: per-bucket counts form a small table whose running sums give each bucket's offset,
  and ``row_number`` runs only inside a bucket.
* ``consecutive_ids`` numbers a whole table in a given order: the table is range-partitioned
  (balanced by sampling), each partition numbers its rows in order, and a table with one row
  per partition supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustcast.session import cut_lineage

HASH_BUCKET_CHARS = 4


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: a reproducible pseudo-random order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def rank_by_hash(df: DataFrame, groups: Sequence[str], seed: int | str, key: str,
                 rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1..n within ``groups`` in order of ``seeded_hash(seed, key)`` then
    ``key``.  The result does not depend on how ``df`` is partitioned."""
    groups = list(groups)
    h = "__h"
    b = "__b"
    tagged = df.withColumn(h, seeded_hash(seed, key)).withColumn(b, F.substring(h, 1, HASH_BUCKET_CHARS))
    sizes = tagged.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, b, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*groups, b).orderBy(h, key)
    return (
        tagged.join(offsets, [*groups, b] if groups else [b], "inner")
        .withColumn(rank_col, (F.col("__off") + F.row_number().over(within)).cast("long"))
        .drop(h, b, "__off")
    )


def consecutive_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1,
                    groups: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order`` (a unique key
    within each group), restarting for every combination of ``groups``.

    Rows are range-partitioned on ``(*groups, *order)``, so a large group spans several
    partitions instead of landing in one task.  Each partition numbers its rows in order; a
    small table with one row per (group, partition) gives the offsets.  The numbered partitions
    are checkpointed so the counts and the rows agree even if a stage is recomputed.
    """
    spark = df.sparkSession
    groups = list(groups)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy(*groups, "__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__pid", "__first",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        tagged.join(offsets, [*groups, "__pid"])
        .withColumn(id_col, (F.col("__off") + F.col("__pos") - F.col("__first") + F.lit(start)).cast("long"))
        .drop("__pid", "__pos", "__off", "__first")
    )
