"""Recognising rows of a large table by a small one, without a shuffle of the large one.

The keys of the small table set bits in a bitmap of fixed size.  It is broadcast, however many
keys there are, and rows whose bit is not set are left out where they are read.  A few rows pass
by chance, more as the bitmap fills up, so an exact join or grouping has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 256 rows of 4 KB.
BITMAP_BITS = 1 << 23


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(BITMAP_BITS)) + 1


def key_bitmap(keys: DataFrame, key: Column) -> DataFrame:
    """Bitmap of the 64-bit hashes ``key`` over the rows of ``keys``."""
    return (keys.select(_slot(key).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")))


def _flagged(rows: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    position = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring("__bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (position % 8).cast("int")) == 1
    return (rows.withColumn("__slot", _slot(key)).withColumn("__bucket", F.bitmap_bucket_number("__slot"))
            .join(F.broadcast(bitmap), "__bucket", "left")
            .withColumn("__found", F.coalesce(found, F.lit(False)))
            .drop("__slot", "__bucket", "__bits"))


def probably_in(rows: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``bitmap``, and a few more; rows with a null key are not."""
    return _flagged(rows, key, bitmap).where("__found").drop("__found")


def join_few(rows: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """Left join of ``rows`` with ``few``, which has no more than one row for most keys and none
    for many: rows that cannot have a match are not shuffled."""
    flagged = _flagged(rows, F.xxhash64(on), key_bitmap(few, F.xxhash64(on)))
    without = flagged.where(~F.col("__found")).drop("__found")
    added = {f.name: F.lit(None).cast(f.dataType) for f in few.schema if f.name != on}
    return flagged.where("__found").drop("__found").join(few, on, "left").unionByName(without.withColumns(added))


def without_few(rows: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """The rows whose key is not in ``few``; most rows are not shuffled."""
    marked = few.select(on).distinct().withColumn("__listed", F.lit(True))
    return join_few(rows, marked, on).where(F.col("__listed").isNull()).drop("__listed")
