"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustcast.session import stored


def _linked_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of every node to the least node among them and itself: neighbours
    above it if ``upward``, else those below it."""
    if upward:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    joined = edges.join(least, "high")
    if upward:
        return joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    below = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.unionByName(joined.select("high", F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of ids) but the least of each
    component, whose id names it.

    Alternates between the two steps of the star method until nothing changes, which takes about
    as many rounds as the logarithm of the longest path.  No step gathers a component in one task.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = stored(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        current = stored(_linked_to_least(_linked_to_least(current, True), False), "links")
