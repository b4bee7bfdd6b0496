"""Forward fill of missing-value sentinels, bucketed so no station's history sits in one task.

A cell equal to the sentinel takes the nearest earlier value in its column (per entity, in time
order) that is not the sentinel; with none, it becomes null.  Rows are filled inside
(entity, day) buckets with a running ``last(ignorenulls)``; a small per-bucket table carries the
last good value of earlier buckets into each bucket's leading sentinels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENTINEL = "---"


def forward_fill_sentinels(df: DataFrame, entity: str, time_col: str, tiebreak: str,
                           columns: Sequence[str], sentinel: str = SENTINEL) -> DataFrame:
    """Replace ``sentinel`` cells of ``columns`` by the previous non-sentinel value of the same
    ``entity`` in ``(time_col, tiebreak)`` order; leading sentinels become null.

    One window pass over (entity, day) buckets yields both the running fill and each bucket's
    last good value; the small per-bucket table carries those values across buckets and is
    joined back on the bucket key, which the rows are already partitioned by.
    """
    bucket = "__bucket"
    rows = df.withColumn(bucket, F.to_date(F.col(time_col)))
    order = [F.col(time_col), F.col(tiebreak)]

    def good(c: str):
        return F.when(F.col(c) != F.lit(sentinel), F.col(c))

    running = Window.partitionBy(entity, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(entity, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = rows.select(
        "*",
        *[F.last(good(c), ignorenulls=True).over(running).alias(f"__run_{c}") for c in columns],
        *[F.last(good(c), ignorenulls=True).over(whole).alias(f"__end_{c}") for c in columns],
    )
    per_bucket = windowed.groupBy(entity, bucket).agg(*[F.first(f"__end_{c}").alias(f"__end_{c}") for c in columns])
    earlier = Window.partitionBy(entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        entity, bucket, *[F.last(f"__end_{c}", ignorenulls=True).over(earlier).alias(f"__carry_{c}") for c in columns])
    filled = windowed.drop(*[f"__end_{c}" for c in columns]).join(carry, [entity, bucket], "left")
    for c in columns:
        filled = filled.withColumn(
            c, F.when(F.col(c) == F.lit(sentinel), F.coalesce(F.col(f"__run_{c}"), F.col(f"__carry_{c}")))
            .otherwise(F.col(c)))
    return filled.drop(bucket, *[f"__carry_{c}" for c in columns], *[f"__run_{c}" for c in columns])
