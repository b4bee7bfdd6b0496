"""Linear interpolation of bad values between near good ones, without one task per station.

Only values within ``reach`` of a row can serve it.  Rows are therefore treated day by day, and rows near
midnight are copied to the neighbouring day as well, so a station with very many readings spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustcast.functions.timeparse import epoch_ntz


def interpolate(df: DataFrame, entity: str, time: str, good: dict[str, Column], reach_hours: int = 3) -> DataFrame:
    """Replaces values of the columns in ``good`` where their condition isn't true, and adds ``repaired``, the
    number of values replaced by a number.

    A replaced value lies on the straight line between the nearest earlier and later good value of its
    column and entity.  It becomes null if one is lacking or they lie more than ``reach_hours`` (at most 24)
    apart.  Times are unique within an entity; the columns become doubles.
    """
    at = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col(time))
    shifted = [F.to_date(F.timestamp_add("HOUR", F.lit(hours), F.col(time))) for hours in (0, -reach_hours, reach_hours)]
    rows = df.select("*", at.alias("__at"), *[F.when(ok, F.struct(at.alias("at"), F.col(c).cast("double").alias("value"))).alias(f"__{c}")
                                              for c, ok in good.items()])
    rows = rows.withColumn("__day", F.explode(F.array_distinct(F.array(*shifted))))
    day = Window.partitionBy(entity, "__day").rowsBetween(Window.unboundedPreceding, 0)
    for side, order in (("before", F.col(time).asc()), ("after", F.col(time).desc())):
        rows = rows.select("*", *[F.last(f"__{c}", ignorenulls=True).over(day.orderBy(order)).alias(f"__{side}_{c}") for c in good])
    rows = rows.where(F.col("__day") == F.to_date(time))

    def value(c: str) -> Column:
        a, b = F.col(f"__before_{c}"), F.col(f"__after_{c}")
        share = F.try_divide(F.col("__at") - a["at"], b["at"] - a["at"])
        line = a["value"] + (b["value"] - a["value"]) * share
        inside = F.greatest(F.least(a["value"], b["value"]), F.least(F.greatest(a["value"], b["value"]), line))  # despite rounding
        near = b["at"] - a["at"] <= reach_hours * 3_600_000_000
        return F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.value")).when(near, inside)

    out = rows.select(*[value(c).alias(c) if c in good else F.col(c) for c in df.columns], *[f"__{c}" for c in good])
    repaired = sum(F.when(F.col(f"__{c}").isNull() & F.col(c).isNotNull(), 1).otherwise(0) for c in good)
    return out.withColumn("repaired", repaired.cast("int")).drop(*[f"__{c}" for c in good])
