"""The exceedance label: a sample reaches the PM10 limit when its value is at least 150 µg/m³."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PM10_LIMIT = 150.0
FEATURES = ["temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]


def threshold_label(value: Column | str = "valor", limit: float = PM10_LIMIT) -> Column:
    """1 when ``value >= limit``; 0 otherwise, including null and NaN (Spark orders NaN above
    every number, so NaN is excluded explicitly)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when((v >= F.lit(limit)) & ~F.isnan(v), F.lit(1)).otherwise(F.lit(0)).cast("int")


TARGET_SQL = "CAST(CASE WHEN valor >= 150 AND NOT isnan(valor) THEN 1 ELSE 0 END AS INTEGER)"
