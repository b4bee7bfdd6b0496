"""Keep one row per key: the latest version by an ordering tuple.

Written as a grouped ``max_by`` over a struct rather than a ``row_number`` window: the
aggregate is declarative, so Spark combines map-side before the shuffle and never has to sort a
whole key group, and a hot key costs one partial buffer per task instead of one huge window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, all columns kept in
    their original order.  Rows tied on the whole ordering tuple must be equal."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, ordering).alias("__row"))
        .select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in values])
        .select(*df.columns)
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Readings re-fetched for the same station and wall time keep the latest load
    (``ingested_at``), then the highest ``reading_id``."""
    return latest_per_key(readings, ["station_id", "date_time"], ["ingested_at", "reading_id"])


def current_samples(samples: DataFrame) -> DataFrame:
    """One row per lab sample: the latest ``loaded_at`` wins, so later loads and corrections
    replace earlier ones."""
    return latest_per_key(samples, ["sample_id"], ["loaded_at"])


# DuckDB forms of the same two reductions, for oracle queries.
DEDUP_READINGS_SQL = """
SELECT * FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY station_id, date_time
                           ORDER BY ingested_at DESC, reading_id DESC) = 1
"""

CURRENT_SAMPLES_SQL = """
SELECT * FROM dust_samples
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1
"""
