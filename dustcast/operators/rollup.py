"""Daily weather per station: the features the dust model is trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustcast.operators.dedup import DEDUP_READINGS_SQL, latest_per_key

DAILY_COLUMNS = ["station_id", "day", "temp_out", "hum_out", "rainfall_mm", "wind_speed_avg",
                 "wind_speed_hi", "n_readings"]


def daily_rollup(readings: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per station and calendar day of the wall time: mean temperature, humidity and wind,
    total rain, highest gust (each over non-null values, null when there are none; a day of
    only null rain stays null rather than 0) and the number of readings.

    Readings are shuffled once, by station and day: versions of a reading lie in the same day, so neither
    the deduplication nor the means move them again, nor does a join on station and day.
    """
    measures = ["temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]
    rows = readings.withColumn("day", F.to_date("date_time"))
    if deduplicate:  # only what the deduplication and the means need is read
        rows = rows.select("station_id", "day", "date_time", *measures, "ingested_at", "reading_id").repartition("station_id", "day")
        rows = latest_per_key(rows, ["station_id", "day", "date_time"], ["ingested_at", "reading_id"])
    return (
        rows.groupBy("station_id", "day")
        .agg(
            F.avg("temp_out").alias("temp_out"),
            F.avg("hum_out").alias("hum_out"),
            F.sum("rainfall_mm").alias("rainfall_mm"),
            F.avg("wind_speed_avg").alias("wind_speed_avg"),
            F.max("wind_speed_hi").alias("wind_speed_hi"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


DAILY_ROLLUP_SQL = f"""
WITH r AS ({DEDUP_READINGS_SQL})
SELECT station_id, CAST(date_time AS DATE) AS day,
       avg(temp_out) AS temp_out, avg(hum_out) AS hum_out, sum(rainfall_mm) AS rainfall_mm,
       avg(wind_speed_avg) AS wind_speed_avg, max(wind_speed_hi) AS wind_speed_hi,
       count(*) AS n_readings
FROM r GROUP BY 1, 2
"""
