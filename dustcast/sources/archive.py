"""Station archive exports: every cell arrives as text.

``.json`` exports give dates as ISO text or epoch milliseconds; tab-separated ``.txt`` exports
give day-first ``d/m/yy`` dates and carry two header rows per file.  Times are a 12-hour clock
(``1:05 p``).  A measure of ``---`` means missing: by default it takes the previous reading's
value (the behaviour of the original loader), or it can be left null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.functions.numbers import number
from dustcast.functions.timeparse import clock_minutes, combine_date_clock, parse_archive_date
from dustcast.operators.fill import SENTINEL, forward_fill_sentinels
from dustcast.operators.ids import consecutive_ids

API_CUTOFF = dt.date(2022, 11, 13)
TEXT_MEASURES = ["out", "hum", "rain", "speed", "speed_1"]
READING_COLUMNS = ["station_id", "date_time", "temp_out", "hum_out", "rainfall_mm", "wind_speed_avg", "wind_speed_hi"]


def with_timestamps(rows: DataFrame) -> DataFrame:
    """Data rows only (the date parses), with ``date_time`` and the row index as a number."""
    return with_clock(rows.withColumn("row_num", F.trim("row_idx").try_cast("long")))


def with_clock(rows: DataFrame) -> DataFrame:
    """Rows whose date parses, with their wall time as ``date_time``."""
    day = parse_archive_date("date_raw")
    return (
        rows.withColumn("__day", day)
        .where(F.col("__day").isNotNull())
        .withColumn("date_time", combine_date_clock(F.col("__day"), clock_minutes("time_raw")))
        .drop("__day")
    )


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """One row per data row, repeats included: station, file, row index and wall time."""
    return with_timestamps(rows).select("station_id", "file_name", "row_idx", "date_time")


def row_order(rows: DataFrame) -> DataFrame:
    """Each file's distinct data rows numbered 1.. by row index read as a number."""
    data = with_timestamps(rows).select("file_name", "row_idx", "row_num", "station_id").dropDuplicates(
        ["file_name", "row_idx"])
    ranked = consecutive_ids(data, ["row_num", "row_idx"], id_col="position", groups=["file_name"])
    return ranked.select("file_name", "row_idx", "position", "station_id")


def clean(rows: DataFrame, cutoff: dt.date = API_CUTOFF, missing: str = "ffill") -> DataFrame:
    """Typed readings from archive rows before ``cutoff``.

    ``missing='ffill'`` fills ``---`` from the nearest earlier reading of the station (in time,
    then row-index order), ``missing='null'`` leaves it null.
    """
    return typed(with_timestamps(rows.dropDuplicates(["file_name", "row_idx"])), cutoff, missing).select(*READING_COLUMNS)


def typed(data: DataFrame, cutoff: dt.date, missing: str) -> DataFrame:
    """Measures of timestamped rows before ``cutoff`` as numbers; ``row_num`` orders rows of one time."""
    data = data.where((F.to_date("date_time") < F.lit(cutoff)) & F.col("date_time").isNotNull())
    if missing == "ffill":
        data = forward_fill_sentinels(data, "station_id", "date_time", "row_num", TEXT_MEASURES)
    elif missing != "null":
        raise ValueError(f"missing must be 'ffill' or 'null', not {missing!r}")
    cell = {c: F.when(F.col(c) != F.lit(SENTINEL), F.col(c)) for c in TEXT_MEASURES}
    return data.select(
        "station_id", "file_name", "date_time",
        number(cell["out"]).alias("temp_out"),
        number(cell["hum"]).try_cast("int").alias("hum_out"),
        number(cell["rain"]).alias("rainfall_mm"),
        number(cell["speed"]).try_cast("int").alias("wind_speed_avg"),
        number(cell["speed_1"]).try_cast("int").alias("wind_speed_hi"),
    )


def read_text_exports(spark: SparkSession, path: str) -> DataFrame:
    """Lines of tab-separated exports stored as ``station_id=<id>/file_name=<name>/<any>.txt``.

    ``row_num`` puts a file's lines in order.  It is made of the place of the split in the file and
    the place of the line in the split, so a long file is still read by several tasks.
    """
    lines = spark.read.schema("value string, station_id long, file_name string").text(path)
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    cells = F.split("value", "\t")
    return lines.select("station_id", "file_name", place.alias("row_num"), *[
        F.get(cells, F.lit(i)).alias(c) for i, c in enumerate(["date_raw", "time_raw", *TEXT_MEASURES])])


def load_text_exports(spark: SparkSession, path: str, cutoff: dt.date = API_CUTOFF) -> DataFrame:
    """Typed readings before ``cutoff`` from tab-separated exports, ``---`` filled from the station's
    previous reading.  The two header lines of a file have no date and drop out."""
    return typed(with_clock(read_text_exports(spark, path)), cutoff, "ffill").select(
        "station_id", "file_name", *READING_COLUMNS[1:])
