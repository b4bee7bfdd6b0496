"""Parsing of the archive's date and clock texts and conversions between epoch seconds and
station wall time.

Everything here is arithmetic on dates, so the result never depends on the session time zone:
a wall time is a ``TIMESTAMP_NTZ`` and zone changes go through ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """Midnight of 1970-01-01 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
EPOCH_MILLIS = r"^-?\d{9,}$"
DAY_FIRST_2 = r"^\d{1,2}/\d{1,2}/\d{2}$"
DAY_FIRST_4 = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_archive_date(text: Column | str) -> Column:
    """ISO ``yyyy-mm-dd``, epoch milliseconds (as a UTC date) or day-first ``d/m/yy`` (year 20yy)
    or ``d/m/yyyy``; anything else, such as a header cell, gives null."""
    t = F.trim(_c(text))
    millis = t.try_cast("long")
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(EPOCH_MILLIS), F.date_add(F.lit("1970-01-01").cast("date"),
                                                 F.floor(millis / F.lit(86_400_000)).cast("int")))
        .when(t.rlike(DAY_FIRST_2), F.try_to_date(t, "d/M/yy"))
        .when(t.rlike(DAY_FIRST_4), F.try_to_date(t, "d/M/yyyy"))
    )


# accepted spellings of the AM / PM marker
MARKERS = ["a", "p", "A", "P", "am", "pm", "AM", "PM", "a.m.", "p.m.", "A.M.", "P.M."]


def clock_minutes(text: Column | str) -> Column:
    """Minutes after midnight of a 12-hour clock text such as ``1:05 p`` or ``12:30 a``
    (``am``/``pm`` also accepted); anything else gives null.  One split per row instead of
    several regular-expression extractions."""
    # lower() is slow on every row in Spark 4, so both letter cases are matched instead
    parts = F.split(F.trim(_c(text)), "[: ]+")
    hour = F.try_element_at(parts, F.lit(1)).try_cast("int")
    minute_text = F.try_element_at(parts, F.lit(2))
    minute = minute_text.try_cast("int")
    marker = F.try_element_at(parts, F.lit(3))
    valid = ((F.size(parts) == 3) & hour.between(1, 12) & minute.between(0, 59) & (F.length(minute_text) == 2)
             & marker.isin(*MARKERS))
    pm = F.substring(marker, 1, 1).isin("p", "P")
    h24 = F.pmod(hour, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(valid, h24 * 60 + minute)


def combine_date_clock(day: Column, minutes: Column) -> Column:
    """Wall-clock timestamp of ``day`` plus ``minutes``."""
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def epoch_to_wall(epoch_seconds: Column | str, tz: Column | str) -> Column:
    """Wall-clock time in zone ``tz`` of an instant given in epoch seconds."""
    utc = F.timestamp_add("SECOND", _c(epoch_seconds), epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), _c(tz), utc)


def wall_to_epoch(wall: Column | str, tz: Column | str) -> Column:
    """Epoch seconds of a wall-clock time read in zone ``tz``."""
    utc = F.convert_timezone(_c(tz), F.lit("UTC"), _c(wall))
    return F.timestamp_diff("SECOND", epoch_ntz(), utc)


def day_epoch_bounds(day: Column | str, tz: Column | str) -> tuple[Column, Column]:
    """Epoch seconds of local midnight of ``day`` in ``tz`` and the end of its 86,400-second window."""
    start = wall_to_epoch(_c(day).cast("timestamp_ntz"), tz)
    return start, start + F.lit(86_400)
