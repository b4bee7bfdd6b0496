"""Reading numbers from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column) -> Column:
    """The number that ``text`` states, spaces around it aside; other text or null gives null.

    A cast alone also takes Java's suffixes and names: ``5d`` would become 5, ``NaN`` not a number.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))
