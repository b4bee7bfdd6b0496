"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from dustcast.functions.labels import threshold_label
from dustcast.functions.names import normalize_site

__all__ = ["normalize_site", "threshold_label"]
