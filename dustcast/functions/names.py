"""Site-name normalisation.

Lab results and the sample table spell a site's name with varying case, outer and doubled
spaces and sometimes the Unicode hyphen U+2010 instead of '-'.  Matching on the normalised form
ties every spelling to the one canonical site.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_HYPHEN = "‐"


def normalize_site(name: Column | str) -> Column:
    """Trim, collapse inner runs of spaces to one, map U+2010 to '-', upper-case."""
    c = F.col(name) if isinstance(name, str) else name
    c = F.replace(c, F.lit(UNICODE_HYPHEN), F.lit("-"))
    return F.upper(F.regexp_replace(F.trim(c), " +", " "))


# The same normalisation in DuckDB SQL, for oracle queries; ``{c}`` is the column.
NORMALIZE_SITE_SQL = "upper(regexp_replace(trim(replace({c}, '‐', '-')), ' +', ' ', 'g'))"
