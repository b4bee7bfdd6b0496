"""Statistics as single-pass aggregates.

Correlations and least-squares lines use Spark's co-moment aggregates (``regr_sxx``,
``regr_syy``, ``regr_sxy``, ``regr_count``), which are numerically stable, merge across
partitions and skip a pair when either side is null.  NaN is turned into null first, and every
ratio goes through ``try_divide`` so a constant column yields null instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: str) -> Column:
    """The column with NaN read as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))


def pearson_pairs(df: DataFrame, xs: Sequence[str], ys: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Pearson r and pair count for every (x, y), optionally per group, in one aggregation.

    Output columns: ``*groups, x, y, r, n``.  ``r`` is null when fewer than two complete pairs
    exist or either side is constant over them.
    """
    pairs = [(x, y) for x in xs for y in ys]
    # (x, y) and (y, x) share their co-moments: aggregate each unordered pair once
    index: dict[frozenset, int] = {}
    for x, y in pairs:
        index.setdefault(frozenset((x, y)), len(index))
    unique = {}
    for x, y in pairs:
        unique.setdefault(index[frozenset((x, y))], (x, y))
    aggs = []
    for i, (x, y) in unique.items():
        fy, fx = finite(y), finite(x)
        aggs += [
            F.regr_count(fy, fx).alias(f"n{i}"),
            F.regr_sxy(fy, fx).alias(f"sxy{i}"),
            F.regr_sxx(fy, fx).alias(f"sxx{i}"),
            F.regr_syy(fy, fx).alias(f"syy{i}"),
        ]
    wide = df.groupBy(*groups).agg(*aggs)
    rows = []
    for x, y in pairs:
        i = index[frozenset((x, y))]
        r = F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
                   F.lit(1.0) if x == y else F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r"),
                             F.col(f"n{i}").cast("long").alias("n")))
    return wide.select(*groups, F.inline(F.array(*rows)))


def least_squares(df: DataFrame, y: str, xs: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` for each x, optionally per
    group.  Output: ``*groups, feature, n, slope, intercept, r2``."""
    aggs = []
    for i, x in enumerate(xs):
        fy, fx = finite(y), finite(x)
        aggs += [
            F.regr_count(fy, fx).alias(f"n{i}"),
            F.regr_sxy(fy, fx).alias(f"sxy{i}"),
            F.regr_sxx(fy, fx).alias(f"sxx{i}"),
            F.regr_syy(fy, fx).alias(f"syy{i}"),
            F.regr_avgx(fy, fx).alias(f"ax{i}"),
            F.regr_avgy(fy, fx).alias(f"ay{i}"),
        ]
    wide = df.groupBy(*groups).agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        fit = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0)
        slope = F.when(fit, F.try_divide(F.col(f"sxy{i}"), F.col(f"sxx{i}")))
        intercept = F.col(f"ay{i}") - slope * F.col(f"ax{i}")
        r2 = F.when(fit & (F.col(f"syy{i}") > 0),
                    F.try_divide(F.col(f"sxy{i}") * F.col(f"sxy{i}"), F.col(f"sxx{i}") * F.col(f"syy{i}")))
        rows.append(F.struct(F.lit(x).alias("feature"), F.col(f"n{i}").cast("long").alias("n"),
                             slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")))
    return wide.select(*groups, F.inline(F.array(*rows)))


def equal_width_bin(c: str, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin 1..bins of ``c`` over [lo, hi] in equal widths; the maximum falls in the last bin;
    null for a null value or a constant column."""
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("int")
    raw = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)) + 1
    # least() skips nulls, so a null value must be kept null explicitly
    return F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c)), F.least(raw, F.lit(bins))).cast("int")


def joint_histograms(df: DataFrame, features: Sequence[str], hue: str, bins: int = 10) -> DataFrame:
    """Counts per ordered pair of distinct features, hue value and pair of equal-width bins.

    Bin edges come from one small aggregate (two numbers per feature).  Rows are first reduced
    to counts per hue and bin tuple, so the pair expansion runs over that compact table.
    """
    bounds = df.agg(*[F.min(finite(c)).alias(f"lo_{c}") for c in features],
                    *[F.max(finite(c)).alias(f"hi_{c}") for c in features]).first()
    binned = df.select(F.col(hue), *[equal_width_bin(c, bounds[f"lo_{c}"], bounds[f"hi_{c}"], bins).alias(c)
                                      for c in features])
    cells = binned.groupBy(hue, *features).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
             for x in features for y in features if x != y]
    return (
        cells.select(hue, "n", F.inline(F.array(*pairs)))
        .groupBy("x", "y", hue, "x_bin", "y_bin")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: Spark type name, non-null count and row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("rows"))
            for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*rows)))
