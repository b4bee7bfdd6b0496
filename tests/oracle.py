"""DuckDB runner and frame comparison used by the oracle tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stations", "sites", "weather_readings", "station_windows", "archive_rows", "lab_responses", "dust_samples"]


def duck(folder, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _prepare(frame: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        out[c] = pd.Series([_norm(v) for v in out[c].tolist()], index=out.index, dtype=object)
    return out.sort_values(key, na_position="first", key=lambda s: s.map(lambda v: (v is not None, v))).reset_index(drop=True)


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> list:
    """Rows or cells that differ, after sorting both frames on ``key``; doubles within ``rel``."""
    cols = list(actual.columns)
    if len(actual) != len(expected):
        return [("row count", len(actual), len(expected))]
    a = _prepare(actual, key)
    e = _prepare(expected[cols], key)
    bad = []
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (float, int, np.floating, np.integer)) and isinstance(y, (float, int, np.floating, np.integer)):
                ok = abs(float(x) - float(y)) <= rel * max(1.0, abs(float(x)), abs(float(y)))
            else:
                ok = x == y
            if not ok:
                bad.append((c, i, x, y))
                if len(bad) > 5:
                    return bad
    return bad
