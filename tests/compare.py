"""Helpers to compare a Spark result with a pandas or DuckDB reference."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "datasets", "panel_rows", "uploads", "role_overrides", "chat_messages",
    "assistant_replies", "api_requests", "api_clients",
)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def mismatches(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> list[str]:
    """Human-readable differences between two results keyed by ``keys``."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: got {len(got)}, want {len(want)}")
    g = got.copy()
    w = want.copy()
    for df in (g, w):
        for c in df.columns:
            col = df[c]
            if col.dtype == object and len(col.dropna()) and isinstance(col.dropna().iloc[0], datetime.date):
                df[c] = pd.to_datetime(col)
            if pd.api.types.is_datetime64_any_dtype(df[c]) and getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
    m = g.merge(w, on=keys, how="outer", suffixes=("", "__want"), indicator=True)
    missing = (m["_merge"] != "both").sum()
    if missing:
        problems.append(f"{missing} keys present on one side only: {m.loc[m['_merge'] != 'both', keys + ['_merge']].head(3).to_dict('records')}")
    both = m[m["_merge"] == "both"]
    for c in [c for c in want.columns if c not in keys]:
        a, b = both[c], both[c + "__want"]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            a, b = a.astype(float), b.astype(float)
            ok = np.isclose(a, b, rtol=tol, atol=tol) | (a.isna() & b.isna())
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            a = pd.to_datetime(a).dt.tz_localize(None) if getattr(pd.to_datetime(a).dt, "tz", None) else pd.to_datetime(a)
            b = pd.to_datetime(b).dt.tz_localize(None) if getattr(pd.to_datetime(b).dt, "tz", None) else pd.to_datetime(b)
            ok = (a == b) | (a.isna() & b.isna())
        else:
            aa, bb = a.map(_norm), b.map(_norm)
            ok = pd.Series([x == y or (x is None and y is None) or (isinstance(x, float) and isinstance(y, float) and np.isnan(x) and np.isnan(y)) for x, y in zip(aa, bb)], index=a.index)
        if (~ok).sum():
            problems.append(f"{c}: {(~ok).sum()} values differ, e.g. {both.loc[~ok, keys + [c, c + '__want']].head(2).to_dict('records')}")
    return problems
