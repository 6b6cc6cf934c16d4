"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("taxi_trips", "taxi_zones", "area_points", "area_boxes", "job_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project's tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s) or (
            s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (dt.date, dt.datetime))
        ):
            stamps = pd.to_datetime(s)
            out[c] = stamps.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(stamps.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            out[c] = s.astype("Int64")
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Equal column names and equal rows as multisets (floats within ``rel``)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _normalise(got), _normalise(want)
    floats = [c for c in g.columns if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c])]
    others = [c for c in g.columns if c not in floats]
    if not ordered:
        keys = others + floats
        g = g.assign(**{f"_r_{c}": g[c].astype(float).round(6) for c in floats})
        w = w.assign(**{f"_r_{c}": w[c].astype(float).round(6) for c in floats})
        sort_keys = others + [f"_r_{c}" for c in floats]
        if sort_keys:
            g = g.sort_values(sort_keys, na_position="last", kind="mergesort")
            w = w.sort_values(sort_keys, na_position="last", kind="mergesort")
        g, w = g[keys], w[keys]
    g, w = g.reset_index(drop=True), w.reset_index(drop=True)
    for c in others:
        gv, wv = g[c].astype(object).where(g[c].notna(), None), w[c].astype(object).where(w[c].notna(), None)
        bad = [i for i, (a, b) in enumerate(zip(gv, wv)) if a != b and not (a is None and b is None)]
        assert not bad, f"column {c} differs at rows {bad[:5]}: {[gv[i] for i in bad[:5]]} vs {[wv[i] for i in bad[:5]]}"
    for c in floats:
        a, b = g[c].astype(float).to_numpy(), w[c].astype(float).to_numpy()
        ok = np.isclose(a, b, rtol=rel, atol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {a[~ok][:5]} vs {b[~ok][:5]}"
