"""Shared test helpers: DuckDB reference runs and frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "readings", "messages", "point_writes", "csv_lines",
    "scaler_params", "linear_weights", "tree_nodes", "model_meta",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names, coerce_float=False)


def _cell(v):
    """One value in a comparable plain form: None, int, float (NaN kept), str, tuple."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _prep(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df[cols].astype(object).itertuples(index=False)]


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Spark result equals the expected frame as a set of rows keyed by ``key``."""
    rows = spark_df.collect()
    got = pd.DataFrame.from_records([tuple(r) for r in rows], columns=spark_df.columns, coerce_float=False)
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols), (sorted(got.columns), sorted(cols))
    g = {(_key(r[: len(key)])): r for r in _prep(got, key + [c for c in cols if c not in key])}
    e = {(_key(r[: len(key)])): r for r in _prep(expected, key + [c for c in cols if c not in key])}
    assert len(got) == len(expected), (len(got), len(expected))
    assert set(g) == set(e), (sorted(set(g) - set(e))[:5], sorted(set(e) - set(g))[:5])
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(key + [c for c in cols if c not in key], gr, er):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
