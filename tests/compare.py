"""Helpers that compare a Spark DataFrame with a DuckDB specification query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["telemetry_readings", "race_sessions", "circuits", "cars", "battle_requests",
          "raw_files", "test_day_readings"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, key: list[str]) -> list[tuple]:
    cols = list(df.columns)
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    kidx = [cols.index(k) for k in key]
    out.sort(key=lambda r: tuple((r[i] is None, r[i]) for i in kidx))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, con, sql: str, key: list[str], tol: float = 1e-9):
    expected = con.execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a_rows, e_rows = rows(actual, key), rows(expected, key)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    cols = list(actual.columns)
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, tol), (c, ra, re_)
    return len(a_rows)
