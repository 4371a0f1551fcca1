"""Helpers shared by the tests: table folders, DuckDB views, frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["log_messages", "state_store", "kv_writes", "contacts", "client_reviews"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _normalize(df)
    return [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), repr(v) if v is not None else "") for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    """Assert equal columns and equal rows as a multiset (or in order)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (int, float)):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (i, ra, re_)
            else:
                assert va == ve, (i, ra, re_)
