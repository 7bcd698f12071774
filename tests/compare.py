"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("weather_obs", "town_population", "weather_csv_lines", "weather_deliveries")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date().isoformat() if hasattr(v, "date") else str(v)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _cell(v):
    """One value in a comparable form: NULL-like values become None, dates ISO text."""
    if isinstance(v, (list, tuple)):
        return v
    if not isinstance(v, str) and pd.isna(v):
        return None
    return _norm(v)


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_cell(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, v)
        for v in row
    )


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two frames hold the same multiset of rows, else a short description."""
    columns = list(expected.columns)
    if list(actual.columns) != columns:
        return f"columns differ: {list(actual.columns)} vs {columns}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(_rows(actual, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            if x is None or y is None:
                if not (x is None and y is None):
                    return f"row {i} column {c}: {x!r} vs {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} column {c}: {x!r} vs {y!r}"
            elif x != y:
                return f"row {i} column {c}: {x!r} vs {y!r}"
    return None
