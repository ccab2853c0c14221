"""Helpers shared by the tests: table folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["songs", "interactions", "users", "user_factors", "item_factors", "requests",
               "completions", "feedback", "signups", "dictionary"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, columns: list[str] | None = None):
    """Both results hold the same multiset of rows (floats compared to 6 decimals)."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(duck_pdf, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs oracle {y}"
