"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if value is pd.NaT:
        return None
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows(df: pd.DataFrame, columns, digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 9, columns=None) -> None:
    """Same columns (in order) and the same multiset of rows, floats rounded."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, b = rows(got, columns, digits), rows(duck_df, columns, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n  sql  {y}"
