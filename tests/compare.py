"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else (f"{v:.9e}" if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    index = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in index) for row in data]


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    cols, left = rows_of_spark(spark_df)
    right = rows_of_duck(con, sql, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_tol), f"rows differ:\n spark {a}\n sql   {b}\n cols {cols}"
    return len(left)
