"""Comparison helpers for the tests: results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 2))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int,)):
        return (2, v)
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (5, str(type(v)), v)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, context: str = ""):
    a = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), (
            f"{context}: row {i} differs:\n  got      {x}\n  expected {y}"
        )


def assert_matches_sql(df, con, sql: str, context: str = ""):
    cols = con.execute(sql).description
    names = [c[0] for c in cols]
    assert list(df.columns) == names, f"{context}: columns {df.columns} != {names}"
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), context)
