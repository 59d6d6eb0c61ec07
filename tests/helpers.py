"""Row comparison between Spark results and reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-7
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.5g}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        if isinstance(v, (dt.date, dt.datetime)):
            return (3, v.isoformat())
        return (4, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff_rows(actual: list[tuple], expected: list[tuple]) -> str | None:
    """None when both row multisets agree within float tolerance."""
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}; first actual {a[:3]}; first expected {e[:3]}"
    for x, y in zip(a, e):
        if not _close(x, y):
            return f"row differs: {x} != {y}"
    return None


def assert_matches_sql(df, con, sql: str) -> None:
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    problem = diff_rows(rows_of(df), expected)
    assert problem is None, problem
