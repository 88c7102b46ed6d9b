"""Order-insensitive comparison of query results with tolerance for floating-point rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

SIGNIFICANT = 9


def norm(v):
    """A comparable form of one value: floats rounded, NaN and infinities as text."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return norm(float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{SIGNIFICANT}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]):
    """Equal column names (in order) and equal multisets of normalised rows."""
    a_names, a_rows = actual
    e_names, e_rows = expected
    assert list(a_names) == list(e_names), f"columns differ: {a_names} vs {e_names}"
    a, e = normalise(a_rows), normalise(e_rows)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  actual   {x}\n  expected {y}"
