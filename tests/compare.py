"""Multiset comparison of a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, round(f, 6))
    if isinstance(v, dt.datetime):
        return (4, v.strftime("%Y-%m-%d %H:%M:%S"))
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a[1] == b[1]


def same_rows(spark_rows, other_rows, columns=None):
    """Return (ok, message) comparing two row multisets."""
    left = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    right = sorted(tuple(_norm(v) for v in r) for r in other_rows)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs ({columns}):\n  spark  {a}\n  duckdb {b}"
    return True, ""
