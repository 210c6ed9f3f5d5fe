"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json


def norm(v):
    """A comparable form: JSON text parsed, instants in UTC, numbers rounded, rows as dicts."""
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return norm(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected, limit: int = 3) -> None:
    a, b = bag(actual), bag(expected)
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    assert a == b, f"only in result: {only_a}; only expected: {only_b}"
