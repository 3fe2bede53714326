"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Row


def normalize(value, digits: int = 10):
    """A comparable form of a value from Spark or DuckDB.

    Doubles keep ``digits`` significant digits, which orders rows that
    differ only by summation order identically; :func:`same_rows` then
    compares the doubles themselves.
    """
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((normalize(k, digits), normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        if not math.isfinite(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def _exact(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((_exact(k), _exact(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_exact(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or close(a, b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left, right) -> bool:
    """Whether two row collections are equal as multisets, doubles within 1e-9."""
    if len(left) != len(right):
        return False

    def order(row):
        return repr(normalize(row))

    a = sorted((_exact(tuple(r)) for r in left), key=order)
    b = sorted((_exact(tuple(r)) for r in right), key=order)
    return all(_same(x, y) for x, y in zip(a, b))


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def rows_of(df) -> list:
    return sorted(tuple(r) for r in df.collect())
