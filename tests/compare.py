"""Helpers that compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    """A comparable, hashable form of one cell."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    left, right = as_multiset(spark_rows), as_multiset(reference_rows)
    if left == right:
        return ""
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (
        f"spark {sum(left.values())} rows, reference {sum(right.values())} rows; "
        f"only in spark: {only_left}; only in reference: {only_right}"
    )
