"""Row-set comparison between Spark results and reference results."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def normalize(value, digits: int = 6):
    """A hashable, order-independent form of a value (floats rounded)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist(), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def row_key(row, digits: int = 6):
    return tuple(normalize(v, digits) for v in row)


def _sort_key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, ref_rows, digits: int = 6, tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two row lists compared as multisets; [] when equal."""
    a = sorted((row_key(r, digits) for r in spark_rows), key=_sort_key)
    b = sorted((row_key(r, digits) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"] + _show(a, b, limit)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y, tol)]
    return [f"{x} != {y}" for x, y in bad[:limit]]


def _show(a, b, limit):
    sa, sb = set(a), set(b)
    return ([f"only in spark: {x}" for x in list(sa - sb)[:limit]]
            + [f"only in reference: {x}" for x in list(sb - sa)[:limit]])
