"""Order-insensitive comparison of result rows, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def diff(expected, actual, limit: int = 5) -> str:
    e, a = rows_of(expected), rows_of(actual)
    if e == a:
        return ""
    from collections import Counter
    ce, ca = Counter(e), Counter(a)
    missing = list((ce - ca).elements())[:limit]
    extra = list((ca - ce).elements())[:limit]
    return f"{len(e)} expected vs {len(a)} actual rows\nmissing: {missing}\nextra: {extra}"
