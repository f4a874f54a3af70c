"""Row-set comparison of a Spark result with a DuckDB result, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

SIG = 9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.{SIG - 3}e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, label=""):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{label}: width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            col = columns[j] if columns else j
            assert _close(x, y), f"{label}: row {i} column {col}: {x!r} != {y!r}\n  got {a}\n  want {b}"
