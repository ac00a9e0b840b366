"""Order-insensitive comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 4)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False, label=""):
    """Compare two row lists as multisets (or in order), floats within tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        if not all(_same(p, q, rel, abs_tol) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: row {i} differs: {x} != {y}")


def assert_matches_sql(spark_df, duck, sql, rel=1e-9, abs_tol=1e-9, ordered=False, label=""):
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        f"{label}: columns {spark_df.columns} vs {cols}"
    )
    assert_rows_match(rows_of(spark_df), expected, rel, abs_tol, ordered, label)
