"""Order-insensitive comparison of query results, with tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None or isinstance(v, (bool, str, bytes)):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(f"{x:.4g}" if isinstance(x, float) else x for x in row))


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def spark_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns), df.columns


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    return rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g} != {w}"
