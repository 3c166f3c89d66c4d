"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _equal(a, b):
    """Equality, but for the last digits of large floating-point numbers."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-13)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()], key=_key)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted([tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()], key=_key)


def assert_same(df, con, sql, exclude=()):
    columns = [c for c in df.columns if c not in exclude]
    cur = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    duck_columns = [d[0] for d in cur.description]
    assert columns == [c for c in duck_columns if c not in exclude], (columns, duck_columns)
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if not all(map(_equal, g, w))]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"
