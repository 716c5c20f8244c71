"""Comparing result rows from Spark and DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def norm_rows(rows, columns):
    out = [tuple(norm_value(r[c]) for c in columns) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return norm_rows([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return norm_rows(recs, columns)


def assert_same_rows(got, want, label=""):
    if got == want:
        return
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:5]
    only_want = [r for r in want if r not in gs][:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n"
                         f"only in result: {only_got}\nonly expected: {only_want}")
