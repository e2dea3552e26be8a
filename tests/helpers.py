"""Comparison of Spark results with DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str, label: str = "") -> None:
    got = normalized(df.collect())
    want = normalized(con.execute(sql).fetchall())
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        raise AssertionError(
            f"{label}: spark {sum(got.values())} rows, reference {sum(want.values())} rows; "
            f"only in spark {extra}; only in reference {missing}"
        )
