"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> int:
    """Assert equal column names and equal rows (order ignored); returns the row count."""
    ours = spark_df.collect()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    theirs = cur.fetchall()
    assert list(spark_df.columns) == names, f"{label}: columns {spark_df.columns} != {names}"
    a, b = normalise(ours), normalise(theirs)
    if a != b:
        only_ours = list((a - b).elements())[:5]
        only_theirs = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(ours)} rows vs {len(theirs)}; only in Spark {only_ours}; only in SQL {only_theirs}"
        )
    return len(ours)
