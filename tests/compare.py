"""Helpers to compare Spark results with expected results as multisets of rows."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(rel):
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def same_multiset(a, b):
    key = repr
    return sorted(a, key=key) == sorted(b, key=key)
