"""Comparison helpers shared by the tests."""

import datetime
import math


def norm(value, digits=9):
    """A hashable, rounding-tolerant form of a collected value."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return value.timestamp()
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
