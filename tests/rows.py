"""Builders for small traffic tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from apmeter.schema import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA

_DEC = {"time_spent", "traffic_in", "traffic_out", "payment", "price_in", "price_out"}


def record(**fields):
    """One traffic row; unnamed fields are NULL, numbers become decimals."""
    row = {c: None for c in TRAFFIC_COLUMNS}
    row["received_at"] = dt.datetime(2026, 3, 1)
    for k, v in fields.items():
        if k in _DEC and v is not None:
            v = Decimal(str(v))
        if k in ("latitude", "longitude") and v is not None:
            v = float(v)
        row[k] = v
    return tuple(row[c] for c in TRAFFIC_COLUMNS)


def traffic(spark, rows):
    numbered = []
    for i, r in enumerate(rows):
        r = list(r)
        if r[0] is None:
            r[0] = i + 1
        numbered.append(tuple(r))
    return spark.createDataFrame(numbered, TRAFFIC_SCHEMA)


def day(y, m, d, h=0):
    return dt.datetime(y, m, d, h)
