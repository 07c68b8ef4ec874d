"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("traffic_records", "traffic_landing", "access_points", "user_directory", "tariffs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, float_tol: float = 1e-3) -> int:
    """Compare as multisets; floats within ``float_tol`` after aligning by the other columns."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    float_idx = {i for r in s_rows + d_rows for i, v in enumerate(r) if isinstance(v, float)}

    def strip(r):
        return tuple(None if i in float_idx else v for i, v in enumerate(r))

    s_sorted = sorted(s_rows, key=lambda r: (_key(strip(r)), _key(r)))
    d_sorted = sorted(d_rows, key=lambda r: (_key(strip(r)), _key(r)))
    for a, b in zip(s_sorted, d_sorted):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in float_idx and isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (s_cols[i], a, b)
            else:
                assert x == y, (s_cols[i], a, b)
    return len(s_rows)
