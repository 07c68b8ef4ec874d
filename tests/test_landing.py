"""Landed text rows: conformance and ingest against a plain Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import duckdb
import pytest

from apmeter.operators.quality import conform_traffic, landing_verdicts
from apmeter.plans.ingest import ingest_landing
from apmeter.sources import read_landing

FIELDS = ["date", "device_id", "longitude", "lattitude", "spended_time", "user_id", "income_traf",
          "outcome_traf", "payment", "incomeUnitPrice", "outcomeUnitPrice"]
DECIMALS = {"spended_time": (18, 6), "income_traf": (18, 6), "outcome_traf": (18, 6), "payment": (28, 12),
            "incomeUnitPrice": (18, 6), "outcomeUnitPrice": (18, 6)}
NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def clean(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\x0b\f")
    return None if t == "" or t.lower() == "null" else t


def check(field, t):
    """(valid, typed value) for one cleaned field."""
    if t is None:
        return True, None
    if field == "date":
        if not TS.fullmatch(t):
            return False, None
        try:
            return True, dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    if field == "device_id":
        return True, t
    if field == "user_id":
        return len(t.rstrip("_").split("_")) >= 3, t
    if not NUM.fullmatch(t):
        return False, None
    if field in ("longitude", "lattitude"):
        lim = 180 if field == "longitude" else 90
        v = float(t)
        return -lim <= v <= lim, v
    p, s = DECIMALS[field]
    d = Decimal(t)
    intpart, _, frac = t.lstrip("-").partition(".")
    frac = frac.rstrip("0")
    ok = len(intpart.lstrip("0")) <= p - s and len(frac) <= s
    return ok, d if ok else None


def expected(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, 'traffic_landing.parquet')}')").fetchall()
    cols = [d[0] for d in con.description]
    out = {}
    for r in rows:
        rec = dict(zip(cols, r))
        reason, typed = None, {}
        for f in FIELDS:
            ok, v = check(f, clean(rec[f]))
            typed[f] = v if ok or f == "user_id" else None  # an id with too few parts is rejected, not changed
            if not ok and reason is None:
                reason = f
        out[(rec["file_name"], rec["line_no"])] = (reason, typed)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_and_verdicts_match_python_reading(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = expected(data_dir)
    landing = read_landing(spark, data_dir)
    verdicts = {(r.file_name, r.line_no): r.reason for r in landing_verdicts(landing).collect()}
    assert verdicts == {k: v[0] for k, v in want.items()}
    names = ["date", "device_id", "longitude", "latitude", "time_spent", "user_id", "traffic_in", "traffic_out",
             "payment", "price_in", "price_out"]
    for r in conform_traffic(landing).collect():
        typed = want[(r.file_name, r.line_no)][1]
        for src, dest in zip(FIELDS, names):
            assert r[dest] == typed[src], (r.file_name, r.line_no, dest, r[dest], typed[src])


def test_ingest_rerun_writes_no_row_twice(spark, sf0001, scratch):
    landing = read_landing(spark, sf0001)
    first = ingest_landing(landing, scratch)
    n = first.count()
    again = ingest_landing(landing, scratch)
    assert again.count() == n == landing.count()
    assert again.select("file_name", "line_no").distinct().count() == n


def test_ingest_output_matches_python_reading(spark, sf001, scratch):
    want = expected(sf001)
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in ingest_landing(read_landing(spark, sf001), scratch).collect()}
    assert got == {k: ("accepted" if v[0] is None else "rejected", v[0]) for k, v in want.items()}
    accepted = spark.read.parquet(os.path.join(scratch, "accepted"))
    assert {"date", "latitude", "time_spent", "traffic_in", "price_out"} <= set(accepted.columns)
    assert dict(accepted.dtypes)["payment"] == "decimal(28,12)"
