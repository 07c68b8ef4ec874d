"""Approximate aggregates against exact answers at sf0.01."""

from __future__ import annotations

import duckdb

from apmeter import jobs
from apmeter.operators.sketches import approx_distinct_users_per_device
from tests.compare import duckdb_rows
from tests.rows import record, traffic

_NUM = "CASE WHEN len(string_split(rtrim(user_id, '_'), '_')) >= 3 THEN string_split(rtrim(user_id, '_'), '_')[3] END"


def test_distinct_users_per_device_within_bounds(spark, sf001):
    est = {r.device_id: r.n_users_est for r in jobs.approx_distinct_users_per_device(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"""
        SELECT device_id, count(DISTINCT {_NUM}) FROM traffic_records
        WHERE device_id IS NOT NULL AND {_NUM} IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(est) == set(exact)
    errs = [abs(est[d] - n) / n for d, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_daily_distinct_users_within_bounds(spark, sf001):
    est = {r.day: r.n_users_est for r in jobs.approx_daily_distinct_users(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"""
        SELECT CAST(date AT TIME ZONE 'UTC' AS DATE), count(DISTINCT {_NUM}) FROM traffic_records
        WHERE date IS NOT NULL AND {_NUM} IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantiles_within_rank_bounds(spark, sf001):
    got = {r.device_id: r for r in jobs.approx_traffic_quantiles_per_device(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT device_id, list(CAST(traffic_in AS DOUBLE) ORDER BY traffic_in) FROM traffic_records
        WHERE device_id IS NOT NULL AND traffic_in IS NOT NULL GROUP BY 1""")
    assert set(got) == {d for d, _ in rows}
    for dev, values in rows:
        n = len(values)
        r = got[dev]
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            assert any(lo <= k <= hi for k in ranks), (dev, q, v)


def test_heavy_hitters_within_bounds(spark, sf001):
    got = {r.device_id: r.n_records_est for r in jobs.approx_heavy_hitter_devices(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT device_id, count(*) FROM traffic_records WHERE device_id IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, e in got.items():
        assert abs(e - exact[d]) <= 0.001 * n


def test_duckdb_available():
    assert duckdb.__version__


def test_a_device_with_few_users_costs_a_small_sketch(spark):
    rows = [record(user_id=f"p_u_{i % n}", device_id=f"d{n}") for n in (1, 3, 40) for i in range(80)]
    found = approx_distinct_users_per_device(traffic(spark, rows))
    assert {r.device_id: r.n_users_est for r in found.collect()} == {"d1": 1.0, "d3": 3.0, "d40": 40.0}
    # Sketches that grow with their users; the other kind reserves its full size for every device.
    assert "hll_sketch_agg" in found._jdf.queryExecution().executedPlan().toString()
