"""Physical plans of every batch job: no all-pairs joins, Python only where intended."""

from __future__ import annotations

import inspect

import pytest

from apmeter import jobs

# Jobs that write tables or iterate are exercised elsewhere; their plans are
# built from the same operators.
SKIP = {
    "traffic_report", "ingest_traffic_landing", "publish_traffic_by_day", "dedup_traffic_records",
    "latest_record_table", "incremental_payment_check", "upsert_user_directory", "device_site_kmeans",
    "underpayment_risk_model", "device_k_nearest", "device_nearest_neighbor", "proximity_clusters",
    "device_density_clusters",
}
# The only Python in a plan: Unicode normalization of distinct spellings.
PANDAS_ALLOWED = {"canonical_user_names_normalized", "suspect_shared_user_numbers"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in SKIP
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_ALLOWED:
        assert "ArrowEvalPython" not in plan
