"""Versions of a record: which delivery wins."""

from __future__ import annotations

from decimal import Decimal

from apmeter.operators import versions
from tests.rows import day, record, traffic


def test_latest_version_prefers_later_arrival_then_larger_payment(spark):
    rows = [
        record(record_id=1, payment=5, received_at=day(2026, 3, 1)),
        record(record_id=1, payment=1, received_at=day(2026, 3, 2)),
        record(record_id=2, payment=None, received_at=day(2026, 3, 2)),
        record(record_id=2, payment=3, received_at=day(2026, 3, 2)),
        record(record_id=3, payment=7, received_at=day(2026, 3, 2)),
        record(record_id=3, payment=7, received_at=day(2026, 3, 2)),
    ]
    got = {r.record_id: r.payment for r in versions.latest_versions(traffic(spark, rows)).collect()}
    assert got == {1: Decimal(1), 2: Decimal(3), 3: Decimal(7)}
    first = {r.record_id: r.received_at for r in versions.first_arrivals(traffic(spark, rows)).collect()}
    assert first[1] == day(2026, 3, 1)


def test_exact_repeats_collapse_but_corrections_stay(spark):
    rows = [record(record_id=1, payment=1), record(record_id=1, payment=1), record(record_id=1, payment=2)]
    assert versions.dedup_records(traffic(spark, rows)).count() == 2
