"""Expansion of pairs between busy devices, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from apmeter.operators import proximity
from apmeter.operators.versions import latest_versions
from apmeter.sources import read_traffic
from tests.rows import day, record, traffic


def test_rows_repeat_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(proximity, "ENTRIES_PER_TASK", 10)
    pairs = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "k string, w long")
    found = proximity._repeated(pairs, F.col("w"))
    assert {r.k: r["count"] for r in found.groupBy("k").count().collect()} == {"a": 25, "b": 1, "c": 10}
    assert found.rdd.getNumPartitions() == 4


def test_latest_versions_read_only_the_columns_of_a_report(spark, sf0001):
    report = latest_versions(read_traffic(spark, sf0001), tie_break=()).select("user_id", "payment")
    plan = report._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("ReadSchema") :]
    assert "payment" in scan and "longitude" not in scan and "traffic_in" not in scan


def test_distances_of_a_day_are_whole_and_no_pair_is_stored(spark, monkeypatch):
    spots = {"a": (0.0, 60), "b": (1.0, 40), "c": (2.0, 1)}
    rows = [record(device_id=k, latitude=lat, longitude=0, date=day(2026, 3, 2)) for k, (lat, n) in spots.items() for _ in range(n)]
    stored = []
    monkeypatch.setattr(proximity, "checkpointed", lambda df: stored.append(df) or df)
    found = proximity.device_pair_distances(traffic(spark, rows), blocks=3)
    counts = {(r.device_id, r.other_device_id): r["count"] for r in found.groupBy("device_id", "other_device_id").count().collect()}
    assert counts == {(a, b): spots[a][1] * spots[b][1] for a in spots for b in spots if a != b}
    assert not stored


def test_a_busy_pair_is_cut_before_its_copies_are_made(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_COPIES_AT_ONCE", 10)
    most = []
    copied = proximity._copied
    monkeypatch.setattr(proximity, "_copied", lambda df, c: most.append(df.agg(F.max(c)).first()[0]) or copied(df, c))
    assert proximity._repeated(spark.createDataFrame([("a", 95)], "k string, w long"), F.col("w")).count() == 95
    assert most == [10]
