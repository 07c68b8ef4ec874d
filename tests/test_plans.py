"""Jobs that write tables: reruns, restarts and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from apmeter.operators import versions
from apmeter.operators.identity import canonical_user_names
from apmeter.plans import directory, records
from apmeter.plans.directory import merge_user_directory, upsert_user_directory
from apmeter.plans.records import (
    IncrementalPaymentCheck,
    arrival_cutoffs,
    latest_record_table,
    publish_by_day,
    write_deduplicated,
)
from apmeter.schema import TRAFFIC_COLUMNS, USER_DIRECTORY_SCHEMA
from apmeter.sources import read_traffic
from tests.rows import day, record, traffic


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_dedup_is_a_set(spark, sf0001, scratch):
    t = read_traffic(spark, sf0001)
    once = write_deduplicated(t, os.path.join(scratch, "a"))
    twice = write_deduplicated(once, os.path.join(scratch, "b"))
    assert once.count() == t.distinct().count() == twice.count()


def test_record_table_rerun_is_unchanged(spark, sf0001, scratch):
    t = read_traffic(spark, sf0001)
    path = os.path.join(scratch, "records")
    first = _rows(latest_record_table(spark, t, path))
    second = _rows(latest_record_table(spark, t, path))
    assert first == second == _rows(versions.latest_versions(t).select(*TRAFFIC_COLUMNS))


def test_publish_replaces_only_touched_days(spark, sf0001, scratch):
    t = read_traffic(spark, sf0001)
    path = os.path.join(scratch, "by-day")
    full = {r.day: r.n_records for r in publish_by_day(t, path).collect()}
    assert sum(full.values()) == t.select("record_id").distinct().count()
    one_day = t.where(F.to_date("date") == F.lit("2026-03-02").cast("date"))
    part = {r.day: r.n_records for r in publish_by_day(one_day, path).collect()}
    assert list(part) == [dt.date(2026, 3, 2)]
    again = spark.read.parquet(path).groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in again} == full


def _verdict_rows(df):
    return _rows(df.select("user_num_id", "day", "payment_correct"))


def test_corrections_replace_earlier_versions(spark, scratch):
    first = record(record_id=1, user_id="p_a_1", date=day(2026, 3, 1), traffic_in=1, price_in=1,
                   traffic_out=0, price_out=0, payment=0, received_at=day(2026, 3, 1, 1))
    fixed = record(record_id=1, user_id="p_a_1", date=day(2026, 3, 1), traffic_in=1, price_in=1,
                   traffic_out=0, price_out=0, payment=1, received_at=day(2026, 3, 2))
    t = traffic(spark, [first, fixed])
    job = IncrementalPaymentCheck(spark, scratch)
    job.run(t, day(2026, 3, 1, 12))
    assert [r.payment_correct for r in job.verdicts().collect()] == [False]
    job.run(t, day(2026, 3, 3))
    assert [r.payment_correct for r in job.verdicts().collect()] == [True]


def test_correction_that_empties_a_day(spark, scratch):
    same = {"user_id": "p_a_1", "traffic_in": 1, "price_in": 1, "traffic_out": 0, "price_out": 0}
    first = record(record_id=1, date=day(2026, 3, 1), payment=0, received_at=day(2026, 3, 1, 1), **same)
    stays = record(record_id=2, date=day(2026, 3, 5), payment=1, received_at=day(2026, 3, 1, 1), **same)
    joins = record(record_id=3, date=day(2026, 3, 5), payment=0, received_at=day(2026, 3, 1, 1), **same)
    moved = [record(record_id=1, date=day(2026, 3, 2), payment=1, received_at=day(2026, 3, 4), **same),
             record(record_id=3, date=day(2026, 3, 2), payment=1, received_at=day(2026, 3, 4), **same)]
    t = traffic(spark, [first, stays, joins, *moved])
    job = IncrementalPaymentCheck(spark, scratch)
    job.run(t, day(2026, 3, 3))
    assert {r.day.day: r.payment_correct for r in job.verdicts().collect()} == {1: False, 5: False}

    # The next run stops after it has merged the records.
    def stop(*args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(records, "daily_payment_check", stop)
        with pytest.raises(InterruptedError):
            job.run(t, day(2026, 3, 6))
    IncrementalPaymentCheck(spark, scratch).run(t, day(2026, 3, 6))
    assert {r.day.day: r.payment_correct for r in job.verdicts().collect()} == {2: True, 5: True}
    table = records.read_records(spark, job.records_path)
    assert {(r.record_id, r.day.day) for r in table.collect()} == {(1, 2), (2, 5), (3, 2)}


def test_stopped_directory_merge_keeps_the_last_version(spark, scratch):
    seed = spark.createDataFrame([("9", "ivy", day(2025, 1, 1), "active")], USER_DIRECTORY_SCHEMA)
    upsert_user_directory(spark, traffic(spark, [record(user_id="p_ann_1")]), scratch, seed=seed)

    def stop(*args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(directory, "_switch_version", stop)
        with pytest.raises(InterruptedError):
            upsert_user_directory(spark, traffic(spark, [record(user_id="p_bo_2")]), scratch)
    assert {r.user_num_id for r in directory.read_user_directory(spark, scratch).collect()} == {"1", "9"}


def test_directory_merge_and_rerun(spark, scratch):
    rows = [("1", "ann", day(2025, 1, 1), "active"), ("2", None, day(2025, 1, 1), "closed"),
            ("3", "cy", day(2025, 1, 1), "active")]
    seed = spark.createDataFrame(rows, USER_DIRECTORY_SCHEMA)
    t = traffic(spark, [record(user_id="p_ann_1"), record(user_id="p_bo_2"), record(user_id="p_dee_4")])
    path = os.path.join(scratch, "dir")
    run_time = dt.datetime(2026, 5, 1)
    got = {r.user_num_id: (r.user_name, r.status, r.change)
           for r in upsert_user_directory(spark, t, path, run_time, seed=seed).collect()}
    assert got == {"1": ("ann", "active", "unchanged"), "2": ("bo", "closed", "updated"),
                   "3": ("cy", "active", "unchanged"), "4": ("dee", "active", "inserted")}
    again = upsert_user_directory(spark, t, path, run_time)
    assert {r.change for r in again.collect()} == {"unchanged"}
    merged = merge_user_directory(seed, canonical_user_names(t), run_time)
    assert merged.where("change = 'updated'").first().updated_at == run_time


def test_a_run_computes_its_verdicts_once(spark, scratch, monkeypatch):
    plans = []
    replace_days = records.replace_days
    monkeypatch.setattr(
        records, "replace_days",
        lambda rows, days, path: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or replace_days(rows, days, path),
    )
    money = dict(traffic_in=2, price_in=3, traffic_out=0, price_out=1)
    row = record(user_id="p_a_7", date=day(2026, 3, 5), payment=6, **money)
    job = records.IncrementalPaymentCheck(spark, scratch)
    job.run(traffic(spark, [row]), day(2026, 3, 2))
    assert [(r.user_num_id, r.payment_correct) for r in job.verdicts().collect()] == [("7", True)]
    assert plans and not any("Aggregate" in p for p in plans)
