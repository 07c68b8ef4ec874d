"""Name history, places, pseudonyms, closed months and landed billing on small hand-built records."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import os
import random

from pyspark.sql import functions as F

from apmeter.operators import places
from apmeter.operators.history import user_name_history
from apmeter.operators.identity import canonical_user_names
from apmeter.operators.places import user_places
from apmeter.plans import landed_billing
from apmeter.plans.closing import monthly_billing_close
from apmeter.plans.landed_billing import bill_landed_files
from apmeter.plans.publishing import publish_pseudonymous
from apmeter.plans.records import read_records
from apmeter.schema import LANDING_SCHEMA, SOURCE_FIELD_NAMES
from tests.rows import day, record, traffic


def test_a_name_that_returns_gets_a_new_row(spark):
    arrivals = [("ann", 1), ("bob", 3), ("bob", 3), ("ann", 6), ("cid", 9), ("ann", 9), ("bob", 12), ("bob", 12)]
    rows = [record(user_id=f"p_{name}_7", received_at=day(2026, 3, d)) for name, d in arrivals] + [record(user_id="p_x"), record()]
    table = traffic(spark, rows)
    got = sorted((r.valid_from.day, r.user_name, r.valid_to and r.valid_to.day) for r in user_name_history(table).collect())
    assert got == [(1, "ann", 2), (3, "bob", 5), (6, "ann", 11), (12, "bob", None)]
    still = user_name_history(table).where("valid_to is null").select("user_num_id", "user_name")
    assert still.collect() == canonical_user_names(table).collect()


def test_keys_are_stable_for_one_secret_and_hide_it(spark, scratch):
    rows = [record(record_id=1, user_id="p_ann_7"), record(record_id=2, user_id="q_bob_7"), record(record_id=3, user_id="p_ann_07"), record(record_id=4, user_id="p_ann")]
    secret = "made up for this test " * 5
    tables = [publish_pseudonymous(traffic(spark, rows), os.path.join(scratch, name), s) for name, s in (("a", secret), ("b", secret), ("c", "other"))]
    keys = [{r.record_id: r.user_key for r in t.collect()} for t in tables]
    want = {i: hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for i, n in ((1, "7"), (2, "7"), (3, "07"))} | {4: None}
    assert keys[0] == keys[1] == want and keys[2][1] not in (None, want[1])
    assert not {"user_id", "user_num_id", "user_name"} & set(tables[0].columns)


def test_no_plan_shows_the_secret(spark, capsys):
    from apmeter.plans.publishing import keyed_hash

    secret = "short made-up secret"
    hashed = spark.range(1).select(keyed_hash(spark, F.col("id").cast("string"), secret))
    hashed.explain(True)
    plan = capsys.readouterr().out
    pads = [bytes(b ^ pad for b in secret.encode()) for pad in (0, 0x36, 0x5C)]
    assert "sha2" in plan and not any(p.decode("latin1") in plan or p.hex().upper() in plan.upper() for p in pads)


def test_places_equal_brute_force(spark):
    rng = random.Random(3)
    points = [(str(u), 10 + rng.uniform(0, 0.06), 20 + rng.uniform(0, 0.06)) for u in (1, 2) for _ in range(25)]
    points += [("3", 0.0, 179.9999), ("3", 0.0, -179.9999), ("3", 90.0, 0.0), ("3", 90.0, 55.0)]

    def metres(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371000 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(1 - min(h, 1)))

    group = list(range(len(points)))
    for _ in points:
        for i, a in enumerate(points):
            for j, b in enumerate(points):
                if a[0] == b[0] and metres(a, b) < 1500:
                    group[i] = group[j] = min(group[i], group[j])
    want = sorted((points[g][0], *min(p[1:] for p, k in zip(points, group) if k == g), group.count(g), 2 * group.count(g)) for g in set(group))
    rows = [record(user_id=f"p_n_{u}", latitude=lat, longitude=lon, device_id=d) for u, lat, lon in points for d in ("a", None)]
    rows += [record(user_id="p_n_1", latitude=float("nan"), longitude=1.0), record(user_id="p_n_4"), record(latitude=1.0, longitude=1.0)]
    got = user_places(traffic(spark, rows)).collect()
    assert sorted((r.user_num_id, r.latitude, r.longitude, r.n_positions, r.n_records) for r in got) == want
    assert {r.n_devices for r in got} == {1}


def test_neighbouring_cells_are_found_with_few_copies(spark):
    rng = random.Random(4)
    cells = sorted({(str(rng.randrange(2)), *(rng.randrange(-20, 20) for _ in "xy"), rng.randrange(-3, 3)) for _ in range(600)})
    table = spark.createDataFrame([(c,) for c in cells], "cell struct<user_num_id:string,x:bigint,y:bigint,z:bigint>")
    got = sorted((tuple(r.cell), tuple(r.other)) for r in places._neighbour_cells(table).collect())
    assert got == [(a, b) for a in cells for b in cells if a < b and a[0] == b[0] and all(abs(i - j) <= 2 for i, j in zip(a[1:], b[1:]))]
    assert places._in_blocks(table).count() < 3 * len(cells)


def test_a_closed_month_stays_as_it_was(spark, scratch):
    money = dict(traffic_in=2, price_in=3, traffic_out=0, price_out=1)
    early = record(record_id=1, user_id="p_a_7", date=day(2026, 3, 5), payment=5, received_at=day(2026, 3, 6), **money)
    fixed = record(record_id=1, user_id="p_a_7", date=day(2026, 3, 5), payment=6, received_at=day(2026, 4, 9), **money)
    late = record(record_id=2, user_id="p_b_8", date=day(2026, 3, 31), payment=1, received_at=day(2026, 4, 4), **money)
    closed_at = dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc)

    def close(rows, at=closed_at):
        found = monthly_billing_close(traffic(spark, rows), scratch, dt.date(2026, 3, 1), at).collect()
        return {r.user_num_id: tuple(map(int, r[1:])) for r in found}

    assert close([early]) == {"7": (6, 5, 0, 0)}
    changed = {"7": (6, 5, 0, 1), "8": (0, 0, 6, 1)}
    assert close([early, fixed, late]) == changed
    assert close([early, fixed, late], closed_at + dt.timedelta(days=30)) == changed


def test_landed_lines_are_billed_once(spark, scratch):
    fields = {"date": "2026-03-05 10:00:00", "user_id": "p_a_7", "income_traf": "2", "outcome_traf": "0", "payment": "6", "incomeUnitPrice": "3", "outcomeUnitPrice": "1"}

    def line(file, n, **changes):
        return (file, n, *((fields | changes).get(src) for src, _ in SOURCE_FIELD_NAMES))

    known = record(record_id=5, user_id="p_a_7", date=day(2026, 3, 5, 10), payment=6, traffic_in=2, traffic_out=0, price_in=3, price_out=1)
    new = dict(payment="7")
    lines = [line("inbox/2026-03-06/a.csv", 2), line("inbox/2026-03-06/a.csv", 3, **new), line("inbox/2026-03-07/b.csv", 2, **new), line("inbox/2026-03-07/b.csv", 3, payment="6,5")]
    landing = spark.createDataFrame(lines, LANDING_SCHEMA)
    for _ in range(2):
        got = bill_landed_files(landing, traffic(spark, [known]), scratch).collect()
        assert [(r.user_num_id, r.day, r.n_new, int(r.expected), int(r.paid), r.payment_correct) for r in got] == [("7", dt.date(2026, 3, 5), 1, 12, 13, False)]
        kept = read_records(spark, os.path.join(scratch, "records")).collect()
        assert len(kept) == 2 and {r.record_id > 0 for r in kept} == {True, False}
        assert {r.received_at for r in kept if r.record_id < 0} == {day(2026, 3, 6)}
    assert spark.read.parquet(os.path.join(scratch, "landed", "quarantine")).select("reason").collect() == [("payment",)]


def test_a_first_load_writes_each_day_of_records_once(spark, scratch, monkeypatch):
    values = {"date": "2026-03-05 10:00:00", "user_id": "p_a_7", "payment": "6"}
    lines = [("inbox/2026-03-06/a.csv", n, *((values | bad).get(src) for src, _ in SOURCE_FIELD_NAMES)) for n, bad in ((2, {}), (3, {"payment": "6,5"}))]
    landing = spark.createDataFrame(lines, LANDING_SCHEMA)
    replaced = []
    replace_days = landed_billing.replace_days
    monkeypatch.setattr(landed_billing, "replace_days", lambda rows, days, path: replaced.append(os.path.basename(path)) or replace_days(rows, days, path))
    known = traffic(spark, [record(user_id="p_a_7", date=day(2026, 3, 5), payment=1)])
    assert [(r.n_new, int(r.paid)) for r in bill_landed_files(landing, known, scratch).collect()] == [(1, 7)]
    assert replaced == ["verdicts"] and read_records(spark, os.path.join(scratch, "records")).count() == 2
