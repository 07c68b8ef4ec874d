"""Neighbour lists, the grid join and nearest devices against brute force."""

from __future__ import annotations

import math
import random

import pytest

from apmeter.operators import proximity
from tests.rows import day, record, traffic

R = 6_371_000.0


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * R * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _pts(spark, pts, date=None):
    return traffic(spark, [record(device_id=d, latitude=la, longitude=lo, date=date) for d, la, lo in pts])


def _groups(spark, pts, **kw):
    return {r.device_id: r.local_group for r in proximity.device_groups(_pts(spark, pts), **kw).collect()}


def test_neighbours_of_neighbours_are_not_listed(spark):
    # About 1,112 m from one to the next along a meridian, so only adjacent ones are within reach.
    street = [(name, 0.01 * k, 7.0) for k, name in enumerate(["north", "east", "south", "west"])]
    assert _groups(spark, [*street, ("far", -40.0, 7.0)]) == {
        "north": ["east"], "east": ["north", "south"], "south": ["east", "west"], "west": ["south"], "far": [],
    }


@pytest.mark.parametrize(
    "pts, expected",
    [
        ([("A", 0, 0), ("B", 0.01348, 0)], {"A": ["B"], "B": ["A"]}),
        ([("A", 0, 0), ("B", 0.01349, 0)], {"A": [], "B": []}),
        ([("A", 0, 179.999), ("B", 0, -179.999)], {"A": ["B"], "B": ["A"]}),
        ([("A", 89.999, 0), ("B", 89.999, 180)], {"A": ["B"], "B": ["A"]}),
        ([("C", 0, 0.02), ("B", 0, 0.01), ("A", 0, 0)], {"A": ["B"], "B": ["A", "C"], "C": ["B"]}),
        ([("A", 0, 0), ("B", 0, 0), (None, 0, 0)], {"A": ["B"], "B": ["A"]}),
        ([("A", 0, 0), ("A", 0, 0), ("B", 0, 0), ("B", 0, 0)], {"A": ["B"] * 4, "B": ["A"] * 4}),
        ([("A", 0, 0), ("A", 5, 5), ("B", 0, 0), ("C", 5, 5)], {"A": ["B", "C"], "B": ["A"], "C": ["A"]}),
        ([("A", 0.08, 0), ("B", -0.08, 180)], {"A": [], "B": []}),
        ([("A", 0, 0), ("A", 0, 0.001)], {}),
        ([("A", None, 0), ("B", 0, 0)], {"A": [], "B": []}),
    ],
)
def test_neighbour_rules(spark, pts, expected):
    assert _groups(spark, pts) == expected


def test_zero_radius_is_strict(spark):
    assert _groups(spark, [("A", 0, 0), ("B", 0, 0)], locality_m=0.0) == {"A": [], "B": []}


def test_antipodes_distance_is_finite(spark):
    df = _pts(spark, [("A", 0.08, 0), ("B", -0.08, 180)], date=day(2026, 3, 2))
    d = proximity.device_pair_distances(df).first().distance_m
    assert abs(d - 20_015_087) < 1


def _random_points(n, seed):
    rnd = random.Random(seed)
    anchors = [(0, 0), (89.995, 0), (-89.995, 0), (0, 179.995), (0, -179.995), (45, 45)]
    pts = []
    for i in range(n):
        la, lo = rnd.choice(anchors)
        la = max(-90.0, min(90.0, la + rnd.uniform(-0.02, 0.02)))
        lo = lo + rnd.uniform(-0.03, 0.03)
        lo = (lo + 180) % 360 - 180
        pts.append((f"d{rnd.randrange(n // 2)}", la, lo))
    return pts


def test_grid_join_equals_brute_force(spark):
    pts = _random_points(300, 7)
    got = sorted(
        (r.device_id, r.other_device_id, round(r.distance_m, 6))
        for r in proximity.device_pairs_within(_pts(spark, pts)).collect()
    )
    want = sorted(
        (a[0], b[0], round(hav(a[1], a[2], b[1], b[2]), 6))
        for a in pts for b in pts if a[0] != b[0] and hav(a[1], a[2], b[1], b[2]) < 1500
    )
    assert got == want


def test_lists_symmetric_and_partition_independent(spark):
    df = _pts(spark, _random_points(200, 11))
    a = {r.device_id: r.local_group for r in proximity.device_groups(df, distinct=True).collect()}
    for dev, others in a.items():
        for o in others:
            assert dev in a[o]
    b = {r.device_id: r.local_group for r in proximity.device_groups(df.repartition(5), distinct=True).collect()}
    assert a == b


def test_k_nearest_equals_brute_force(spark):
    rnd = random.Random(3)
    pts = [(f"d{i % 40}", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(60)]
    got = {(r.device_id, r.rank): (r.neighbor_id, round(r.distance_m, 4))
           for r in proximity.device_k_nearest(_pts(spark, pts), k=3).collect()}
    dist = {}
    for a in pts:
        for b in pts:
            if a[0] != b[0]:
                d = hav(a[1], a[2], b[1], b[2])
                dist[(a[0], b[0])] = min(d, dist.get((a[0], b[0]), float("inf")))
    want = {}
    for dev in {p[0] for p in pts}:
        ranked = sorted((d, o) for (x, o), d in dist.items() if x == dev)[:3]
        for i, (d, o) in enumerate(ranked, 1):
            want[(dev, i)] = (o, round(d, 4))
    assert got == want


def test_clusters_equal_union_find(spark):
    pts = _random_points(150, 5)
    got = {r.device_id: (r.cluster_id, r.cluster_size) for r in proximity.proximity_clusters(_pts(spark, pts)).collect()}
    devs = sorted({p[0] for p in pts})
    parent = {d: d for d in devs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in pts:
        for b in pts:
            if a[0] != b[0] and hav(a[1], a[2], b[1], b[2]) < 1500:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for d in devs:
        members.setdefault(find(d), []).append(d)
    want = {d: (min(members[find(d)]), len(members[find(d)])) for d in devs}
    assert got == want


def test_plans_have_no_all_pairs_join(spark):
    df = _pts(spark, _random_points(50, 1))
    for plan_df in (proximity.device_pairs_within(df), proximity.device_groups(df, distinct=True)):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_area_radius_is_taken_from_the_device_whose_list_is_built(spark):
    # Two made-up devices 1,000 m apart; only A is registered with a wide radius.
    pts = [("A", 0.0, 0.0), ("B", 0.0089932, 0.0)]
    df = _pts(spark, pts)
    registry = spark.createDataFrame(
        [("A", "ap", 0.0, 0.0, "rural", 3000.0, None, None), ("B", "ap", 0.0, 0.0, "dense", 500.0, None, None)],
        "device_id string, device_kind string, latitude double, longitude double, area_kind string, "
        "locality_m double, installed_at timestamp, retired_at timestamp",
    )
    got = {r.device_id: (r.radius_m, r.local_group) for r in proximity.device_groups_by_area(df, registry).collect()}
    assert got == {"A": (4500.0, ["B"]), "B": (750.0, [])}


def test_group_changes_between_days(spark):
    d1, d2 = day(2026, 3, 1), day(2026, 3, 2)
    rows = [
        record(device_id="A", latitude=0.0, longitude=0.0, date=d1),
        record(device_id="B", latitude=0.0, longitude=0.001, date=d1),
        record(device_id="A", latitude=0.0, longitude=0.0, date=d2),
        record(device_id="C", latitude=0.0, longitude=0.002, date=d2),
    ]
    got = {(r.device_id, str(r.day)): (r.added, r.removed)
           for r in proximity.device_group_changes(traffic(spark, rows)).collect()}
    assert got == {("A", "2026-03-02"): (["C"], ["B"])}


def test_positions_are_compared_once_for_all_days(spark, monkeypatch):
    rows = [record(device_id=d, latitude=0, longitude=0, date=day(2026, 3, k)) for d, days in (("A", range(1, 7)), ("B", range(4, 9))) for k in days]
    compared = []
    pairs_within = proximity.pairs_within
    monkeypatch.setattr(proximity, "pairs_within", lambda left, *a, **kw: compared.append(left.count()) or pairs_within(left, *a, **kw))
    got = {(r.day.day, r.device_id): r.local_group for r in proximity.device_groups_per_day(traffic(spark, rows)).collect()}
    assert got == {(k, "A"): ["B"] if k >= 4 else [] for k in range(1, 7)} | {(k, "B"): ["A"] if k <= 6 else [] for k in range(4, 9)}
    assert compared == [2]


def test_group_changes_build_the_lists_of_a_day_once(spark):
    df = _pts(spark, [("A", 0.0, 0.0), ("B", 0.0, 0.001)], day(2026, 3, 1))
    lists, changes = (f(df)._jdf.queryExecution().optimizedPlan().toString() for f in (proximity.device_groups_per_day, proximity.device_group_changes))
    assert changes.count("collect_list(other_device_id") == lists.count("collect_list(other_device_id") == 1


def test_density_clusters_store_no_pairs(spark, monkeypatch):
    pts = [(f"d{i:02}", 0.0, i * 1e-5) for i in range(40)] + [("far", 0.0, 0.0134), ("alone", 9.0, 9.0), ("nowhere", 1.0, float("inf"))]
    stored = []
    for name in ("written", "checkpointed"):
        keep = getattr(proximity, name)
        monkeypatch.setattr(proximity, name, lambda df, *a, keep=keep: stored.append((kept := keep(df, *a)).count()) or kept)
    got = {r.device_id: (r.cluster_id, r.is_core) for r in proximity.device_density_clusters(_pts(spark, pts)).collect()}
    assert got == {f"d{i:02}": ("d00", True) for i in range(40)} | {"far": ("d00", True), "alone": (None, False), "nowhere": (None, False)}
    assert max(stored) == len(pts)
