"""Connected components of long chains and odd edges."""

from __future__ import annotations

import random

from apmeter.operators import graph
from apmeter.operators.graph import connected_components


def test_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(4).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (2000, 2001), (3000, 3000), (4000, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert {found[i] for i in ids} == {0}
    assert found[2001] == found[2000] == 2000 and found[3000] == 3000 and 4000 not in found


def test_stars_take_no_rounds(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "written", lambda df, name: steps.append(name) or df)
    edges = [(1, 2), (3, 1), (1, 3), (1, 3), (5, 7), (8, 8), (5, 5)]
    found = sorted(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert found == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 5), (8, 8)]
    assert steps == ["edges", "neighbours"]
