"""Unicode-folded name queries against plain Python over the sf0.01 table."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import duckdb

from apmeter import jobs


def _user_ids(data_dir):
    path = os.path.join(data_dir, "traffic_records.parquet")
    return [r[0] for r in duckdb.connect().execute(f"SELECT user_id FROM read_parquet('{path}')").fetchall()]


def _tokens(user_id):
    if user_id is None:
        return None
    t = user_id.rstrip("_").split("_")
    return t if len(t) >= 3 else None


def _fold(s):
    return unicodedata.normalize("NFC", s).strip().lower()


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_normalized_canonical_names(spark, sf001):
    counts = defaultdict(Counter)
    for u in _user_ids(sf001):
        t = _tokens(u)
        if t:
            counts[t[2].strip()][_fold(t[1])] += 1
    want = {}
    for num, c in counts.items():
        name, n = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
        want[num] = (name, n, len(c))
    got = {r.user_num_id: (r.user_name, r.n_records, r.n_spellings)
           for r in jobs.canonical_user_names_normalized(spark, sf001).collect()}
    assert got == want


def test_suspect_shared_numbers(spark, sf001):
    counts = defaultdict(Counter)
    for u in _user_ids(sf001):
        t = _tokens(u)
        if t:
            counts[t[2]][_fold(t[1])] += 1
    want = {}
    for num, c in counts.items():
        spell = [s for s, n in c.items() if n >= 2]
        if len(spell) < 2:
            continue
        worst = max(_lev(a, b) for i, a in enumerate(spell) for b in spell[i + 1:])
        if worst >= 3:
            want[num] = (len(spell), worst)
    got = {r.user_num_id: (r.n_spellings, r.max_distance) for r in jobs.suspect_shared_user_numbers(spark, sf001).collect()}
    assert got == want
