"""Corpus operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from apmeter.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    quality,
    sharding,
    similarity_join,
    substring_dedup,
    tokenization,
    toxicity,
    warc,
)
from apmeter.plans.storage import written

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ve", "dor") for b in ("ra", "nel", "ti", "go", "sh", "ple", "um")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, a near copy, repeats within a text, and odd rows: null, empty, blank and a repeated row."""
    long = prose(1, 200)
    near = long.replace(long.split()[100], "changed", 1)
    return [
        (1, long), (2, long), (3, near), (4, prose(2, 150)), (5, prose(3, 30) + "\n" + prose(1, 60) + "\n" + prose(4, 30)),
        (6, "a" * 400), (7, "ab ab " * 80), (8, None), (9, ""), (10, " \n "), (4, prose(2, 150)), (None, prose(5, 80)), (11, "é漢▁ \t x"),
        (12, prose(6, 20) + "\n" + prose(1, 60) + "\nend"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()


def test_suffix_array_is_sorted():
    rng = random.Random(5)
    for _ in range(200):
        s = np.array([rng.randint(1, rng.choice([2, 3, 90])) for _ in range(rng.randint(0, 50))], np.int64)
        assert substring_dedup.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


@pytest.mark.parametrize("sorted_bytes", [1 << 22, 300, 0])
def test_repeated_bytes_equal_brute_force(docs, rows, sorted_bytes):
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 99):
            if body[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(body[i : i + 100])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((doc_id, len(body), int(gone.sum()), spans, bytes(np.frombuffer(body, np.uint8)[~gone])))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs, sorted_bytes=sorted_bytes).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repeated_lines_go_and_short_ones_stay(docs):
    left = line_dedup.delete_repeated_lines(docs).select("doc.doc_id", "text", "n_removed").collect()
    by_id = {r.doc_id: r for r in left if r.doc_id != 4}
    assert len(left) == 14 and by_id[1].n_removed == 0 and by_id[2].text == "" and by_id[8].text is None
    assert by_id[5].n_removed == 0 and by_id[12].text == prose(6, 20) + "\nend"
    assert sorted(r.n_removed for r in left if r.doc_id == 4) == [0, 1]


def test_near_duplicates_share_a_class(docs):
    found = near_dedup.duplicate_classes(docs.withColumn("row", F.monotonically_increasing_id())).collect()
    group = {r.doc_id: r.class_id for r in found}
    assert len(found) == 14 and group[1] == group[2] == group[3] and group[8] == group[9]
    assert len({group[i] for i in (1, 4, 5, 6, 7, 8, 10, 11, 12, None)}) == 10


def test_copies_unlike_each_other_are_joined_by_their_original(spark):
    original, rng = prose(20, 400).split(), random.Random(21)
    texts = []
    for i in range(120):
        copy = list(original)
        for at in rng.sample(range(5, 395), 5):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    texts[60] = " ".join(original)
    others = [prose(100 + i, 300) for i in range(20)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts + others)], "row long, doc_id long, text string")
    group = {r.row: r.class_id for r in near_dedup.duplicate_classes(docs).collect()}
    assert {group[i] for i in range(120)} == {0} and len(set(group.values())) == 21


def weighted_sets(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(s, near_dedup._weights(s, n, idf)) for s, n in near_dedup._shingles(texts)]


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    copy = list(words)
    for at in rng.sample(range(len(copy)), edits):
        copy[at] = f"edit{rng.random()}"
    return " ".join(copy)


@pytest.mark.parametrize("across", [False, True])
def test_parity_sketches_never_rule_out_like_texts(across):
    rng = random.Random(6)
    idf = np.random.default_rng(6).uniform(1, 2, near_dedup.CELLS)
    texts = [edited((prose(i % 3, 150 * (1 + i % 3)) + " la" * 30).split(), rng.randint(0, 9), rng) for i in range(60)] + ["one", "one two"]
    sets, n = weighted_sets(texts, idf), np.arange(len(texts))
    sketches = [near_dedup.parity_sketch(*f, idf) for f in near_dedup._shingles(texts)]
    sides = n % 2 if across else n * 0
    open_pairs = near_dedup.possible_pairs(n, n, np.array([w.sum() for _, w in sets]), sketches, sides, 0.8, False)
    alike = {(i, j) for i in n for j in n[i + 1 :] if near_dedup.weighted_jaccard(sets[i], sets[j]) >= 0.8 and (not across or sides[i] != sides[j])}
    assert len(alike) > 50 and alike <= set(open_pairs) and len(open_pairs) < 2 * len(alike)


@pytest.mark.parametrize("part_size", [4096, 7])
def test_near_duplicates_equal_brute_force(spark, part_size):
    rng = random.Random(8)
    texts = [edited(prose(i % 12, 200).split(), rng.randint(0, 6), rng) for i in range(150)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    sets = weighted_sets(texts, near_dedup.inverse_frequencies(docs))
    alike = [(i, j) for i in range(150) for j in range(i + 1, 150) if near_dedup.weighted_jaccard(sets[i], sets[j]) >= 0.8]
    want = list(range(150))
    for i, j in alike * 8:
        want[i] = want[j] = min(want[i], want[j])
    got = {r.row: r.class_id for r in near_dedup.duplicate_classes(docs, part_size=part_size).collect()}
    assert all(want[got[i]] == want[i] for i in range(150))  # no class joins texts that no links join
    assert len(alike) > 100 and sum(got[i] == got[j] for i, j in alike) >= 0.9 * len(alike)


def test_draws_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(1)
    same = []
    for _ in range(60):
        s = rng.integers(0, 1 << 62, 120).astype(np.uint64)
        a, b = s[:110], s[10:]
        draws = near_dedup.draw(np.concatenate([a, b]), np.full(220, 3.0), np.array([0, 110]))
        same.append((draws[0] == draws[1]).mean())
    assert abs(np.mean(same) - 100 / 120) < 0.04


def test_sketches_tell_unlike_texts_from_like_ones():
    rng = np.random.default_rng(4)
    apart = {0.8: [], 0.3: []}
    for similarity, found in apart.items():
        shared = round(2 * 200 * similarity / (1 + similarity))
        for _ in range(40):
            s = rng.integers(0, 1 << 62, 400 - shared).astype(np.uint64)
            sketches = near_dedup._sketch(near_dedup.draw(np.concatenate([s[:200], s[-200:]]), np.ones(400), np.array([0, 200])))
            found.append(sum(int(a ^ b).bit_count() for a, b in sketches.view(np.uint64)))
    assert np.mean(apart[0.8]) < 17 and np.mean(apart[0.3]) > 38


def test_weighted_jaccard_equals_its_definition():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = ({int(k): float(rng.uniform(1, 3)) for k in rng.choice(30, rng.integers(0, 20), replace=False)} for _ in range(2))
        low, high = (sum(f(a.get(k, 0), b.get(k, 0)) for k in a | b) for f in (min, max))
        sides = [(np.array(sorted(x), np.uint64), np.array([x[k] for k in sorted(x)])) for x in (a, b)]
        assert near_dedup.weighted_jaccard(*sides) == pytest.approx(low / high if high else 0.0)


def test_token_ids_decode_to_the_same_text(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = tokenization.tokenize(docs, model).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in found if r.decoded) == sorted((str(r.doc_id), r.text) for r in docs.collect() if r.text)
    codec = tokenization.Codec(tokenization.PieceModel(model))
    text = "noseparator" * 500
    assert codec.decode(codec.encode(text)) == text


def test_archives_give_back_every_page(spark, scratch):
    body = "<p>" + prose(9, 300) + "</p>"
    pages = spark.createDataFrame(
        [(1, "http://a/x y", body), (5, None, body), (5, None, body), (2, "http://b", "short"), (3, "http://c", "short"), (4, "http://d", None)],
        "page_id long, url string, html string",
    )
    got = warc.read_archives(warc.write_archives(pages, scratch), scratch).drop("archive").collect()
    sha = hashlib.sha1(body.encode()).hexdigest()
    large = sorted(((r.page_id, r.record_type, r.refers_to) for r in got if r.payload_digest == sha), key=str)
    assert large == [(1, "revisit", 5), (5, "response", None), (5, "revisit", 5)]
    assert all(r.record_type == "response" for r in got if r.payload_bytes < 1000) and len(got) == 6


def test_questions_are_found_with_other_numbers_and_names(spark):
    asked = "On Monday the farmer Anna sells 14 apples to Boris for 3 dollars and keeps 25 apples for the next market day."
    changed = asked.replace("14", "90").replace("25", "31").replace("Anna", "Clara")
    docs = spark.createDataFrame([(1, prose(1, 50) + ". " + changed + " " + prose(2, 50)), (2, prose(3, 90)), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "two words")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, items).collect()] == [(1, 7)]


def test_questions_are_found_among_other_versions_of_themselves(spark):
    asked = "On Monday the farmer Anna sells 14 apples to Boris for 3 dollars and keeps 25 apples for the next market day."
    versions = [asked.replace("14", f"4{i}").replace("25", f"7{i}").replace(" 3 ", f" {i} ").replace("Anna", f"Anna{i}").replace("Boris", f"Boris{i}") for i in range(4, 8)]
    sheet = " ".join([*versions[:2], asked, *versions[2:]])
    docs = spark.createDataFrame([(1, sheet), (2, " ".join(versions)), (3, f"{prose(1, 40)}. {versions[0]} {prose(2, 40)}. {versions[1]}")], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(7, asked)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.run_share, r.slot_share) for r in found) == [(i, 1.0, 1.0) for i in (1, 2, 3)]


def test_shards_are_even_and_slots_gapless(docs):
    placed = sharding.shard_documents(docs, shards=3).collect()
    assert len(placed) == 14
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_documents_move_to_their_shard_with_their_texts(spark):
    texts = {i: None if i == 7 else f"text {i} " * (i % 9) for i in range(200)}
    placed = sharding.shard_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shards=5)
    rows = placed.withColumn("file", F.input_file_name()).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    assert len({(r.shard, r.file) for r in rows}) == len({r.file for r in rows}) == 5


def test_shards_keep_equal_texts_together_and_cut_only_groups_above_a_shard(spark):
    texts = [prose(i // 3, 40) for i in range(600)] + ["many copies " * 25] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_documents(docs, shards=8).collect()
    sizes, shards_of = [0] * 8, {}
    for r in placed:
        assert r.size == len(texts[r.doc_id]) + 8
        sizes[r.shard] += r.size
        shards_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(placed) == 900 and max(sizes) - min(sizes) <= 0.1 * sum(sizes) / 8
    assert [t for t, found in shards_of.items() if len(found) > 1] == [texts[-1]]


def test_statistics_of_a_text():
    counts, _ = quality.statistics("a b c d e x a b c d e\n#1 é\n#1 é\n\n".encode())
    assert counts == [15, 17, 2, 1, 10]


def test_trees_keep_their_direction():
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, (2000, 2))
    y = ((x[:, 0] > 0.5) ^ (rng.uniform(0, 1, 2000) < 0.2)).astype(float)
    trees = quality.boost(x, y, [1, 0])
    grid = np.stack([np.linspace(0, 1, 50), np.full(50, 0.3)], axis=1)
    assert (np.diff(trees(grid)) >= -1e-12).all() and ((trees(x) > 0.5) == (x[:, 0] > 0.5)).mean() > 0.95


def test_quality_does_not_depend_on_the_sample_size(spark):
    docs = spark.createDataFrame([(i, prose(1, 40)) for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(1000)], "doc_id long, quality int")
    for per_label in (50, 5000):
        scores = quality.with_quality(docs, quality.learn_quality(docs, labels, per_label)).agg(F.avg("quality")).first()[0]
        assert abs(scores - 0.9) < 0.02


def test_misspelt_toxic_words_score_high():
    bags = [(i % 2, [*prose(i, 40).split(), *(["blockhead"] * (i % 2))], [1] * (40 + i % 2)) for i in range(400)]
    weights, usual, bias = toxicity.train(bags, 0.5)

    def score(words: list[str]) -> float:
        grams, owner = toxicity.subwords(words, len(weights))
        values = np.bincount(owner, weights[grams]) / np.bincount(owner)
        return (values.sum() + toxicity.SILENT_WORDS * usual) / (len(words) + toxicity.SILENT_WORDS) + bias

    assert score([*prose(999, 40).split(), "blokhead"]) > score(prose(999, 40).split()) + 1


def test_languages_are_told_apart(spark):
    english, german = "the house and the garden of the old man with a dog ", "das haus und der garten von dem alten mann mit einem hund "
    docs = spark.createDataFrame([(i, t * 3, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5)], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(docs)
    odd = spark.createDataFrame([("the garden and the man", "x"), ("der garten und das haus", "x"), (None, "x"), ("12 !?", "x")], "text string, score string")
    assert [r.lang_pred for r in language_id.with_language(odd, profiles).collect()] == ["en", "de", "und", "und"]


def test_work_on_candidates_grows_evenly(spark, monkeypatch):
    """A side that grows with the table is not broadcast while it is small, or larger tables would take another way."""
    plans: dict[str, str] = {}

    def noted(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    text = " ".join(f"w{i}" for i in range(60))  # made up for the test
    docs = spark.createDataFrame([(i, i, f"{text} end{i}") for i in range(4)], "row long, doc_id long, text string")
    for module, run in ((near_dedup, near_dedup.duplicate_classes), (similarity_join, similarity_join.similar_components)):
        plans.clear()
        monkeypatch.setattr(module, "written", noted)
        assert {r[-1] for r in run(docs if module is near_dedup else docs.select("doc_id", "text")).collect()} == {0}
        assert "SortMergeJoin" in plans["candidates"] and "BroadcastHashJoin" not in plans["candidates"]
