"""Token alignment, the similarity join and spelling variants against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from apmeter.llm import similarity_join, spelling_variants, token_alignment

WORDS = ["kara", "lonel", "miti", "tergo", "sunsh", "veple", "dorum", "the", "of"]


def smallest_linked(ids: list, links: list[tuple]) -> dict:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("part_size", [2048, 3])
def test_similar_documents_share_a_component(spark, part_size):
    rng = random.Random(4)
    original = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(90)]
    texts: list = [None, "", " \n ", "", "two words", "Two  words", "two other", " ".join(original), " ".join(original)]
    for k in range(30):  # copies with more and more changes, so that some are linked only through others
        copy = list(original)
        for at in rng.sample(range(90), k % 6):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy[: 90 - k % 4]).upper())
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 12))) for _ in range(40)] + ["long " * 3000]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j]))]
    want = smallest_linked(list(range(len(texts))), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = similarity_join.similar_components(docs, part_size=part_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), g) for i, g in want.items()}
    assert len(got) == len(texts)


def test_linked_sets_always_share_a_key():
    rng, threshold = np.random.default_rng(8), similarity_join.Threshold(80)
    common = rng.integers(0, 100, similarity_join.CELLS)
    met = 0
    for _ in range(400):
        pool = rng.integers(0, 1 << 63, int(rng.integers(1, 260))).astype(np.uint64) * np.uint64(2)
        a, b = (np.unique(pool[rng.random(len(pool)) < 0.93]) for _ in range(2))
        if threshold.linked(a, b):
            keys, places = similarity_join.block_keys([a, b], common, threshold)
            assert set(keys[places == 0].tolist()) & set(keys[places == 1].tolist())
            x, y = similarity_join.folded([similarity_join.sketch(s, threshold) for s in (a, b)])
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b)) <= threshold.apart(len(a) + len(b))
            met += 1
    assert met > 150


def test_near_words_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 12))): rng.randint(1, 400) for _ in range(700)}
    words |= {"x" * 300: 50, "x" * 301: 3, "x" * 299 + "y": 2, "aaaaaaa": 90, "aaaaaaaa": 5}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    beside: dict[str, list[str]] = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if abs(len(a) - len(b)) < 2 and near(a, b):
            beside[a].append(b)
            beside[b].append(a)
    form = {w: min(near, key=lambda x: (-words[x], x), default=None) for w, near in beside.items()}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    got = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    want = {w: (n, form[w], root(w), len(beside[w]), words.get(form[w])) for w, n in words.items()}
    assert {r.word: tuple(r)[1:] for r in got} == want and any(form.values())
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("Garden-GARDENS gardens2gardenß", 1), (None, 2), ("", 3), ("É ÉCOLIERS", 4)], "text string, word int")
    assert {r.word: r.n for r in spelling_variants.count_words(docs).collect()} == {"gardens": 2, "gardenß": 1, "Écoliers": 1}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.ByteTokenizer(files[0]), token_alignment.PieceTokenizer(files[1])


def test_alignment_equals_both_libraries(spark, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = [None, "", " ", "  a  b ", "\n \n  x", "<|endoftext|> <s>", "é漢 \xa0 y", "it's 12  345\n   foo\n bar unbelievably", "z" * 3000, "the same", "the same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, links = {}, []
    for i, text in enumerate(texts):
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        ends = [np.cumsum([len(side.tokens[t]) for t in x]).tolist() for side, x in zip(tokenizers, ids)]
        cuts = [[e.index(end) for end in sorted({*ends[0]} & {*ends[1]})] for e in ends]
        want[i] = [*ids, *cuts]
        links.append([(ids[0][a], ids[1][b]) for a, b in zip(*cuts)])
    got = token_alignment.aligned_tokens(docs, *tokenizers).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want
    every = Counter(pair for x in links for pair in x)
    highest = {b: max(n for pair, n in every.items() if pair[1] == b) for _, b in every}
    found = {r.doc_id: r for r in token_alignment.link_statistics(docs, *tokenizers).collect()}
    for i, x in enumerate(links):
        best = sum(every[p] == highest[p[1]] for p in x)
        assert (found[i].n_links, found[i].n_best, found[i].count_sum) == (len(x), best, sum(every[p] for p in x))
    assert token_alignment.link_statistics(docs.limit(0), *tokenizers).collect() == []


def test_galloping_finds_the_first_value_not_below():
    rng = np.random.default_rng(5)
    for _ in range(100):
        long = np.unique(rng.integers(0, 500, 80))
        short = np.unique(np.append(rng.choice(np.arange(500), 20), long[-1]))
        short = short[short <= long[-1]]
        guess = rng.integers(0, len(long), len(short))
        assert token_alignment.gallop(short, long, guess).tolist() == np.searchsorted(long, short).tolist()
