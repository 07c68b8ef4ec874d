"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at one
offset the text is cut into groups, and the two tokens that end there are linked.
Offsets are matched by a galloping intersection: each end in the shorter list
starts at a guess in the longer one, doubles its stride until it has passed its
value, and then halves the gap.

A linked token is always a suffix of its partner, so the two vocabularies alone
bound how many pairs of ids can ever be linked; their counts over the whole corpus
are therefore small enough to send to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import slices
from apmeter.plans.storage import written

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = "▁"


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file; special tokens' strings count as plain text."""

    def __init__(self, source: bytes):
        model, letters = json.loads(source)["model"], byte_alphabet()
        self.ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
        ids = [model["vocab"][token] for token in merged]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        # A special token may stand among the others with ordinary letters; no merge makes it.
        made = {*merged, *letters}
        self.ranks = {b: i for b, i in self.ranks.items() if model["vocab"].get(_spelled(b, letters)) == i and _spelled(b, letters) in made}
        self.tokens = _by_id(self.ranks.items())
        self._encoder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoder": None}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with a space before it; they always give back its bytes."""
        if self._encoder is None:
            import tiktoken

            self._encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return [np.array(self._encoder.encode_ordinary(" " + t), np.int64) for t in texts]


def _spelled(token: bytes, letters: dict[str, int]) -> str:
    if not hasattr(_spelled, "names"):
        _spelled.names = {b: c for c, b in letters.items()}
    return "".join(map(_spelled.names.__getitem__, token))


def _by_id(pairs) -> list[bytes]:
    """Tokens' bytes in the order of their ids; ids without any are empty."""
    pairs = list(pairs)
    tokens = [b""] * (max(i for _, i in pairs) + 1)
    for token, i in pairs:
        tokens[i] = token
    return tokens


class PieceTokenizer:
    """A SentencePiece model file, which puts a space before each text by itself."""

    def __init__(self, source: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=source)
        ids = range(model.get_piece_size())
        named = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in named}
        self.tokens = _by_id((bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode(), i) for i, p in names.items())
        self.by_word = not any(_SPACE in p.lstrip(_SPACE) for p in names.values())
        self._source, self._model, self._known, self._changed = source, None, {}, set()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_model": None, "_known": {}, "_changed": set()}

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text; None where they do not give back its bytes.

        If no piece reaches from a word into the space after it, words are
        encoded by themselves, each distinct one once while it is remembered.
        """
        if self._model is None:
            import sentencepiece

            self._model = sentencepiece.SentencePieceProcessor(model_proto=self._source)
        if not self.by_word:
            found = zip(texts, self._model.encode(texts, num_threads=1))
            return [np.array(ids, np.int64) if self._same(" " + t, ids) else None for t, ids in found]
        words = [re.findall(" +[^ ]*", " " + t) for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self._known))
        if len(self._known) > 200_000:
            self._known, self._changed, new = {}, set(), list(set(chain.from_iterable(words)))
        for word, ids in zip(new, self._model.encode([w[1:] for w in new], num_threads=1)):
            if word == " ":  # a space at the end of a text, which is not the one put before it
                ids = self._model.encode("x ")[len(self._model.encode("x")) :]
            if not self._same(word, ids):
                self._changed.add(word)
            self._known[word] = array("i", ids).tobytes()
        known, changed = self._known.__getitem__, self._changed
        return [np.frombuffer(b"".join(map(known, w)), np.int32) if changed.isdisjoint(w) else None for w in words]

    def _same(self, text: str, ids: list[int]) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text.encode()


def gallop(short: np.ndarray, long: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The place of the first value in ``long`` that is not below each value of ``short``.

    Both are ascending, and ``long`` ends with the largest value of all.
    ``guess`` is where each search starts; a good one only saves time.
    """
    low, high = guess - 1, guess.copy()  # the answer lies above low and not above high
    for side, wrong in ((high, lambda at, k: long[at] < short[k]), (low, lambda at, k: (at >= 0) & (long[at] >= short[k]))):
        todo, stride = np.flatnonzero(wrong(side, slice(None))), 1
        while len(todo):
            if side is high:
                low[todo] = high[todo]
                high[todo] = np.minimum(high[todo] + stride, len(long) - 1)
            else:
                high[todo] = low[todo]
                low[todo] = np.maximum(low[todo] - stride, -1)
            todo, stride = todo[wrong(side[todo], todo)], 2 * stride
    todo = np.flatnonzero(high - low > 1)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        below = long[middle] < short[todo]
        low[todo[below]], high[todo[~below]] = middle[below], middle[~below]
        todo = todo[high[todo] - low[todo] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the ends that both have.

    The ends ascend over several texts; ``a_starts`` and ``b_starts`` say where
    each text's ends begin, with the total length last.
    """
    if len(a) > len(b):
        return common_ends(b, a, b_starts, a_starts)[::-1]
    sizes, room = np.diff(a_starts), np.diff(b_starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    guess = b_starts[text] + (np.arange(len(a)) - a_starts[text]) * room[text] // np.maximum(sizes[text], 1)
    at = gallop(a, b, guess)
    same = np.flatnonzero(b[at] == a)
    return same, at[same]


@lru_cache(1)
def _marked_ids(n_a: int, n_b: int) -> np.ndarray:
    """Ids as text, with what follows them inside a group and at its end, for both sides."""
    return np.concatenate([np.char.add(np.arange(n).astype("S7"), mark) for n, mark in ((n_a, b","), (n_a, b"|"), (n_b, b","), (n_b, b";"))])


class Aligned:
    """Tokens of several texts by two tokenizers, and where both end.

    ``a_ids`` and ``b_ids`` hold all texts' tokens, from ``a_starts[i]`` and
    ``b_starts[i]`` on for text ``i``; ``a_cuts`` and ``b_cuts`` are the places of
    the tokens that end together.  The tokens after one cut up to the next are a
    group, whose sides cover the same bytes.  A text that is empty, or that a
    tokenizer does not give back byte for byte, has no tokens.
    """

    def __init__(self, texts: list[str | None], a, b):
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * len(texts) for _ in range(2)]
        full = [i for i, t in enumerate(texts) if t]
        for i, x, y in zip(full, *(side.encode([texts[i] for i in full]) for side in (a, b))):
            if x is not None and y is not None:
                found[0][i], found[1][i] = x, y
        self.a_ids, self.b_ids = (np.concatenate([np.empty(0, np.int64), *side]) for side in found)
        self.a_starts, self.b_starts = (np.cumsum([0, *map(len, side)]) for side in found)
        ends = [np.cumsum(np.fromiter(map(len, side.tokens), np.int64, len(side.tokens))[ids]) for side, ids in ((a, self.a_ids), (b, self.b_ids))]
        self.a_cuts, self.b_cuts = common_ends(*ends, self.a_starts, self.b_starts)
        self.starts = np.searchsorted(self.a_cuts, self.a_starts)  # of each text's cuts
        self._sizes = len(a.tokens), len(b.tokens)

    def written_groups(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``: the ids of both sides in order."""
        n_a, n_b = self._sizes
        table = _marked_ids(n_a, n_b)
        groups = np.arange(len(self.a_cuts))
        group_a, group_b = (np.repeat(groups, np.diff(cuts, prepend=-1)) for cuts in (self.a_cuts, self.b_cuts))
        out = np.empty(len(self.a_ids) + len(self.b_ids), table.dtype)
        code_a, code_b = self.a_ids.copy(), self.b_ids + 2 * n_a
        code_a[self.a_cuts] += n_a
        code_b[self.b_cuts] += n_b
        out[np.arange(len(code_a)) + np.concatenate([[0], self.b_cuts + 1])[group_a]] = table[code_a]
        out[np.arange(len(code_b)) + (self.a_cuts + 1)[group_b]] = table[code_b]
        edges = (self.a_starts + self.b_starts).tolist()
        return [out[i:j].tobytes().translate(None, b"\0")[:-1].decode() for i, j in zip(edges, edges[1:])]


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids whose tokens can end together, ascending, as ``a << 32 | b``.

    One of the two is a suffix of the other, so there are at most as many pairs
    as the vocabularies have bytes, twice where two ids have the same bytes.
    """
    by_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
    for known, tokens in zip(by_bytes, (a, b)):
        for i, token in enumerate(tokens):
            if token:
                known.setdefault(token, []).append(i)
    pairs = {i << 32 | j for token, ids in by_bytes[0].items() for k in range(len(token)) for j in by_bytes[1].get(token[k:], ()) for i in ids}
    pairs |= {i << 32 | j for token, ids in by_bytes[1].items() for k in range(1, len(token)) for i in by_bytes[0].get(token[k:], ()) for j in ids}
    return np.array(sorted(pairs), np.int64)


def aligned_tokens(docs: DataFrame, a, b) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_cuts, b_cuts`` of every row of ``docs(doc_id, text)``.

    ``a`` and ``b`` are tokenizers such as ``ByteTokenizer`` and
    ``PieceTokenizer``.  Group ``k`` of a text has the tokens after cut ``k - 1`` up
    to cut ``k`` on both sides.  A null or empty text has empty lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            found = Aligned(batch["text"].to_pylist(), *shared.value)
            lists = [(found.a_ids, found.a_starts, 0), (found.b_ids, found.b_starts, 0), (found.a_cuts, found.starts, found.a_starts), (found.b_cuts, found.starts, found.b_starts)]
            columns = [_lists(values - (np.repeat(first[:-1], np.diff(starts)) if isinstance(first, np.ndarray) else 0), starts) for values, starts, first in lists]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.astype(np.int32)))


def link_statistics(docs: DataFrame, a, b) -> DataFrame:
    """How well two tokenizers agree on each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of links ``n_links``, and ``groups_sha256``, the digest of the
    groups as text.  Each link counts how often its two ids are linked in the whole
    corpus: ``count_sum`` adds these counts up, and ``n_best`` is the number of links
    that no other partner of the same ``b`` id exceeds.  Null and empty texts have
    zeros and an empty digest.
    """
    spark = docs.sparkSession
    pairs = linkable_pairs(a.tokens, b.tokens)
    shared = spark.sparkContext.broadcast((a, b, pairs))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, pairs = shared.value
        for batch in slices(batches, max_bytes=1_000_000):
            found = Aligned(batch["text"].to_pylist(), a, b)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.written_groups()]
            links = np.searchsorted(pairs, found.a_ids[found.a_cuts] << 32 | found.b_ids[found.b_cuts])
            sizes = [pa.array(np.diff(s)) for s in (found.a_starts, found.b_starts, found.starts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, pa.array(digests, pa.string()), _lists(links, found.starts)], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(shared.value[2]), np.int64)
        for batch in _parts(batches):
            n += np.bincount(batch["links"].flatten().to_numpy(), minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["pair", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    table = written(rows.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"), "links")
    sums = table.select("n_groups", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    highest = np.zeros(len(b.tokens), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    ranked = spark.sparkContext.broadcast((counts, counts == highest[pairs & 0xFFFFFFFF]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            links, n = batch["links"].flatten().to_numpy(), batch["n_groups"].to_numpy()
            ends = np.cumsum(n)
            sums = [np.concatenate([[0], np.cumsum(values[links], dtype=np.int64)]) for values in ranked.value[::-1]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), *(pa.array(s[ends] - s[ends - n]) for s in sums), batch["groups_sha256"]], _STATISTICS)

    return table.mapInArrow(rate, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in _STATISTICS))


def _parts(batches: Iterator[pa.RecordBatch], links: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that a part has about so many links, or one longer text's."""
    for batch in batches:
        part = np.cumsum(batch["n_groups"].to_numpy()) // links
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


_STATISTICS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on every document.

    Their files ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` lie in
    ``tokenizer_dir``, by default the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    sides = []
    for kind, name in ((ByteTokenizer, "byte_bpe_50k.json"), (PieceTokenizer, "piece_bpe_32k.model")):
        with open(os.path.join(folder, name), "rb") as f:
            sides.append(kind(f.read()))
    return link_statistics(docs, *sides)
