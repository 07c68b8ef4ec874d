"""Removes every long byte string that also starts earlier in the corpus.

Strings are compared through a suffix array built by the difference-cover
algorithm: suffixes at two of three positions are sorted by triples of symbols,
by recursion on the triples' names where those repeat, and the remaining third
is merged in.  Neighbours in the array with a long enough common prefix repeat.

The array is distributed by content.  The smallest hash among a string's short
substrings, its anchor, is the same wherever the string occurs, so texts are
cut into stretches by anchor, and only stretches with a common anchor have to be
sorted together.  Anchors that occur once, which most do, need no sort at all.  Where too
much text has one anchor for a task, its strings are grouped by digest instead.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import _BYTE_VALUES, mix, slices
from apmeter.plans.storage import written

_GRAM = 24
#: The low bits of an anchor's hash give way to its place, so that the leftmost of equal ones is the smallest.
_PLACES = np.uint64((1 << 20) - 1)
_STRETCH = {"text": np.int64, "anchor": np.int64, "first": np.int32, "n": np.int32, "several": bool, "left": np.int32, "right": np.int32}
_FACTORS = mix(np.arange(501, 506, dtype=np.uint64)) | np.uint64(1)


def anchors(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Cuts the starts of all ``length``-byte strings of some texts into stretches of one anchor.

    Gives the text's index, the anchor, first start and number of starts of each stretch, whether
    its anchor may stand at several places in it, and hashes of the bytes before
    and behind the anchor.  Equal strings with an anchor at one place agree in
    one of the two, since one side has at least half of the other bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, width = len(data) - length + 1, length - _GRAM + 1
    if n <= 0:
        return {k: np.empty(0, t) for k, t in _STRETCH.items()}
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    begins = np.append(0, ends[:-1])
    edges = np.concatenate([begins, np.maximum(ends - length + 1, begins)])
    cut = np.zeros(n, bool)
    cut[edges[edges < n]] = True
    h = _VALUES[data]
    for size, factor in zip((1, 2, 4), _FACTORS):  # hashes of 2, 4 and 8 bytes, then of 24
        h = h[:-size] * factor + h[size:]
    grams = mix(h[:-16] * _FACTORS[3] + h[8:-8] * _FACTORS[4] + h[16:])
    h, span = grams & ~_PLACES | np.arange(len(grams), dtype=np.uint64) & _PLACES, 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    if span < width:
        h = np.minimum(h[: span - width], h[width - span :])
    moved = np.concatenate([[True], h[1:] != h[:-1]])
    fresh = np.concatenate([[True], (h[1:] | _PLACES) != (h[:-1] | _PLACES)]) | cut
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, n))
    several = np.logical_or.reduceat(moved & ~fresh, first) | (first >> 20 != (first + count + width) >> 20)
    text = np.searchsorted(ends, first, side="right")
    whole = first + length <= ends[text]
    first, count, several, text = first[whole], count[whole], several[whole], text[whole]
    place = first + ((h[first] & _PLACES).astype(np.int64) - first) % (1 << 20)
    side = min((length - _GRAM) // 2, 2 * _GRAM)

    def context(start: np.ndarray) -> np.ndarray:
        inside = (start >= begins[text]) & (start + side <= ends[text])
        at = np.where(inside, start, 0)
        both = mix(grams[at] * _FACTORS[0] + grams[np.minimum(at + side - _GRAM, len(grams) - 1)])
        return np.where(inside, both >> np.uint64(33), 0).astype(np.int32)

    values = text, (h[first] | _PLACES).view(np.int64), (first - begins[text]).astype(np.int32), count.astype(np.int32), several, context(place - side), context(place + _GRAM)
    return dict(zip(_STRETCH, values))


_VALUES = np.where(_BYTE_VALUES == 0, mix(np.arange(1001, 1257, dtype=np.uint64)), _BYTE_VALUES)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``s`` in order; its symbols are integers from 1 on."""
    n = len(s)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    s = np.concatenate([s, np.zeros(4, np.int64)])
    m = n + (n % 3 == 1)
    sample = np.concatenate([np.arange(1, m, 3), np.arange(2, m, 3)])
    order, fresh = _sorted_keys(s[sample], s[sample + 1], s[sample + 2])
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(fresh)
    if names.max() < len(sample):
        order = suffix_array(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names
    sample = sample[order]

    rest = np.arange(0, n, 3)
    rest = rest[_sorted_keys(s[rest], rank[rest + 1])[0]]
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    smaller = _count_below((s[one], rank[one + 1]), (s[rest], rank[rest + 1]))
    smaller += _count_below((s[two], s[two + 1], rank[two + 2]), (s[rest], s[rest + 1], rank[rest + 2]))
    merged = np.full(len(sample) + len(rest), -1, np.int64)
    merged[smaller + np.arange(len(rest))] = rest
    merged[merged < 0] = sample
    return merged[merged < n]


def _sorted_keys(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of rows by their columns, and where in it a new row value begins."""
    if max(int(c.max(initial=0)) for c in columns) < 1 << 21:
        key = _pack(columns)
        order = np.argsort(key, kind="stable")
        key = key[order]
        return order, np.concatenate([[True], key[1:] != key[:-1]])
    order = np.lexsort(columns[::-1])
    return order, np.concatenate([[True], np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)])


def _pack(columns: tuple[np.ndarray, ...]) -> np.ndarray:
    key = columns[0]
    for c in columns[1:]:
        key = (key << 21) | c
    return key


def _count_below(ordered: tuple[np.ndarray, ...], asked: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many rows of ``ordered`` come before each row of ``asked``."""
    if max(int(c.max(initial=0)) for c in (*ordered, *asked)) < 1 << 21:
        return np.searchsorted(_pack(ordered), _pack(asked))
    both = [np.concatenate([a, o]) for a, o in zip(asked, ordered)]
    order = np.lexsort(both[::-1])
    place = np.cumsum(order >= len(asked[0]))
    below = np.empty(len(order), np.int64)
    below[order] = place
    return below[: len(asked[0])]


def repeats(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of ``length``-byte strings that an earlier piece, or its own earlier part, has."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"\0".join([*pieces, b"\0" * 8]), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = np.zeros(len(text), np.int64)
    ends[starts] = 1
    piece = np.cumsum(ends) - 1
    symbols = text.astype(np.int64) + 2
    symbols[np.append(starts[1:] - 1, np.arange(starts[-1] + sizes[-1], len(text)))] = 1
    order = suffix_array(symbols)
    order = order[order + length <= starts[piece[order]] + sizes[piece[order]]]
    if not len(order):
        return [np.empty(0, np.int64)] * len(pieces)
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, length - 7, 8), length - 8]:
        at = np.flatnonzero(same)
        part = np.ascontiguousarray(words[order[np.union1d(at, at + 1)] + k]).view(np.uint64)[:, 0]
        where = np.searchsorted(np.union1d(at, at + 1), at)
        same[at] = part[where] == part[where + 1]
    group = np.cumsum(np.concatenate([[True], ~same]))
    first = np.minimum.reduceat(order, np.flatnonzero(np.concatenate([[True], ~same])))
    again = np.sort(order[order != first[group - 1]])
    return [part - start for part, start in zip(np.split(again, np.searchsorted(again, starts[1:])), starts)]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merged byte ranges that strings of ``length`` bytes at ascending ``starts`` cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + length).tolist()))


_STRETCHES = "row long, anchor long, first int, n int, several boolean, left int, right int"


def _with_common_anchor(stretches: DataFrame) -> DataFrame:
    """Leaves out stretches whose anchor, with the bytes on either side of it, occurs nowhere else."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
            keep = np.bincount(group, batch["several"].to_numpy(zero_copy_only=False))[group] > 0
            keep |= (group == 0) | (group == group[-1])  # groups that may go on in another batch stay
            for side in ("left", "right"):
                key = (group << 32) | batch[side].to_numpy()
                order = np.argsort(key)
                same = (key[order][1:] == key[order][:-1]) & (batch[side].to_numpy()[order][1:] != 0)
                keep[order[1:][same]] = keep[order[:-1][same]] = True
            yield batch.filter(pa.array(keep))

    parts = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["anchor", "row", "first"]
    return written(stretches.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(common, _STRETCHES), "stretches")


def repeated_spans(docs: DataFrame, length: int = 100, sorted_bytes: int = 1 << 22) -> DataFrame:
    """``row, first, last``: byte ranges of ``docs(row, doc_id, body)`` covered by strings that also start earlier.

    ``last`` is exclusive; ranges may overlap.  Earlier means a smaller
    ``(doc_id, row, byte)``, null ids first.  One suffix array takes an anchor's
    pieces up to ``sorted_bytes``, since it needs over 50 times their size.
    """

    if length < 3 * _GRAM:
        raise ValueError(f"strings of fewer than {3 * _GRAM} bytes are too short for anchors")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", 1_000_000):
            found = anchors(batch["body"].to_pylist(), length)
            yield pa.RecordBatch.from_pydict({"row": batch["row"].to_numpy()[found.pop("text")]} | found)

    # Of equal texts the first stands for all; the others go as a whole.
    place = F.struct("doc_id", "row")
    equal = docs.select("doc_id", "row", F.octet_length("body").alias("last"), F.md5("body").alias("digest")).where(F.col("last") >= length)
    equal = written(equal, "digests")
    groups = written(equal.groupBy("digest").agg(F.min(place).alias("leader"), F.count("*").alias("n")).where("n > 1").select("digest", "leader"), "equal")
    later = written(equal.join(groups, "digest").where(~place.eqNullSafe(F.col("leader"))).select("row", "last"), "later-copies")

    found = _with_common_anchor(docs.select("row", "body").mapInArrow(find, _STRETCHES))
    common = _with_common_anchor(found.join(later, "row", "left_anti"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                body, found = unpack.decompress(batch["packed"][i].as_py()), batch["stretches"][i].as_py()
                pieces = [body[s["first"] : s["first"] + s["n"] + length - 1] for s in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([s["anchor"] for s in found], pa.int64()),
                        pa.array([hashlib.blake2b(p, digest_size=16).digest() for p in pieces], pa.binary()),
                        pa.array([batch["doc_id"][i].as_py()] * len(found), pa.int64()),
                        pa.array([batch["row"][i].as_py()] * len(found), pa.int64()),
                        pa.array([s["first"] for s in found], pa.int32()),
                        pa.array([s["several"] for s in found], pa.bool_()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["anchor", "digest", "doc_id", "row", "first", "several", "piece"],
                )

    by_text = common.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "n", "several")).alias("stretches"))
    pieces = written(_packed(docs).join(by_text, "row").mapInArrow(extract, "anchor long, digest binary, doc_id long, row long, first int, several boolean, piece binary"), "pieces")

    # Of equal pieces the earliest stands for all; the others repeat it as a whole.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct("doc_id", "row", "first")
    key = ["anchor", "digest"]
    leaders = written(pieces.groupBy(*key).agg(F.min(place).alias("leader"), F.max("several").alias("several"), F.max(F.octet_length("piece")).alias("piece_size")), "leaders")
    copies = pieces.select(*key, "doc_id", "row", "first", F.octet_length("piece").alias("size")).join(leaders, key)
    whole = copies.where(~place.eqNullSafe(F.col("leader"))).select("row", F.col("first"), (F.col("first") + F.col("size")).alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            found = [(row, first + a, first + b) for (_, _, row, first, _), starts in zip(rows, repeats([r[4] for r in rows], length)) for a, b in _spans(starts, length)]
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["row", "first", "last"])

        for batch in batches:
            for r in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "row", "first", "piece"))):
                if size > 1_000_000 and r[0] != held[-1][0]:
                    yield flush(held)
                    held, size = [], 0
                held.append(r)
                size += len(r[4])
        if held:
            yield flush(held)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, first, piece in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "first", "piece"))):
                for start in range(0, len(piece) - length + 1, 50_000):
                    at = range(start, min(start + 50_000, len(piece) - length + 1))
                    found = [hashlib.blake2b(piece[i : i + length], digest_size=16).digest() for i in at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id] * len(at), pa.int64()), pa.array([row] * len(at), pa.int64()), pa.array([first + i for i in at], pa.int32()), pa.array(found, pa.binary())],
                        ["doc_id", "row", "first", "digest"],
                    )

    mixed = leaders.groupBy("anchor").agg(F.count("*").alias("n"), F.max("several").alias("several"), (F.sum("piece_size") > sorted_bytes).alias("busy")).where("n > 1 or several")
    chosen = leaders.join(written(mixed.select("anchor", "busy"), "mixed"), "anchor").select("leader.row", "leader.first", "anchor", "busy")
    distinct = written(pieces.join(chosen, ["row", "first", "anchor"]).select("anchor", "doc_id", "row", "first", "piece", "busy"), "distinct")
    strings = written(distinct.where("busy").select("doc_id", "row", "first", "piece").mapInArrow(digests, "doc_id long, row long, first int, digest binary"), "strings")
    firsts = written(strings.groupBy("digest").agg(F.min(place).alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    again = strings.join(firsts, "digest").where(~place.eqNullSafe(F.col("leader"))).select("row", "first", (F.col("first") + length).alias("last"))
    sorted_pieces = distinct.where("not busy").drop("busy").repartition(parts, "anchor").sortWithinPartitions("anchor", "doc_id", "row", "first")
    whole = whole.union(later.select("row", F.lit(0).alias("first"), "last"))
    return whole.union(again).union(sorted_pieces.mapInArrow(compare, "row long, first int, last int"))


def _packed(docs: DataFrame) -> DataFrame:
    """``row, doc_id, packed`` with the body compressed for its way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches, "body"):
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array([press.compress(b.as_py()) for b in batch["body"]], pa.binary())], ["row", "doc_id", "packed"])

    return docs.select("row", "doc_id", "body").mapInArrow(pack, "row long, doc_id long, packed binary")


def remove_repeats(docs: DataFrame, length: int = 100, sorted_bytes: int = 1 << 22) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs(doc_id, text)``.

    Each byte of a ``length``-byte string that also starts earlier is removed;
    ``kept`` has the remaining bytes, which need not be whole characters.  A
    null text counts as empty.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), body.alias("body"))
    spans = written(repeated_spans(rows, length, sorted_bytes), "spans").groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                body, kept, at, n = unpack.decompress(batch["packed"][i].as_py()), [], 0, 0
                for s in sorted(batch["spans"][i].as_py() or [], key=lambda s: s["first"]):
                    if s["first"] > at or n == 0:
                        kept.append(body[at : s["first"]])
                        n += 1
                    at = max(at, s["last"])
                rest = b"".join([*kept, body[at:]])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(i, 1), "n_bytes": [len(body)], "n_removed": [len(body) - len(rest)], "n_spans": [n], "kept": pa.array([rest], pa.binary())})

    return _packed(rows).join(written(spans, "spans"), "row", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier, as a digest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
