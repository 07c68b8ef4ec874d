"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of its five-word shingles, with term frequency
times inverse document frequency as weights.  Improved consistent weighted
sampling draws shingles so that two documents draw alike as often as their
weighted Jaccard similarity says.  Documents that share a band of draws are
compared in full, and those similar enough are linked into classes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import hash_texts, mix, slices, windows
from apmeter.operators.graph import connected_components
from apmeter.plans.storage import written

#: Shingle hashes fall into so many cells for the document frequencies.  A text of
#: 500 shingles touches one cell in 260, so a shingle counts as rare below that share.
CELLS = 1 << 17
#: Texts 0.8 alike share a band with a chance of 0.996, texts 0.5 alike with one of 0.36, texts 0.3 alike with one of 0.03.
BANDS, DRAWS = 14, 5
#: Two bits of each of 64 draws make a text's sketch.  Sketches of texts 0.8 alike differ in 13 of
#: the 128 bits on average, with a deviation of 4.  Three deviations more rule a pair out, which loses
#: one in a thousand pairs at that similarity, fewer than the bands do, and hardly any above it.
SKETCHED = 64
#: Weights of single shingles lie between 1 and 2; parity sketches keep so many ranges of them apart.
LEVELS = 4
#: Texts of one bucket compared at a time; larger buckets are cut into such parts.
PART = 4096

_rng = np.random.default_rng(20)
_GAMMA = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_FACTORS = _rng.integers(1 << 62, 1 << 63, BANDS * DRAWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, ascending, and how often each occurs."""
    found = []
    for words in hash_texts([t.lower().encode() for t in texts]):
        s = np.sort(windows(words))
        first = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]])) if len(s) else np.empty(0, np.int64)
        found.append((s[first], np.diff(np.append(first, len(s)))))
    return found


def _weights(shingles: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return times * idf[(shingles % np.uint64(CELLS)).astype(np.int64)]


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Each cell's inverse document frequency over all of ``docs(text)``, smoothed to lie between 1 and 2.

    It is one plus ``ln(1 + documents / documents with a shingle in the cell)``,
    as a share of its largest value.  Without the one, the words changed in a
    copy would outweigh the text it shares with thousands of other copies, and
    the larger a group of near copies, the less alike they would count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, texts = np.zeros(CELLS, np.int64), 0
        for batch in slices(batches, max_bytes=1_000_000):
            found = _shingles(batch["text"].to_pylist())
            texts += len(found)
            for shingles, _ in found:
                n[np.unique((shingles % np.uint64(CELLS)).astype(np.int64))] += 1
        cells = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(n[cells], texts))], ["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, n = sums["cell"].to_numpy(), sums["n"].to_numpy()
    with_cell = np.ones(CELLS)
    with_cell[cells[cells >= 0]] = n[cells >= 0]
    texts = n[cells < 0].sum()
    return 1 + np.log1p(texts / with_cell) / np.log1p(max(texts, 1))


def draw(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Draws of consistent weighted sampling for many texts at once.

    Text ``i`` has the entries from ``starts[i]`` on, at least one.  Returns a
    row of ``BANDS * DRAWS`` hashes for each text.
    """
    out = np.empty((len(starts), len(_FACTORS)), np.uint64)
    sizes = np.diff(np.append(starts, len(shingles)))
    log_weight = np.log(weights).astype(np.float32)
    low = np.uint64(0xFFFF)
    for k, factor in enumerate(_FACTORS):
        x = shingles * factor
        r = _GAMMA[x >> np.uint64(48)]
        shift = ((x >> np.uint64(16)) & low).astype(np.float32) * np.float32(2**-16)
        t = np.floor(log_weight / r + shift)
        cost = _LOG_GAMMA[(x >> np.uint64(32)) & low] - r * (t + 1 - shift)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), sizes))
        at = least[np.searchsorted(least, starts)]
        out[:, k] = mix(shingles[at] + t[at].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones, for ascending shingles; 0 if either is empty."""
    if not (len(a[0]) and len(b[0])):
        return 0.0
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    both = np.minimum(a[1][at], b[1])[a[0][at] == b[0]].sum()
    either = a[1].sum() + b[1].sum() - both
    return float(both / either)


def parity_sketch(shingles: np.ndarray, times: np.ndarray, idf: np.ndarray) -> bytes:
    """Rows of bits, one for each range of weights, in which every occurrence of a shingle flips one bit.

    Where two texts' sketches differ, at least one occurrence is in one of the
    texts alone, so the bits that differ bound the weight they do not share.
    """
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    places = mix(np.repeat(shingles, times) + nth.astype(np.uint64)) >> np.uint64(8)
    cells = np.repeat((shingles % np.uint64(CELLS)).astype(np.int64), times)
    level = np.minimum(((idf[cells] - 1) * LEVELS).astype(np.int64), LEVELS - 1)
    bits = 1 << max(6, int(2 * max(len(places), 1) - 1).bit_length())
    at = level * bits + (places & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=LEVELS * bits).astype(np.uint8) & 1).tobytes()


def _folded(sketches: list[bytes], words: int) -> np.ndarray:
    """Sketches as arrays of ``LEVELS`` rows of 64-bit words, longer rows folded to ``words``."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(LEVELS, -1, words), axis=1) for s in sketches])


def possible_pairs(nodes: np.ndarray, classes: np.ndarray, weights: np.ndarray, sketches: list[bytes], sides: np.ndarray, similarity: float, one_each: bool) -> list[tuple[int, int]]:
    """Pairs of different classes that may be ``similarity`` alike, which no pair left out is.

    If ``sides`` has two values, only pairs across them count.  With ``one_each``,
    any two classes give just the pair that looks most alike.
    """
    order = np.argsort([len(s) for s in sketches], kind="stable")
    nodes, classes, weights, sides = nodes[order], classes[order], weights[order], sides[order]
    sketches = [sketches[i] for i in order]
    two_sided, least = sides.min() != sides.max(), 1 + np.arange(LEVELS) / LEVELS
    apart = (1 - similarity) / (1 + similarity) + 1e-9  # of the sum of both weights
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    words, first, bits = 0, 0, np.empty(0)
    for i in range(len(nodes) - 1):
        if len(sketches[i]) // 8 // LEVELS != words:
            words, first = len(sketches[i]) // 8 // LEVELS, i
            bits = _folded(sketches[i:], words)
        j = np.arange(i + 1, len(nodes))
        open_ = (classes[j] != classes[i]) & (np.minimum(weights[j], weights[i]) >= (similarity - 1e-9) * np.maximum(weights[j], weights[i]))
        if two_sided:
            open_ &= sides[j] != sides[i]
        j = j[open_]
        if not len(j):
            continue
        unshared = np.bitwise_count(bits[j - first] ^ bits[i - first]).sum(axis=2) @ least
        share = unshared / (weights[j] + weights[i])
        near = share <= apart
        for k, s in zip(j[near].tolist(), share[near].tolist()):
            pair = (min(int(nodes[i]), int(nodes[k])), max(int(nodes[i]), int(nodes[k])))
            key = (min(int(classes[i]), int(classes[k])), max(int(classes[i]), int(classes[k]))) if one_each else pair
            if key not in found or (s, *pair) < found[key]:
                found[key] = (s, *pair)
    return [pair[1:] for pair in found.values()]


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, part_size: int = PART) -> DataFrame:
    """``row, doc_id, class_id`` for every row of ``docs(row, doc_id, text)``; ``row`` must be unique.

    Rows of equal text share a class, as do rows linked by a chain of texts
    that are each at least ``similarity`` alike.  ``class_id`` is the smallest
    ``row`` of the class.  A null text counts as empty.

    Any two texts that share a band's bucket are compared, unless links to others
    have put them into one class or they cannot be that much alike.
    """
    spark = docs.sparkSession
    docs = docs.select("row", "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    idf = spark.sparkContext.broadcast(inverse_frequencies(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            found = _shingles(batch["text"].to_pylist())
            full = [i for i, (s, _) in enumerate(found) if len(s)]
            bands: list[list[int] | None] = [None] * len(found)
            totals, sketches = np.zeros(len(found)), np.zeros((2, len(found)), np.int64)
            if full:
                shingles, times = (np.concatenate([found[i][k] for i in full]) for k in (0, 1))
                sizes = np.array([len(found[i][0]) for i in full])
                weights, starts = _weights(shingles, times, idf.value), np.cumsum(sizes) - sizes
                totals[full] = np.add.reduceat(weights, starts)
                draws = draw(shingles, weights, starts)
                sketches[:, full] = _sketch(draws)
                keys = np.stack([_band_key(draws[:, b * DRAWS : (b + 1) * DRAWS], b) for b in range(BANDS)], axis=1)
                for i, row in zip(full, keys.view(np.int64).tolist()):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["digest"], pa.array(bands, pa.list_(pa.int64())), pa.array(totals), *map(pa.array, sketches)], ["row", "doc_id", "digest", "bands", "weight", "sketch0", "sketch1"])

    digest = F.md5("text").alias("digest")
    signed = written(docs.select("row", F.col("doc_id").cast("long"), digest, "text").mapInArrow(sign, "row long, doc_id long, digest string, bands array<long>, weight double, sketch0 long, sketch1 long"), "signed")

    # Equal texts are one node, named by their smallest row.
    nodes = written(signed.groupBy("digest").agg(F.min("row").alias("node"), *(F.min_by(c, "row").alias(c) for c in ("bands", *_TRAITS))), "texts")
    entries = nodes.select("node", *_TRAITS, F.explode("bands").alias("bucket"))
    busy = written(entries.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    # What grows with the table is never broadcast, so that the work grows evenly.
    open_entries = written(entries.join(busy.hint("merge"), "bucket"), "entries")
    classes = _compare(docs, open_entries, idf, similarity, part_size)
    named = nodes.join(classes, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return signed.select("row", "doc_id", "digest").join(written(named, "named"), "digest").select("row", "doc_id", "class_id")


#: What rules out most unlike pairs without their texts.
_TRAITS = ("weight", "sketch0", "sketch1")


def _sketch(draws: np.ndarray) -> np.ndarray:
    """The lowest bit of ``SKETCHED`` draws of each text as one number, the next bit of each as another."""
    place = np.arange(SKETCHED, dtype=np.uint64)
    bits = [((draws[:, :SKETCHED] >> np.uint64(k)) & np.uint64(1)) << place for k in (0, 1)]
    return np.stack([np.bitwise_or.reduce(b, axis=1).view(np.int64) for b in bits])


def _band_key(draws: np.ndarray, band: int) -> np.ndarray:
    """One hash for each row of a band's draws."""
    key = np.full(len(draws), band + 1, np.uint64)
    for column in draws.T:
        key = mix(key * np.uint64(31) + column)
    return key


def _compare(docs: DataFrame, entries: DataFrame, idf, similarity: float, part_size: int) -> DataFrame:
    """Classes ``node, component`` of the texts of ``entries(node, bucket)`` that others are similar enough to.

    Texts whose total weights or sketches are too far apart for ``similarity``
    need no comparison, nor do texts that earlier links have put into one class.
    Two rounds with one centre a bucket join most copies at a cost that grows
    with their number; after them all pairs that are left are compared.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([press.compress(t.as_py().encode()) for t in batch["text"]], pa.binary())], ["node", "packed"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # a text meets several centres in a task
        held = 0

        def weighted(node: int, packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            nonlocal held
            if node not in known:
                if held > 2_000_000:
                    known.clear()
                    held = 0
                shingles, times = _shingles([unpack.decompress(packed.as_py()).decode()])[0]
                known[node] = shingles, _weights(shingles, times, idf.value)
                held += len(shingles)
            return known[node]

        for batch in batches:
            alike = []
            for i, (node, centre) in enumerate(zip(batch["node"].to_pylist(), batch["centre"].to_pylist())):
                a, b = weighted(node, batch["packed"][i]), weighted(centre, batch["centre_packed"][i])
                alike.append(weighted_jaccard(a, b) >= similarity)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["centre"], pa.array(alike, pa.bool_())], ["node", "centre", "alike"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            found = [_shingles([unpack.decompress(t.as_py()).decode()])[0] for t in batch["packed"]]
            weight = [float(_weights(*f, idf.value).sum()) for f in found]
            parity = [parity_sketch(*f, idf.value) for f in found]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(weight, pa.float64()), pa.array(parity, pa.binary())], ["node", "weight", "parity"])

    unlike = SKETCHED * (1 - similarity)  # draws that differ, each in one bit of its two on average
    bits_apart = int(unlike + 3 * np.sqrt(unlike * (1.5 - unlike / SKETCHED)))
    near = F.least("weight", "centre_weight") >= (similarity - 1e-9) * F.greatest("weight", "centre_weight")
    near &= F.col("class") != F.col("centre_class")
    near &= sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"centre_{c}"))) for c in _TRAITS[1:]) <= bits_apart
    packed = docs.select("row", "text").mapInArrow(pack, "node long, packed binary")
    texts = written(packed.join(entries.select("node").distinct().hint("merge"), "node", "left_semi"), "candidates")
    known = ("node", "class", *_TRAITS)

    def alike(pairs: DataFrame) -> DataFrame:
        left = written(written(pairs.select("node", "centre").distinct(), "pairs").join(texts, "node"), "compared")
        right = texts.select(F.col("node").alias("centre"), F.col("packed").alias("centre_packed"))
        checked = left.join(right, "centre").select("node", "centre", "packed", "centre_packed").mapInArrow(verify, "node long, centre long, alike boolean")
        return written(checked.where("alike").select(F.col("node").alias("src"), F.col("centre").alias("dst")), "links")

    def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return classes
        known = classes.select(F.col("node").alias("src"), F.col("component").alias("dst")).where("src != dst")
        return written(connected_components(known.union(links)), "classes")

    def unsettled(entries: DataFrame, classes: DataFrame) -> DataFrame:
        entries = written(entries.drop("class").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component"), "entries")
        mixed = entries.groupBy("bucket").agg((F.min("class") < F.max("class")).alias("mixed")).where("mixed").select("bucket")
        return written(entries.join(written(mixed, "mixed"), "bucket"), "entries")

    def with_leads(entries: DataFrame, rank: Column) -> DataFrame:
        leads = written(entries.groupBy("bucket").agg(F.max_by(F.struct(*known), rank).alias("lead")), "leads")
        leads = leads.select("bucket", F.col("lead.node").alias("centre"), *(F.col(f"lead.{c}").alias(f"centre_{c}") for c in known[1:]))
        return entries.join(leads, "bucket").where(near)

    # Half of the bands take their smallest text as a centre, half the largest, so that more different pairs meet.
    entries = entries.withColumn("class", F.col("node"))
    links = alike(with_leads(entries, F.when(F.col("bucket") % 2 == 0, -F.col("node")).otherwise(F.col("node"))))
    # The original of many copies is linked to most of the first centres, while the copies may be unlike each other.
    classes = written(connected_components(links), "classes")
    degrees = written(links.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(F.count("*").alias("degree")), "degrees")
    entries = written(unsettled(entries, classes).join(degrees, "node", "left").fillna(0, ["degree"]), "entries")
    classes = joined(classes, alike(with_leads(entries, F.struct("degree", "node"))))

    # Texts that still share a bucket across classes are all compared: first the likeliest pair of any two
    # classes, which joins most of them, then every pair left.
    left = written(unsettled(entries, classes).select("bucket", "node", *_TRAITS, "class"), "left")
    described = written(texts.join(written(left.select("node").distinct(), "nodes"), "node", "left_semi").mapInArrow(describe, "node long, weight double, parity binary"), "described")
    for one_each in (True, False):
        entries = left if one_each else unsettled(left, classes)
        if entries.isEmpty():
            break
        classes = joined(classes, alike(_open_pairs(entries.select("bucket", "node", "class"), described, similarity, one_each, part_size)))
    return classes


def _open_pairs(entries: DataFrame, texts: DataFrame, similarity: float, one_each: bool, part_size: int) -> DataFrame:
    """``node, centre`` of texts that share a bucket, are of different classes and may be similar enough.

    A large bucket is cut into parts, and every two parts meet in a task of
    their own.  The parts of its largest class do not meet each other.
    """
    sizes = written(entries.groupBy("bucket", "class").count(), "sizes")
    cut = sizes.groupBy("bucket").agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.max("count").alias("in_largest"), F.sum("count").alias("n"))
    whole = F.col("n") <= part_size
    others = F.when(whole, 1).otherwise(F.ceil((F.col("n") - F.col("in_largest")) / part_size)).cast("int")
    own = F.when(whole, 0).otherwise(F.ceil(F.col("in_largest") / part_size)).cast("int")
    cut = written(cut.select("bucket", "largest", others.alias("others"), own.alias("own")), "cuts")
    dealt = entries.join(cut, "bucket")
    apart = (F.col("class") == F.col("largest")) & (F.col("own") > 0)
    draw = F.xxhash64("node")
    part = F.when(apart, F.col("others") + F.pmod(draw, F.greatest("own", F.lit(1)))).otherwise(F.pmod(draw, F.col("others"))).cast("int")
    partners = F.sequence(F.lit(0), F.when(apart, F.col("others")).otherwise(F.col("others") + F.col("own")) - 1)
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(partners))
    dealt = written(dealt.select("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "node", "class"), "dealt")
    order = ("bucket", "one", "two")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []

        def pairs() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                part, node, name, weight, parity = zip(*rows)
                found = possible_pairs(np.array(node), np.array(name), np.array(weight), list(parity), np.array(part), similarity, one_each)
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["node", "centre"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in (*order, "part", "node", "class", "weight", "parity"))):
                if row[:3] != group:
                    if len(rows) > 1:
                        yield pairs()
                    group, rows = row[:3], []
                rows.append(row[3:])
        yield pairs()

    met = dealt.join(texts.select("node", "weight", "parity"), "node").select(*order, "part", "node", "class", "weight", "parity")
    return met.repartition(*order).sortWithinPartitions(*order).mapInArrow(meet, "node long, centre long")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its class of near duplicates."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    classes = duplicate_classes(docs.withColumn("row", F.monotonically_increasing_id()))
    names = written(classes.groupBy("class_id").agg(F.min("doc_id").alias("class_doc_id"), F.count("*").alias("class_size")), "class-names")
    return written(classes, "members").join(names, "class_id").select("doc_id", F.col("class_doc_id").alias("class_id"), "class_size")
