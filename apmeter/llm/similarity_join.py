"""Links between documents that share most of their five-word shingles, by parity sketches.

A sketch is a row of bits; every shingle of a document flips one.  Where two
documents' sketches differ, a shingle is in one of them alone, so the bits that
differ never outnumber such shingles, and their number rules pairs out safely.

The same holds for blocks of a very long sketch.  Two documents similar enough
differ in so few shingles that some blocks are alike (the pigeonhole principle),
so documents that are to be compared meet by equal blocks.  Of the blocks a
document could meet others by, it leaves out as many of the commonest as the
bound on the difference allows.  How many blocks there are depends on the band of
sizes that the larger document belongs to.

No link is lost: all documents that meet are compared, unless links found before
have joined them or their sketches rule the pair out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import hash_texts, mix, slices, windows
from apmeter.operators.graph import connected_components
from apmeter.plans.storage import written

#: Shingles are counted in so many cells.  The counts only order blocks from rare
#: to common, so that any number of cells gives the same links.
CELLS = 1 << 18
#: Documents of one block compared at a time; larger groups are cut into such parts.
PART = 2048


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct hashes of each text's five-word runs, ascending; A-Z in lower case."""
    return [np.unique(windows(words)) for words in hash_texts([t.encode().lower() for t in texts])]


class Threshold:
    """Two sets are linked if their intersection is ``percent`` % of their union or more."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")
        self.percent = percent

    def partner(self, size):
        """The largest set that one of ``size`` can be linked with."""
        return size * 100 // self.percent

    def apart(self, sizes):
        """In how many elements two linked sets differ at most, for the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both > 0 and 100 * both >= self.percent * (len(a) + len(b) - both)


def blocks_for(size: np.ndarray) -> np.ndarray:
    """How many blocks the sketches of a pair have whose larger set has ``size`` elements."""
    return np.maximum(64, 1 << np.floor(np.log2(np.maximum(size, 1))).astype(np.int64))


def block_keys(sets: list[np.ndarray], commonness: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which sets meet, and the place of each key's set.

    A block's bits are held as the exclusive or of its elements' hashes.  Blocks
    are as rare as their rarest element.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    most = threshold.partner(sizes)
    roles = [(i, b) for i, (own, other) in enumerate(zip(blocks_for(sizes), blocks_for(most))) if sizes[i] for b in {int(own), int(other)}]
    if not roles:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    owner, blocks = np.array(roles).T
    least = threshold.apart(sizes[owner] + np.minimum(most[owner], 2 * blocks - 1)) + 1
    elements = np.concatenate([sets[i] for i in owner])
    role = np.repeat(np.arange(len(owner)), sizes[owner])
    shift = (64 - np.log2(blocks).astype(np.int64)).astype(np.uint64)
    block = elements >> shift[role]
    starts = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (role[1:] != role[:-1])]))
    role, block = role[starts], block[starts]
    keys = _keys(np.bitwise_xor.reduceat(elements, starts), block, blocks[role])
    common = np.minimum.reduceat(commonness[(elements & np.uint64(CELLS - 1)).astype(np.int64)], starts)
    order = np.argsort(role.astype(np.uint64) << np.uint64(50) | common.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
    role, keys, block = role[order], keys[order], block[order]
    found = np.bincount(role, minlength=len(owner))
    rank = np.arange(len(role)) - (np.cumsum(found) - found)[role]
    chosen = rank < least[role]
    out, places = [keys[chosen]], [owner[role[chosen]]]
    for k in np.flatnonzero(found < least):  # all elements lie in very few blocks: empty ones have to do as well
        empty = np.setdiff1d(np.arange(blocks[k], dtype=np.uint64), block[role == k])[: least[k] - found[k]]
        out.append(_keys(np.zeros(len(empty), np.uint64), empty, np.full(len(empty), blocks[k])))
        places.append(np.full(len(empty), owner[k]))
    return np.concatenate(out).view(np.int64), np.concatenate(places)


def _keys(bits: np.ndarray, block: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return mix(bits ^ mix(block + (blocks.astype(np.uint64) << np.uint64(20)) + np.uint64(1)))


def sketch(elements: np.ndarray, threshold: Threshold) -> bytes:
    """Four bits for each block of the largest pairs that a set can be in; each element flips one."""
    bits = 4 * int(blocks_for(threshold.partner(np.array([len(elements)])))[0])
    places = (elements >> np.uint64(8)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, longer ones folded to the length of the shortest."""
    words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches])


def _commonness(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are among ``texts(text)``, in eighths of a doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CELLS, np.int64)
        for batch in slices(batches, max_bytes=1_000_000):
            words = hash_texts([t.encode().lower() for t in batch["text"].to_pylist()])
            cells = [(windows(w) & np.uint64(CELLS - 1)).astype(np.int64) for w in words]
            n += np.bincount(np.concatenate(cells), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["cell", "n"])

    sums = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(CELLS)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return (np.log2(counts) * 8).astype(np.int64)


def similar_components(docs: DataFrame, percent: int = 80, part_size: int = PART) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two texts are linked if their sets of shingles are at least ``percent`` %
    alike (intersection over union); a text of fewer than five words has one
    shingle.  ``component_id`` is the smallest ``doc_id`` that links lead to.  Null
    texts and texts without words have no shingles and are linked with nothing.
    A row with a null ``doc_id`` stands for the smallest id that has its text, and
    for nothing if there is none.  ``part_size`` is how many texts of one key are
    compared at a time; it does not change the result.
    """
    spark, threshold = docs.sparkSession, Threshold(percent)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    texts = written(docs.groupBy("text").agg(F.min("doc_id").alias("node")), "texts")
    common = spark.sparkContext.broadcast(_commonness(texts))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            sets = shingle_sets(batch["text"].to_pylist())
            nodes = batch["node"].to_numpy(zero_copy_only=False)
            keys, places = block_keys(sets, common.value, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[places]), pa.nulls(len(keys), pa.int32())], _MET)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["node"], pa.array(np.fromiter(map(len, sets), np.int32, len(sets)))], _MET)

    # Keys that only one text has are left out; rows with a text's number of shingles pass through.
    keyed = texts.where("node is not null").mapInArrow(meet, "key long, node long, n int")
    met = written(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "key long, node long, n int"), "met")
    sizes = met.where("n is not null").select("node", "n")
    entries = met.where("n is null").select("key", "node")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            sets = shingle_sets(batch["text"].to_pylist())
            central = [float(common.value[(s & np.uint64(CELLS - 1)).astype(np.int64)].mean()) for s in sets]
            columns = [pa.array(np.fromiter(map(len, sets), np.int32, len(sets))), pa.array(central, pa.float64()), pa.array([sketch(s, threshold) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["text"], *columns], ["node", "text", "n", "central", "sketch"])

    nodes = written(entries.select("node").distinct(), "nodes").hint("merge")  # grows with the table, so it is never broadcast
    candidates = texts.join(nodes, "node", "left_semi").select("node", "text")
    candidates = written(candidates.mapInArrow(describe, "node long, text string, n int, central double, sketch binary"), "candidates")
    links = _links(entries, candidates, threshold, part_size)
    classes = written(connected_components(links), "components")
    named = texts.select(F.md5("text").alias("digest"), "node").join(sizes, "node").join(classes, "node", "left")
    named = written(named.select("digest", "n", F.coalesce("component", "node").alias("component")), "named")
    members = docs.select("doc_id", F.md5("text").alias("digest")).join(named, "digest", "left")
    alone = F.coalesce("n", F.lit(0)) == 0
    return members.select("doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


_MET = ["key", "node", "n"]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key another row has too, and those with ``n``; rows come sorted by key."""
    held, held_met = None, False  # the last row, which the next batch may repeat
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        entry = rows["n"].is_null().to_numpy()
        keys = rows["key"].to_numpy()
        same = (keys[1:] == keys[:-1]) & entry[1:] & entry[:-1]
        met = np.concatenate([[held_met], same]) | np.concatenate([same, [False]]) | ~entry
        keep = rows.slice(0, len(keys) - 1).filter(pa.array(met[:-1]))
        yield from keep.combine_chunks().to_batches()
        held, held_met = rows.slice(len(keys) - 1).combine_chunks().to_batches()[0], bool(met[-1])
    if held is not None and held_met:
        yield held


def _links(entries: DataFrame, candidates: DataFrame, threshold: Threshold, part_size: int) -> DataFrame:
    """``src, dst`` between similar texts that share a key of ``entries(key, node)``, enough of them to join all that are linked.

    First every text is compared with the one of each key whose shingles are the
    commonest, such as the original of many copies.  Then texts that share a
    key and are still not joined are compared, whatever their number.  Where only
    two texts share a key, the first comparison was theirs.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, centre, size = None, 0, 0
        for batch in batches:
            found: list[tuple[int, int]] = []
            for k, node, n in zip(*(batch[c].to_pylist() for c in ("key", "node", "n"))):
                if k != key:
                    key, centre, size = k, node, n
                elif node != centre and threshold.partner(min(n, size)) >= max(n, size):
                    found.append((min(node, centre), max(node, centre)))
            yield _pairs(list(set(found)))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b, x, y, n, m in zip(*(batch[c].to_pylist() for c in ("src", "dst", "src_sketch", "dst_sketch", "src_n", "dst_n"))):
                x, y = folded([x, y])
                if np.bitwise_count(x ^ y).sum() <= threshold.apart(n + m):
                    found.append((a, b))
            yield _pairs(found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            found = []
            columns = [batch[c] for c in ("src", "dst", "src_text", "dst_text")]
            for k in range(batch.num_rows):
                a, b = (c[k].as_py() for c in columns[:2])
                for node, text in ((a, columns[2]), (b, columns[3])):
                    if node not in known:
                        if len(known) > 2000:
                            known = {i: known[i] for i in (a, b) if i in known}
                        known[node] = shingle_sets([text[k].as_py()])[0]
                if threshold.linked(known[a], known[b]):
                    found.append((a, b))
            yield _pairs(found)

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("src", "dst"):
            pairs = pairs.join(candidates.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
        return pairs

    def similar(pairs: DataFrame) -> DataFrame:
        # Texts travel only for the few pairs that their sketches leave open.
        pairs = written(pairs.distinct(), "pairs")
        left = written(with_both(pairs, "n", "sketch").mapInArrow(possible, "src long, dst long"), "possible-pairs")
        return written(with_both(left, "text").mapInArrow(compare, "src long, dst long"), "links")

    traits = candidates.select("node", "n", "central")
    led = entries.join(traits, "node").repartition("key").sortWithinPartitions("key", F.desc("central"), "node")
    links = similar(led.select("key", "node", "n").mapInArrow(lead, "src long, dst long"))

    classes = written(connected_components(links), "classes")
    entries = written(entries.join(classes, "node", "left").select("key", "node", F.coalesce("component", "node").alias("class")), "entries")
    mixed = entries.groupBy("key").agg(F.count("*").alias("count"), F.min("class").alias("first"), F.max("class").alias("last")).where("first < last and count > 2")
    parts = F.ceil(F.col("count") / part_size).cast("int")
    mixed = written(mixed.select("key", parts.alias("parts")), "mixed")
    # A key with many texts is cut into parts, and every two parts are compared in a task of their own.
    dealt = entries.join(mixed, "key").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("key", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "node", "class")
    dealt = written(dealt, "dealt").join(candidates.select("node", "n", "sketch"), "node")
    order = ("key", "one", "two")

    def unruled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, seen = None, [], set()
        for batch in batches:
            found = []
            for row in zip(*(batch[c].to_pylist() for c in (*order, "part", "node", "class", "n", "sketch"))):
                if row[:3] != group:
                    found += _close(rows, threshold)
                    group, rows = row[:3], []
                rows.append(row[2:])
            new = set(found) - seen
            seen = (seen | new) if len(seen) < 500_000 else new
            yield _pairs(list(new))
        yield _pairs(list(set(_close(rows, threshold)) - seen))

    return links.union(similar(dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(unruled, "src long, dst long")))


def _close(rows: list[tuple], threshold: Threshold) -> list[tuple[int, int]]:
    """Pairs of different classes that sizes and sketches do not rule out.

    ``rows`` have the number of the second part, then part, node, class, size and
    sketch; of two different parts only pairs across them are taken.
    """
    if len(rows) < 2:
        return []
    two, part, node, group, size = np.array([r[:5] for r in rows], np.int64).T
    across = part.min() != part.max()
    bits, found = folded([r[5] for r in rows]), []
    right = np.flatnonzero(part == two)
    for i in np.flatnonzero(part != two) if across else range(len(rows)):
        others = right if across else np.arange(i + 1, len(rows))
        others = others[(group[others] != group[i]) & (threshold.partner(np.minimum(size[others], size[i])) >= np.maximum(size[others], size[i]))]
        near = others[np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= threshold.apart(size[others] + size[i])]
        found += [(min(node[i], node[j]), max(node[i], node[j])) for j in near]
    return [(int(a), int(b)) for a, b in found]


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["src", "dst"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the component of texts that share 80 % of their shingles."""
    return similar_components(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text"))
