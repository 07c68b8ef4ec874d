"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, then of their id, so that equal texts
stand together.  The splitters between shards are found before any row moves:
each pass counts the exact bytes below evenly spaced probes in the key range
that may hold a splitter, and narrows the range to the gap between two probes.
When every splitter is close enough, the rows are exchanged once.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.plans.storage import written

_KEY_BITS = 126


def find_splitters(rows: DataFrame, parts: int, tolerance: float = 0.01, probe_bits: int = 9) -> list[tuple[int, int]]:
    """Keys ``(high, low)`` at which shards 1, 2, ... begin, for ``rows(high, low, size)``.

    ``high`` and ``low`` are from 0 to 2**63 - 1.  Every splitter has the exact
    bytes below it within ``tolerance`` of a shard from its share, or is the
    nearest key there is.  A pass brings at most ``parts * 2**probe_bits`` sums
    to the driver, however many rows there are.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = [total * k / parts for k in range(1, parts)]
    near = tolerance * total / parts
    found: dict[int, int] = {}
    open_ranges: dict[int, list[tuple[int, float, int]]] = {0: [(k, goal, 0) for k, goal in enumerate(goals)]}
    bits = 0
    while open_ranges and bits < _KEY_BITS:
        step = min(probe_bits, (63 if bits < 63 else _KEY_BITS) - bits)
        sums: dict[int, dict[int, int]] = {}
        active = rows if bits == 0 else _in_ranges(rows, bits, list(open_ranges))
        for r in active.groupBy(*_leading_bits(bits + step)).agg(F.sum("size").alias("size")).collect():
            key = (r[0] << max(0, bits + step - 63)) | (r[1] if bits + step > 63 else 0)
            sums.setdefault(key >> step, {})[key] = r["size"]
        narrower: dict[int, list[tuple[int, float, int]]] = {}
        for at, wanted in open_ranges.items():
            keys = sorted(sums.get(at, {}))
            below = [0, *accumulate(sums[at][k] for k in keys)] if keys else [0]
            for k, goal, under in wanted:
                i = max(0, min(bisect_right(below, goal - under) - 1, len(keys) - 1))
                left, right = under + below[i], under + below[min(i + 1, len(keys))]
                last = bits + step == _KEY_BITS
                if abs(left - goal) <= near or (last and goal - left <= right - goal):
                    found[k] = (keys[i] if keys else at << step) << (_KEY_BITS - bits - step)
                elif abs(right - goal) <= near or last:
                    found[k] = (keys[i] + 1) << (_KEY_BITS - bits - step)
                else:
                    narrower.setdefault(keys[i], []).append((k, goal, left))
        open_ranges, bits = narrower, bits + step
    return [(found[k] >> 63, found[k] & (2**63 - 1)) for k in range(parts - 1)]


def at_group_edges(rows: DataFrame, splitters: list[tuple[int, int]], most: float) -> list[tuple[int, int]]:
    """``splitters`` moved to the nearer edge of the rows with one ``high`` that they cut.

    Rows with one ``high`` that have more than ``most`` bytes stay cut.
    """
    cut = {high for high, low in splitters if low}
    if not cut:
        return splitters
    groups = rows.where(F.col("high").isin(list(cut)))
    below = [F.sum(F.when(F.col("low") < low, F.col("size")).otherwise(0)).alias(f"below{i}") for i, (_, low) in enumerate(splitters)]
    sums = {r["high"]: r for r in groups.groupBy("high").agg(F.sum("size").alias("size"), *below).collect()}
    moved = []
    for i, (high, low) in enumerate(splitters):
        group = sums.get(high) if low else None
        if group and group["size"] <= most:
            high, low = high + (2 * group[f"below{i}"] > group["size"]), 0
        moved.append((high, low))
    return moved


def _leading_bits(n: int) -> list[Column]:
    """The first ``n`` bits of the key, as one or two columns."""
    high = F.shiftright("high", 63 - min(n, 63)).alias("h")
    return [high] if n <= 63 else [high, F.shiftright("low", _KEY_BITS - n).alias("l")]


def _in_ranges(rows: DataFrame, bits: int, ranges: list[int]) -> DataFrame:
    """Rows whose key starts with one of the given ``bits``-bit numbers."""
    if bits <= 63:
        return rows.where(F.shiftright("high", 63 - bits).isin(ranges))
    rest = bits - 63
    either = F.lit(False)
    for r in ranges:
        either |= (F.col("high") == r >> rest) & (F.shiftright("low", 63 - rest) == (r & ((1 << rest) - 1)))
    return rows.where(either)


def shard_documents(docs: DataFrame, shards: int = 24, tolerance: float = 0.01) -> DataFrame:
    """Moves every row of ``docs(doc_id, text)`` to its shard, with a gapless ``slot`` within it.

    The splitters alone decide where a document goes: each shard is one partition
    of the exchange, sorted and written whole with its texts.  ``size`` is the text's bytes in UTF-8 plus 8.  Shards are near equal in
    bytes; equal texts stay together unless they alone outgrow a shard.  Null texts count as empty.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    positive = (1 << 63) - 1
    rows = docs.select(
        "doc_id",
        "text",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.lit(positive)).alias("high"),
        F.xxhash64("doc_id").bitwiseAND(F.lit(positive)).alias("low"),
    )
    keys = written(rows.select("size", "high", "low"), "shard-keys")
    shard = F.lit(0)
    share = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    for high, low in at_group_edges(keys, find_splitters(keys, shards, tolerance), share):
        shard += F.when((F.col("high") > high) | ((F.col("high") == high) & (F.col("low") >= low)), 1).otherwise(0)
    moved = rows.withColumn("shard", shard).repartitionById(shards, "shard").sortWithinPartitions("high", "low", "doc_id")
    slot = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return written(moved.select("doc_id", "text", "size", "text_crc32", "shard", slot.alias("slot")), "shards")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
