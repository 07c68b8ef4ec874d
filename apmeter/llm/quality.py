"""Quality rules: fixed limits first, then gradient-boosted trees over text statistics.

The trees are fitted to quality labels in numpy and flattened into node arrays,
so that a whole batch of texts walks down a tree with a few array look-ups.
Chosen statistics only ever lower the score (repetition, signs) or raise it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.samples import bounded_sample
from apmeter.llm.words import mix, slices, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistic, and +1 or -1 where the score may only rise or fall with it, or 0.
FEATURES = {
    "log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "digit_share": -1, "other_sign_share": 0, "distinct_word_share": 1, "words_per_line": 0,
}

_SYMBOLS, _SPACES = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES[[32, *range(9, 14)]] = True
_FULL = np.arange(256)
_STARTS_CHARACTER = (_FULL & 0xC0) != 0x80
_UPPER, _DIGIT = (_FULL >= 65) & (_FULL <= 90), (_FULL >= 48) & (_FULL <= 57)
_SIGN = (_FULL < 128) & (_FULL > 32) & ~_UPPER & ~_DIGIT & ~((_FULL >= 97) & (_FULL <= 122)) & ~_SYMBOLS


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the values of ``FEATURES`` of one text in UTF-8."""
    words = text.split()
    seen: dict[bytes, int] = {}
    ids = [seen.setdefault(w, len(seen)) for w in words]
    repeated = 0
    if len(seen) < len(words) and len(words) > 5:
        runs = windows(mix(np.array(ids, np.uint64) + np.uint64(1)))
        order = np.argsort(runs)
        same = np.flatnonzero(runs[order][1:] == runs[order][:-1])
        cover = np.zeros(len(words) + 1, np.int64)
        hit = np.zeros(len(runs), bool)
        hit[order[same]] = hit[order[same + 1]] = True
        np.add.at(cover, np.flatnonzero(hit), 1)
        np.add.at(cover, np.flatnonzero(hit) + 5, -1)
        repeated = int((np.cumsum(cover) > 0).sum())
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars, symbols = int(n[_STARTS_CHARACTER & ~_SPACES].sum()), int(n[_SYMBOLS].sum())
    counts = [len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated]
    w, c = max(len(words), 1), max(word_chars, 1)
    return counts, [
        float(np.log1p(len(words))), word_chars / w, symbols / w, counts[3] / max(len(lines), 1), repeated / w,
        n[_UPPER].sum() / c, n[_DIGIT].sum() / c, n[_SIGN].sum() / c, len(seen) / w, len(words) / max(len(lines), 1),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``k`` has the children ``2k+1`` and ``2k+2``."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of ``x``."""
        z = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            z += value[at - len(feature)]
        return 1 / (1 + np.exp(-z))


def boost(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: int = 10, good_share: float | None = None) -> Trees:
    """Fits boosted trees to labels 0 and 1 by Newton steps over histograms.

    Where ``signs`` is +1 or -1, no split lets the score go against it: leaves
    on the two sides are kept above and below the middle of the two values.
    Rows are weighted so that label 1 has ``good_share``, by default its share of ``y``.
    """
    each = np.ones(len(y))
    if good_share is not None and 0 < y.sum() < len(y):
        each = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y.mean()))
    good = (each * y).sum()
    base = float(np.log((good + 1) / (each.sum() - good + 1)))
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for k in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], axis=1)
    inner = 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    z = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-z))
        slope, bend = each * (y - p), each * p * (1 - p)
        at = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            low, high = bounds[node]
            best = (1e-6, 0, np.inf, (low, high), (low, high))
            for k, sign in enumerate(signs):
                if len(rows) < 2 * least or not len(edges[k]):
                    continue
                g, h, n = (np.cumsum(np.bincount(binned[rows, k], w, len(edges[k]) + 1)) for w in (slope[rows], bend[rows], None))
                gl, hl, nl, gr, hr = g[:-1], h[:-1], n[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
                vl, vr = np.clip(gl / (hl + 1), low, high), np.clip(gr / (hr + 1), low, high)
                whole = np.clip(g[-1] / (h[-1] + 1), low, high)
                gain = gl * vl - (hl + 1) * vl**2 / 2 + gr * vr - (hr + 1) * vr**2 / 2 - (g[-1] * whole - (h[-1] + 1) * whole**2 / 2)
                gain[(nl < least) | (n[-1] - nl < least) | (sign * (vr - vl) < 0)] = 0
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    mid = (vl[i] + vr[i]) / 2
                    sides = {0: ((low, high), (low, high)), 1: ((low, mid), (mid, high)), -1: ((mid, high), (low, mid))}[sign]
                    best = (gain[i], k, edges[k][i], *sides)
            feature[t, node], limit[t, node] = best[1], best[2]
            bounds[2 * node + 1], bounds[2 * node + 2] = best[3], best[4]
            at[rows] = 2 * node + 1 + (x[rows, best[1]] > best[2])
        for leaf in range(inner + 1):
            rows = at == leaf + inner
            value[t, leaf] = rate * np.clip(slope[rows].sum() / (bend[rows].sum() + 1), *bounds[leaf + inner]) if rows.any() else 0.0
        z += value[t, at - inner]
    return Trees(feature, limit, value, base, depth)


def with_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """``carried`` columns, the counts of ``COUNTS`` and an array ``features`` for every row; a null text counts as empty."""
    rows = docs.select(*carried, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    fields = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"), *(f"{c} long" for c in COUNTS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [statistics(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in carried),
                    *(pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(COUNTS))),
                    pa.array([f[1] for f in found], pa.list_(pa.float64())),
                ],
                [*carried, *COUNTS, "features"],
            )

    return rows.mapInArrow(measure, f"{fields}, features array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> Trees:
    """Fits the trees to about ``per_label`` texts of either label of ``labels(doc_id, quality)`` at most, weighted to the labels' shares among all."""
    marks = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = marks.agg(F.avg("quality")).first()[0]
    sample = bounded_sample(marks, "quality", per_label).dropDuplicates(["doc_id"])
    rows = with_statistics(docs.join(F.broadcast(sample), "doc_id"), "doc_id", "quality").select("doc_id", "quality", "features").collect()
    rows = sorted(tuple(r) for r in rows)
    x = np.array([r[2] for r in rows]).reshape(-1, len(FEATURES))
    return boost(x, np.array([r[1] for r in rows], float), list(FEATURES.values()), good_share=share)


def with_quality(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    Texts of under 10 words, or with over a fifth of their words in repeated
    five-word runs, fail without a look at the trees.  The others are kept if the
    trees give at least ``threshold``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["features"].to_pylist(), float).reshape(-1, len(FEATURES))
            columns = [batch[c] for c in batch.schema.names if c != "features"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value(x))], ["doc_id", *COUNTS, "quality"])

    scored = with_statistics(docs, "doc_id").mapInArrow(judge, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, quality double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= threshold)).alias("kept"), "quality"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, learnt from the quality labels."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return with_quality(docs, learn_quality(docs, labels))
