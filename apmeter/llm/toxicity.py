"""Toxicity scores from character n-gram vectors.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean over its words, and a linear softmax turns that into the share
of the toxic class.  Vectors and softmax are trained together.  A misspelt word
shares most n-grams with the right spelling, so it gets nearly its weight.

All of it is linear up to the softmax: for scoring, each n-gram's vector folds
into one number, and a word costs one look-up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.samples import bounded_sample, held_out
from apmeter.llm.words import WordTable, mix, powers, slices

_WORD = re.compile(r"\w+")
#: So many average words join every text's mean, so that one odd word decides little in a short text.
SILENT_WORDS = 10


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def subwords(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 3 to 5 characters and the whole word, with word ends marked.

    Returns the hash buckets, and the index of the word that each belongs to.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    p = powers(int(max(6, sizes.max() + 1)))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    hashes, owners = [np.add.reduceat(codes * p[place + 1], starts)], [np.arange(len(words))]
    gram = codes * p[1] + np.append(codes[1:], np.uint64(0)) * p[2]
    for n in (3, 4, 5):
        if len(codes) < n:
            break
        gram = gram[: len(codes) - n + 1] + codes[n - 1 :] * p[n]
        fits = left[: len(gram)] >= n
        hashes.append(gram[fits] + np.uint64(n))
        owners.append(word[: len(gram)][fits])
    return (mix(np.concatenate(hashes)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


def train(
    bags: Iterable[tuple[int, list[str], list[int]]],
    toxic_share: float,
    buckets: int = 1 << 18,
    dim: int = 2,
    epochs: int = 5,
    gain: float = 60.0,
    least: int = 3,
    seed: int = 7,
) -> tuple[np.ndarray, float, float]:
    """Fits vectors and softmax to ``(label, words, counts)`` rows by AdaGrad over small batches.

    ``toxic_share`` is the share of label 1 among all labelled texts; rows are
    weighted to it.  N-grams in fewer than ``least`` texts teach nothing.
    Returns a number per n-gram bucket, that of an average word, and the bias,
    all of the toxic class against the other.
    """
    vocabulary: dict[str, int] = {}
    labels, rows = [], []  # a row has its words' numbers and their shares of the text's mean
    for label, words, counts in bags:
        labels.append(label)
        at = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int32, len(words))
        rows.append((at, np.asarray(counts, np.float32) * (gain / (sum(counts) + SILENT_WORDS))))
    if len(set(labels)) < 2:
        return np.zeros(buckets, np.float32), 0.0, float(np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3)))
    rng = np.random.default_rng(seed)
    grams, sizes, texts = _word_grams(list(vocabulary), rows, buckets, least)
    kept = np.fromiter(map(len, grams), np.int64, len(grams))
    starts, grams = np.cumsum(kept) - kept, np.concatenate(grams)

    vectors = rng.uniform(-0.5, 0.5, (buckets, dim)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full(buckets, 1e-6, np.float32), np.full((dim, 2), 1e-6), np.full(2, 1e-6)
    labels = np.array(labels)
    each = np.where(labels == 1, toxic_share / max(labels.mean(), 1e-9), (1 - toxic_share) / max(1 - labels.mean(), 1e-9))
    for epoch in range(epochs):
        rate = 0.2 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 48)):
            share = np.concatenate([rows[i][1] for i in batch])
            text = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            words, word = np.unique(np.concatenate([rows[i][0] for i in batch]), return_inverse=True)
            n = kept[words]
            owner = np.repeat(np.arange(len(words)), n)
            ids = grams[np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(len(owner))]
            means = [np.bincount(owner, vectors[ids, k], len(words)) / sizes[words] for k in range(dim)]
            mean = np.stack([np.bincount(text, m[word] * share, len(batch)) for m in means], axis=1)
            z = mean @ softmax + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(batch)), labels[batch]] -= 1
            error = p * each[batch, None] / len(batch)
            pull = error @ softmax.T
            pulls = [np.bincount(word, share * pull[text, k], len(words)) / sizes[words] for k in range(dim)]
            used, at = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(at, p[owner], len(used)) for p in pulls], axis=1)
            seen[used] += (step**2).mean(axis=1)
            vectors[used] -= (1.5 * rate * step / np.sqrt(seen[used])[:, None]).astype(np.float32)
            for value, slope, total in ((softmax, mean.T @ error, seen_softmax), (bias, error.sum(axis=0), seen_bias)):
                total += slope**2
                value -= (rate * slope / np.sqrt(total)).astype(np.float32)
    weights = np.where(texts >= least, vectors @ (softmax[:, 1] - softmax[:, 0]) * gain, 0).astype(np.float32)
    worth = np.bincount(np.repeat(np.arange(len(kept)), kept), weights[grams], len(kept)) / sizes
    means = [worth[at] @ share / gain for at, share in rows]
    return weights, float(np.average(means, weights=each)), float(bias[1] - bias[0])


def _word_grams(vocabulary: list[str], rows: list[tuple[np.ndarray, np.ndarray]], buckets: int, least: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each word's n-grams that at least ``least`` texts have, its number of all n-grams, and each n-gram's number of texts."""
    grams: list[np.ndarray] = []
    for start in range(0, len(vocabulary), 20_000):
        part = vocabulary[start : start + 20_000]
        found, owner = subwords(part, buckets)
        found = found[np.argsort(owner, kind="stable")].astype(np.int32)
        grams.extend(np.split(found, np.cumsum(np.bincount(owner, minlength=len(part)))[:-1]))
    texts = np.zeros(buckets, np.int64)
    for at, _ in rows:
        if len(at):
            texts[np.unique(np.concatenate([grams[i] for i in at]))] += 1
    return [g[texts[g] >= least] for g in grams], np.fromiter(map(len, grams), np.int64, len(grams)), texts


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> tuple[np.ndarray, float, float]:
    """Trains on about ``per_label`` texts of either label of ``labels(doc_id, toxic)``.

    Only the chosen texts' word counts reach the driver.  Null labels, ids and texts teach nothing.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = marks.agg(F.avg("toxic")).first()[0] or 0.0
    sample = bounded_sample(marks, "toxic", per_label).dropDuplicates(["doc_id"])
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("digest", F.xxhash64("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bags = [Counter(text_words(t.as_py())) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "toxic": batch["toxic"].cast(pa.int32()),
                "words": pa.array([list(b) for b in bags], pa.list_(pa.string())),
                "counts": pa.array([list(b.values()) for b in bags], pa.list_(pa.int32())),
            })

    bags = rows.mapInArrow(count, "doc_id long, digest long, toxic int, words array<string>, counts array<int>").toArrow()
    columns = [bags[c] for c in ("toxic", "words", "counts")]
    order = pc.sort_indices(bags, [("doc_id", "ascending"), ("digest", "ascending")])
    found = ([c[i].as_py() for c in columns] for i in order.to_pylist())
    return train((bag for bag in found if bag[1]), float(share))


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float, float], threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    Null and empty texts get the score of a text of average words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, usual, bias = shared.value

        def worth(words: list[str]) -> np.ndarray:
            grams, owner = subwords(words, len(weights))
            n = np.maximum(np.bincount(owner, minlength=len(words)), 1)
            return np.bincount(owner, weights[grams], len(words)) / n

        table = WordTable(worth)
        for batch in slices(batches):
            values = table([text_words(t.as_py()) for t in batch["text"]])
            z = np.array([(v.sum() + SILENT_WORDS * usual) / (len(v) + SILENT_WORDS) for v in values]) + bias
            result = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(result), pa.array((result >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return with_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
