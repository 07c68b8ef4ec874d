"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams.  A text
gets the language whose profile is nearest to its own by the out-of-place
distance: how far each of the text's top n-grams stands from its place in the
profile, with the profile's length for those that are missing.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from apmeter.llm.samples import bounded_sample, held_out
from apmeter.llm.words import slices

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point a letter class from 2 to 1023, or 1 for what is no letter.

    Latin letters keep classes of their own; other scripts share the rest.
    """
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(is_letter, np.where(points < 592, points + 2, 594 + points % 430), 1).astype(np.int32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of letters; white space and signs count as one gap."""
    points = np.frombuffer(unicodedata.normalize("NFC", text).lower().encode("utf-32-le"), np.uint32)
    c = np.concatenate([[1], _letters()[points], [1]])
    c = c[np.concatenate([[True], (c[1:] > 1) | (c[:-1] > 1)])]
    if len(c) < 3:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    two = (c[:-1] << 10) | c[1:]
    grams = np.sort(np.concatenate([c[c > 1], two, (two[:-1] << 10) | c[2:]]).astype(np.int32))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def top_ngrams(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first; ties go to the smaller code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))[:size]]


def language_profiles(docs: DataFrame, profile_size: int = 400, docs_per_language: int = 2000) -> dict[str, list[int]]:
    """The most frequent n-grams of each language in ``docs(doc_id, text, lang)``, in order.

    Rows with a null text or language teach nothing.  At most about
    ``docs_per_language`` documents of each language are counted.
    """
    sample = bounded_sample(docs.where(F.col("text").isNotNull()), "lang", docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                codes, counts = ngram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, code int, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= profile_size)
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


class Classifier:
    """Places of all profiles' n-grams as one table, for look-ups in bulk."""

    def __init__(self, profiles: dict[str, list[int]], profile_size: int = 400):
        self.size, self.langs = profile_size, sorted(profiles)
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p] or [0], np.int64))
        self.places = np.full((len(self.langs), len(self.codes) + 1), -1, np.int64)
        for row, lang in zip(self.places, self.langs):
            row[np.searchsorted(self.codes, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language (the first by name if tied) and 1 less its distance as a share of the largest."""
        top = top_ngrams(*ngram_counts(text or ""), self.size)
        if not len(top) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, top)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != top] = len(self.codes)
        places = self.places[:, at]
        off = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(off.argmin())
        return self.langs[best], 1.0 - float(off[best]) / (self.size * len(top))


def with_language(docs: DataFrame, profiles: dict[str, list[int]], profile_size: int = 400) -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letters gets ``und`` and 0.  Columns that
    already have these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Classifier(profiles, profile_size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.value(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    found = with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")
