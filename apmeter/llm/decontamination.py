"""Finds benchmark questions in documents, also with other names and numbers.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Runs of five template words are joined by hash with those of
the benchmark.  A document that has nearly all runs of a question holds it, if
each placeholder's value in the question has one counterpart in the document, or
in one of the places where the document has the question.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import WordTable, hash_words, slices, windows

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”‘’«»„…–—¿¡·•"
#: Words that measure; a question keeps its meaning if they change.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
    "g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons litre litres liter liters ml gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts".split()
)
_HAS_LETTER = re.compile(r"[^\W\d_]").search
_CLOSING = "\"')”’»"
_ENDS = frozenset(".!?:")
_NUMBER, _NAME, _UNIT = hash_words(["\1number", "\1name", "\1unit"])


def _describe(words: list[str]) -> np.ndarray:
    """Per word: its hash without case and edge signs, its placeholder (0: none), whether it is a name unless it begins a sentence, whether it ends one, whether it is a word."""
    cores = [w.strip(_EDGES) for w in words]
    lower = [c.lower() for c in cores]
    out = np.empty((len(words), 5), np.uint64)
    out[:, 0] = hash_words(lower)
    out[:, 1] = [_NUMBER if c[:1].isdigit() and not _HAS_LETTER(c) else _UNIT if c in UNITS else 0 for c in lower]
    out[:, 2] = [c[:1].isupper() for c in cores]
    out[:, 3] = [w.rstrip(_CLOSING)[-1:] in _ENDS for w in words]
    out[:, 4] = [bool(c) for c in cores]
    return out


def _templates(table: WordTable, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Template hashes and value hashes (0 where the template has the word itself) of each text."""
    found = []
    for words in table([t.split() for t in texts]):
        words = words.reshape(-1, 5)
        begins = np.concatenate([[True], words[:-1, 3] > 0])[: len(words)]
        slot = np.where((words[:, 2] > 0) & ~begins & (words[:, 1] == 0), _NAME, words[:, 1])
        real = words[:, 4] > 0
        found.append((np.where(slot > 0, slot, words[:, 0])[real], np.where(slot > 0, words[:, 0], np.uint64(0))[real]))
    return found


class _Questions:
    """Template runs of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.ids = [i for i, _ in items]
        templates = _templates(WordTable(_describe), [t for _, t in items])
        self.values = [v for _, v in templates]
        runs = [windows(t, size) if len(t) >= size else np.empty(0, np.uint64) for t, _ in templates]
        self.runs = np.array([len(np.unique(r)) for r in runs])
        hashes = np.concatenate([*runs, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([*(np.arange(len(r)) for r in runs), np.empty(0, np.int64)])[order].astype(np.int64)
        self.hashes = hashes[order]

    def found_in(self, template: np.ndarray, values: np.ndarray, size: int, similarity: float) -> Iterator[tuple[int, float, float]]:
        """Items of which the text has enough runs: id, share of runs, share of values with one counterpart."""
        if len(template) < size or not len(self.hashes):
            return
        runs = windows(template, size)
        low = np.searchsorted(self.hashes, runs)
        at = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        if not len(at):
            return
        n = np.searchsorted(self.hashes, runs[at], side="right") - low[at]
        entry = np.repeat(low[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        here, item = np.repeat(at, n), self.item[entry]
        for i in np.unique(item):
            own = item == i
            share = len(np.unique(self.hashes[entry[own]])) / self.runs[i]
            if share < similarity:
                continue
            place, start = self.place[entry[own]], here[own]
            slots = self._slot_share(i, place, start, values, size)
            if slots < similarity:
                share, slots = self._best_occurrence(i, entry[own], start, values, size, similarity) or (share, slots)
            yield self.ids[i], share, slots

    def _slot_share(self, i: int, place: np.ndarray, start: np.ndarray, values: np.ndarray, size: int) -> float:
        """Share of item ``i``'s placeholder values with one counterpart, for runs at ``place`` in it and ``start`` in the text."""
        step = np.arange(size)
        asked = self.values[i][(place[:, None] + step).ravel()]
        given = values[(start[:, None] + step).ravel()]
        pairs = Counter(zip(asked[asked > 0].tolist(), given[asked > 0].tolist()))
        most: dict[int, int] = {}
        for (value, _), count in pairs.items():
            most[value] = max(most.get(value, 0), count)
        return sum(most.values()) / sum(pairs.values()) if pairs else 1.0

    def _best_occurrence(self, i: int, entry: np.ndarray, start: np.ndarray, values: np.ndarray, size: int, similarity: float) -> tuple[float, float] | None:
        """Both shares of the occurrence with the most consistent values, among those with enough runs.

        Runs belong to one occurrence if the text puts them at most half the
        item's length off their places, so that neighbouring versions stay apart.
        """
        offset = start - self.place[entry]
        order = np.argsort(offset, kind="stable")
        entry, start, offset = entry[order], start[order], offset[order]
        centres, reach = np.unique(offset), len(self.values[i]) // 2
        low, high = np.searchsorted(offset, centres - reach), np.searchsorted(offset, centres + reach, side="right")
        best = None
        for k in np.flatnonzero(high - low >= similarity * self.runs[i]):
            part = slice(low[k], high[k])
            place = self.place[entry[part]]
            nearest = np.lexsort((np.abs(offset[part] - centres[k]), place))  # a run may stand at several places
            nearest = nearest[np.concatenate([[True], np.diff(place[nearest]) > 0])]
            share = len(np.unique(self.hashes[entry[part][nearest]])) / self.runs[i]
            if share >= similarity:
                slots = self._slot_share(i, place[nearest], start[part][nearest], values, size)
                if best is None or (slots, share) > best[::-1]:
                    best = share, slots
                if best == (1.0, 1.0):
                    break
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8, block_bytes: int = 1 << 25) -> DataFrame:
    """``doc_id, item_id, run_share, slot_share`` of every document that holds a benchmark item.

    A document holds an item if it has at least ``similarity`` of the item's
    runs of ``size`` template words, and at least that share of the item's
    placeholder values has one counterpart, in the whole text or in one
    occurrence of the item.  Null texts hold nothing; items of fewer than
    ``size`` words are found nowhere.  A repeated row is reported as often as it
    occurs.  The benchmark is taken in blocks of about ``block_bytes``, each
    sent to the executors for one pass over ``docs``.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    rows = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, run_share double, slot_share double"

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        questions = spark.sparkContext.broadcast(_Questions([tuple(r) for r in part.collect()], size))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = WordTable(_describe)
            for batch in slices(batches):
                found = []
                for doc_id, (template, values) in zip(batch["doc_id"].to_pylist(), _templates(table, batch["text"].to_pylist())):
                    found += [(doc_id, *x) for x in questions.value.found_in(template, values, size, similarity) if x[2] >= similarity]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.int64(), pa.float64(), pa.float64()])],
                        ["doc_id", "item_id", "run_share", "slot_share"],
                    )

        return rows.mapInArrow(find, schema)

    found = search(0)
    for block in range(1, blocks):
        found = found.unionAll(search(block))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return find_benchmark_items(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
