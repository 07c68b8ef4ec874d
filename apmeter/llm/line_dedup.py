"""Deletes line runs that an earlier document, or an earlier part of the same one, has too.

Lines get numbers, and the suffixes of all documents' line sequences are sorted
by prefix doubling: a step joins the ranks of two neighbouring runs of ``2**k``
lines into the rank of the run of both.  Suffixes that share their first ``m``
lines form an interval of the suffix array; its earliest member stays.  Lines
and runs that occur once drop out of the sort at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmeter.llm.order import with_place
from apmeter.llm.words import slices
from apmeter.plans.storage import written


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``row, first_line, n_lines`` of every run that also begins earlier, for ``docs(row, doc_id, text)``.

    Only lines with a word count, and are numbered from 0 in each text.  The
    runs returned have at least ``least_words`` words and overlap; together
    they cover each maximal repeated run.  Earlier means a smaller
    ``(doc_id, row, line)``, null ids first.
    """
    full = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    lines = docs.select("row", F.col("doc_id").cast("long"), F.posexplode(full).alias("line", "value"))
    words = F.size(F.split(F.trim("value"), r"\s+"))
    lines = lines.select("row", "doc_id", "line", F.xxhash64("value").alias("value"), words.alias("words"))
    names = with_place(written(lines.groupBy("value").count().where("count > 1").select("value"), "line-names"), "value")
    suffixes = written(lines.join(written(names.select("value", F.col("place").alias("rank0")), "ranks"), "value").drop("value"), "suffixes")

    levels = int(least_words).bit_length()
    in_order = Window.partitionBy("row").orderBy("line")
    for k in range(1, levels):
        rank, half = f"rank{k - 1}", 1 << (k - 1)
        follows = F.lead("line", half).over(in_order) == F.col("line") + half
        paired = written(suffixes.withColumn("next", F.when(follows, F.lead(rank, half).over(in_order))), "paired")
        pairs = paired.where(F.col(rank).isNotNull() & F.col("next").isNotNull()).groupBy(rank, "next").count().where("count > 1")
        ranks = with_place(pairs.select(rank, "next"), rank, "next").withColumnRenamed("place", f"rank{k}")
        suffixes = written(paired.join(written(ranks, "ranks"), [rank, "next"], "left").drop("next"), "suffixes")

    ranks = [f"rank{k}" for k in range(levels)]
    by_text = suffixes.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "words", *ranks))).alias("lines"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["lines"]
            flat = found.flatten()
            text = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            line, words = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            rank = np.stack([flat.field(k + 2).fill_null(-1).to_numpy(zero_copy_only=False) for k in range(levels)])
            starts, sizes = least_runs(text, line, words, least_words)
            level = np.frexp(sizes)[1] - 1
            head, tail = rank[level, starts], rank[level, starts + sizes - (1 << level)]
            again = (head >= 0) & (tail >= 0)
            at = text[starts[again]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(at)), batch["doc_id"].take(pa.array(at)), *map(pa.array, (line[starts[again]], sizes[again], head[again], tail[again]))],
                ["row", "doc_id", "first_line", "n_lines", "head", "tail"],
            )

    schema = "row long, doc_id long, first_line long, n_lines long, head long, tail long"
    runs = written(by_text.mapInArrow(cut, schema), "runs")
    interval, place = ["n_lines", "head", "tail"], F.struct("doc_id", "row", "first_line")
    earliest = written(runs.groupBy(*interval).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "intervals")
    return runs.join(earliest, interval).where(~place.eqNullSafe(F.col("earliest"))).select("row", "first_line", "n_lines")


def least_runs(text: np.ndarray, line: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the shortest runs of enough words from each line on, and up to each line.

    Any longer run is covered by those within it.  Runs do not leave a text or jump over a line.
    """
    n = len(line)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    before = np.concatenate([[0], np.cumsum(words)])
    part = np.cumsum(np.concatenate([[True], (text[1:] != text[:-1]) | (line[1:] != line[:-1] + 1)]))
    here = np.arange(n)
    end = np.searchsorted(before, before[:-1] + least_words)
    start = np.searchsorted(before, before[1:] - least_words, side="right") - 1
    forward = (end <= n) & (part[np.minimum(end, n) - 1] == part)
    backward = (start >= 0) & (part[np.maximum(start, 0)] == part)
    runs = np.unique(np.concatenate([np.stack([here, end], 1)[forward], np.stack([start, here + 1], 1)[backward]]), axis=0)
    return runs[:, 0], runs[:, 1] - runs[:, 0]


def delete_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, its remaining ``text`` and ``n_removed`` lines.

    Null texts stay null, and texts without repeated runs stay as they are.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    runs = repeated_runs(rows.select("row", "doc.doc_id", "doc.text"), least_words)
    spans = written(runs.groupBy("row").agg(F.collect_set(F.struct("first_line", "n_lines")).alias("runs")), "spans")
    joined = rows.join(spans.hint("merge"), "row", "left")  # grows with the table, so it is never broadcast
    joined = joined.select("doc", F.col("doc.text").alias("text"), "runs")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = batch["text"].to_pylist(), [0] * batch.num_rows
            for i, runs in enumerate(batch["runs"].to_pylist()):
                if runs:
                    gone = {k for r in runs for k in range(r["first_line"], r["first_line"] + r["n_lines"])}
                    kept, k = [], 0
                    for line in texts[i].split("\n"):
                        full = line.strip(" ") != ""
                        if not (full and k in gone):
                            kept.append(line)
                        k += full
                    texts[i], removed[i] = "\n".join(kept), len(gone)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["doc", "text", "n_removed"])

    return joined.mapInArrow(delete, f"doc {rows.schema['doc'].dataType.simpleString()}, text string, n_removed long")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs that earlier documents have."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return delete_repeated_lines(docs).select("doc.doc_id", "text", "n_removed")
