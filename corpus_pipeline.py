"""Turns the documents table into token ids for language-model training.

Each stage takes all documents that the one before it kept.  All but the last
return the columns of the input; between stages the table is written and read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.decontamination import find_benchmark_items
from apmeter.llm.language_id import UNKNOWN, language_profiles, with_language
from apmeter.llm.line_dedup import delete_repeated_lines
from apmeter.llm.near_dedup import duplicate_classes
from apmeter.llm.tokenization import token_table
from apmeter.plans.storage import written

#: Texts this far from every language profile are no prose; prose scores 0.4 and more.
LEAST_LANGUAGE_SCORE = 0.2


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as struct ``doc`` with a number ``row``, so that repeated ids and odd column names do no harm."""
    return docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of struct ``doc`` with another text, and its length where the table has one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(f.name, F.col("doc")[f.name]).alias(f.name) for f in docs.schema["doc"].dataType]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters, and those far from every language's profile."""
    profiles = language_profiles(docs.select("doc_id", "text", "lang"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return with_language(rows, profiles).where(known).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes line runs of 50 words or more that earlier documents have, and documents that consist of them."""
    left = delete_repeated_lines(docs)
    return left.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(_with_text(left, F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each class of near duplicates."""
    rows = _numbered(docs)
    classes = duplicate_classes(rows.select("row", "doc.doc_id", "doc.text"))
    first = written(classes.where("row = class_id").select("row"), "first-of-class")
    return rows.join(first.hint("merge"), "row").select("doc.*")  # grows with the table, so it is never broadcast


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _numbered(docs)
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = find_benchmark_items(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    leaks = written(found.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return token_table(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``, each stage's table written and read again."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "documents")
    return STAGES[-1][1](spark, docs, data_dir)
