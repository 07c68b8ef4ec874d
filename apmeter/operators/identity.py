"""User identity: user numbers, name spellings and group keys.

A ``user_id`` is ``<prefix>_<name>_<number>``.  The number (token 2) is the
stable identity and stays text; the name (token 1) is misspelt per record,
so the canonical name of a user is its most frequent exact spelling.
"""

from __future__ import annotations

from collections.abc import Callable

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from apmeter.functions.tokens import (
    DELIMITER,
    group_key,
    name_token,
    number_token,
    token,
    user_id_tokens,
)


def extract_tokens(
    df: DataFrame,
    column: str,
    positions: dict[str, int],
    delimiter: str = DELIMITER,
    on_malformed: str = "null",
) -> DataFrame:
    """Append one column per named 0-based token position of ``column``.

    ``on_malformed="error"`` fails the job when a value lacks a requested
    token (the strict form); ``"null"`` yields NULL for it.
    """
    if on_malformed not in ("null", "error"):
        raise ValueError("on_malformed must be 'null' or 'error'")
    out = {}
    for name, pos in positions.items():
        value = token(column, pos, delimiter)
        if on_malformed == "error":
            value = F.when(
                value.isNull(),
                F.raise_error(F.concat(F.lit(f"malformed {column}: "), F.coalesce(F.col(column), F.lit("NULL")))),
            ).otherwise(value)
        out[name] = value
    return df.withColumns(out)


def user_id_token_columns(df: DataFrame) -> DataFrame:
    """``record_id, user_id`` with prefix, name and number tokens."""
    return extract_tokens(
        df.select("record_id", "user_id"),
        "user_id",
        {"prefix_token": 0, "name_token": 1, "number_token": 2},
    )


def with_user_num_id(df: DataFrame, strict: bool = False) -> DataFrame:
    """Append ``user_num_id`` (token 2 of ``user_id``), keeping every record.

    Unresolvable ids get NULL, or fail the job when ``strict``.
    """
    return extract_tokens(df, "user_id", {"user_num_id": 2}, on_malformed="error" if strict else "null")


def resolved_users(df: DataFrame, name_col: str | None = "user_name") -> DataFrame:
    """Records that resolve to a user number, with ``user_num_id`` (and the spelling)."""
    cols = {"user_num_id": number_token("user_id")}
    if name_col:
        cols[name_col] = name_token("user_id")
    return df.withColumns(cols).where(F.col("user_num_id").isNotNull())


def user_name_counts(df: DataFrame) -> DataFrame:
    """Records per (user number, exact spelling), repeats included."""
    return (
        resolved_users(df.select("user_id"))
        .groupBy("user_num_id", "user_name")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _rank_spellings(counts: DataFrame) -> Column:
    w = Window.partitionBy("user_num_id").orderBy(F.desc("n_records"), F.asc("user_name"))
    return F.row_number().over(w)


def canonical_user_names(df: DataFrame) -> DataFrame:
    """Each user's most frequent spelling; ties go to the smallest by code point.

    Counting first collapses the records map-side, so the ranking window only
    sees one row per distinct spelling of a user.
    """
    counts = user_name_counts(df)
    return (
        counts.withColumn("_rank", _rank_spellings(counts))
        .where(F.col("_rank") == 1)
        .select("user_num_id", "user_name")
    )


def user_name_variants(df: DataFrame) -> DataFrame:
    """Every spelling of each user with its count, share of the user's records and rank."""
    counts = user_name_counts(df)
    total = F.sum("n_records").over(Window.partitionBy("user_num_id"))
    return counts.select(
        "user_num_id",
        "user_name",
        "n_records",
        (F.col("n_records") / total).cast("double").alias("share"),
        _rank_spellings(counts).cast("int").alias("rank"),
    )


def tied_user_names(df: DataFrame) -> DataFrame:
    """Users whose highest spelling count is shared by two or more spellings."""
    counts = user_name_counts(df)
    top = counts.withColumn("_top", F.max("n_records").over(Window.partitionBy("user_num_id")))
    return (
        top.where(F.col("n_records") == F.col("_top"))
        .groupBy("user_num_id")
        .agg(F.max("n_records").alias("top_count"), F.sort_array(F.collect_list("user_name")).alias("spellings"))
        .where(F.size("spellings") >= 2)
    )


def spelling_normalizer() -> Callable[[Column], Column]:
    """Unicode NFC, outer white space trimmed, lower-cased, as a pandas UDF.

    Spark has no Unicode normalization built in, so this one step runs as an
    Arrow-batched pandas UDF; callers apply it to distinct spellings only.
    The function is built here so that it ships to workers by value.
    """

    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(fold, StringType())


def normalized_name_counts(df: DataFrame, trim_number: bool = True) -> DataFrame:
    """Records per (user number, normalized spelling).

    The number is trimmed of white space when ``trim_number``.  Raw
    spellings are counted first in the JVM; the Python step then runs once
    per distinct raw spelling instead of once per record.
    """
    users = resolved_users(df.select("user_id"))
    if trim_number:
        users = users.withColumn("user_num_id", F.regexp_replace("user_num_id", r"(?U)^\s+|\s+$", ""))
    raw = (
        users
        .groupBy("user_num_id", "user_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        raw.withColumn("user_name", spelling_normalizer()("user_name"))
        .groupBy("user_num_id", "user_name")
        .agg(F.sum("n").alias("n_records"))
    )


def canonical_user_names_normalized(df: DataFrame) -> DataFrame:
    """Most frequent normalized spelling per user, its count and the number of spellings."""
    counts = normalized_name_counts(df)
    ranked = counts.withColumns(
        {
            "_rank": _rank_spellings(counts),
            "n_spellings": F.count(F.lit(1)).over(Window.partitionBy("user_num_id")),
        }
    )
    return ranked.where(F.col("_rank") == 1).select("user_num_id", "user_name", "n_records", "n_spellings")


def suspect_shared_user_numbers(df: DataFrame, min_records: int = 2, min_distance: int = 3) -> DataFrame:
    """User numbers seen with clearly different normalized names.

    Only spellings with at least ``min_records`` records are considered; a
    user is flagged when two of them are ``min_distance`` or more edits apart
    (Levenshtein over code points).  Pairs are formed per user between
    distinct frequent spellings only, never between records.
    """
    spell = (
        normalized_name_counts(df, trim_number=False)
        .where(F.col("n_records") >= min_records)
        .select("user_num_id", "user_name")
    )
    n_spell = spell.groupBy("user_num_id").agg(F.count(F.lit(1)).alias("n_spellings")).where("n_spellings >= 2")
    a = spell.join(n_spell.select("user_num_id"), "user_num_id", "left_semi").alias("a")
    b = spell.alias("b")
    pairs = a.join(
        b,
        (F.col("a.user_num_id") == F.col("b.user_num_id")) & (F.col("a.user_name") < F.col("b.user_name")),
    ).select(
        F.col("a.user_num_id").alias("user_num_id"),
        F.levenshtein(F.col("a.user_name"), F.col("b.user_name")).alias("d"),
    )
    worst = pairs.groupBy("user_num_id").agg(F.max("d").cast("int").alias("max_distance"))
    return (
        worst.where(F.col("max_distance") >= min_distance)
        .join(n_spell, "user_num_id")
        .select("user_num_id", "n_spellings", "max_distance")
    )


def malformed_user_ids(df: DataFrame) -> DataFrame:
    """Records whose ``user_id`` does not resolve cleanly, with the first reason.

    Reasons in order: ``null``, ``too_few_tokens`` (under three),
    ``extra_tokens`` (over three) and ``bad_number`` (token 2 empty or not
    all ASCII digits).
    """
    tokens = user_id_tokens("user_id")
    n = F.size(tokens)
    num = F.get(tokens, 2)
    reason = (
        F.when(F.col("user_id").isNull(), "null")
        .when(n < 3, "too_few_tokens")
        .when(n > 3, "extra_tokens")
        .when(~num.rlike("^[0-9]+$"), "bad_number")
    )
    return df.select("record_id", "user_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_group_id(df: DataFrame) -> DataFrame:
    """Append ``group_id`` = ``<token 0>_<token 2>``; coordinates play no part."""
    return df.withColumn("group_id", group_key("user_id"))


def user_group_traffic(df: DataFrame) -> DataFrame:
    """Record count, distinct devices and volume totals per group key."""
    return (
        with_group_id(df.select("user_id", "device_id", "traffic_in", "traffic_out"))
        .where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("device_id").alias("n_devices"),
            F.sum("traffic_in").cast("decimal(38,6)").alias("traffic_in_total"),
            F.sum("traffic_out").cast("decimal(38,6)").alias("traffic_out_total"),
        )
    )


# DuckDB statements of the same results over a ``traffic_records`` view.
# ``tok`` splits user_id after trailing '_' are stripped (1-based lists).
TOKENS_CTE = """tok AS (
  SELECT *, string_split(rtrim(user_id, '_'), '_') AS toks FROM traffic_records
), usr AS (
  SELECT *, toks[3] AS user_num_id, toks[2] AS user_name FROM tok
  WHERE user_id IS NOT NULL AND len(toks) >= 3
)"""

EXTRACT_USER_ID_TOKENS_SQL = """
WITH tok AS (SELECT record_id, user_id, string_split(rtrim(user_id, '_'), '_') AS toks FROM traffic_records)
SELECT record_id, user_id, toks[1] AS prefix_token, toks[2] AS name_token, toks[3] AS number_token FROM tok
"""

ENRICH_USER_NUM_ID_SQL = """
SELECT record_id, date, device_id, longitude, latitude, time_spent, user_id, traffic_in, traffic_out,
       payment, price_in, price_out, received_at,
       CASE WHEN len(string_split(rtrim(user_id, '_'), '_')) >= 3
            THEN string_split(rtrim(user_id, '_'), '_')[3] END AS user_num_id
FROM traffic_records
"""

USER_NAME_COUNTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT user_num_id, user_name, count(*) AS n_records FROM usr GROUP BY ALL
"""

CANONICAL_USER_NAMES_SQL = f"""
WITH {TOKENS_CTE}, c AS (SELECT user_num_id, user_name, count(*) AS n FROM usr GROUP BY ALL)
SELECT user_num_id, user_name FROM c
QUALIFY row_number() OVER (PARTITION BY user_num_id ORDER BY n DESC, user_name) = 1
"""

USER_NAME_VARIANTS_SQL = f"""
WITH {TOKENS_CTE}, c AS (SELECT user_num_id, user_name, count(*) AS n_records FROM usr GROUP BY ALL)
SELECT user_num_id, user_name, n_records,
       n_records / sum(n_records) OVER (PARTITION BY user_num_id) AS share,
       CAST(row_number() OVER (PARTITION BY user_num_id ORDER BY n_records DESC, user_name) AS INTEGER) AS rank
FROM c
"""

TIED_USER_NAMES_SQL = f"""
WITH {TOKENS_CTE}, c AS (SELECT user_num_id, user_name, count(*) AS n FROM usr GROUP BY ALL),
t AS (SELECT *, max(n) OVER (PARTITION BY user_num_id) AS top FROM c)
SELECT user_num_id, max(n) AS top_count, list_sort(list(user_name)) AS spellings
FROM t WHERE n = top GROUP BY user_num_id HAVING count(*) >= 2
"""

MALFORMED_USER_IDS_SQL = """
WITH tok AS (SELECT record_id, user_id, string_split(rtrim(user_id, '_'), '_') AS toks FROM traffic_records),
r AS (
  SELECT record_id, user_id,
         CASE WHEN user_id IS NULL THEN 'null'
              WHEN len(toks) < 3 THEN 'too_few_tokens'
              WHEN len(toks) > 3 THEN 'extra_tokens'
              WHEN NOT regexp_full_match(toks[3], '[0-9]+') THEN 'bad_number' END AS reason
  FROM tok)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ACCESS_POINT_USER_GROUPS_SQL = """
SELECT record_id, date, device_id, longitude, latitude, time_spent, user_id, traffic_in, traffic_out,
       payment, price_in, price_out, received_at,
       CASE WHEN len(string_split(rtrim(user_id, '_'), '_')) >= 3
            THEN string_split(rtrim(user_id, '_'), '_')[1] || '_' || string_split(rtrim(user_id, '_'), '_')[3]
       END AS group_id
FROM traffic_records
"""
