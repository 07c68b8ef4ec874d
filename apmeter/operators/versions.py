"""Repeated deliveries and corrections of traffic records.

The source re-delivers some records unchanged (exact repeats) and corrects
others by sending the same ``record_id`` later with a changed payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmeter.schema import TRAFFIC_COLUMNS


# Columns that order otherwise tied versions of a record, most significant first.
TIE_BREAK = ["date", "device_id", "longitude", "latitude", "time_spent", "user_id",
             "traffic_in", "traffic_out", "price_in", "price_out"]


def dedup_records(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (NULL equals NULL); corrections stay.

    A plain ``distinct`` hashes whole rows, so partial deduplication happens
    map-side before the shuffle and no key can become hot.
    """
    return df.select(*TRAFFIC_COLUMNS).distinct()


def latest_versions(df: DataFrame, tie_break: tuple[str, ...] = tuple(TIE_BREAK)) -> DataFrame:
    """The latest delivered version of each record.

    Per ``record_id``: greatest ``received_at``, then greatest ``payment``
    with NULL lowest; remaining ties are identical deliveries, any one wins.
    A record id repeats only a handful of times, so the per-key window never
    holds more than a few rows.  Rows still tied are ordered by ``tie_break``,
    so reruns return the same row; every column in it has to be read, so a
    report over a few columns passes those.
    """
    w = Window.partitionBy("record_id").orderBy(
        F.desc("received_at"), F.desc_nulls_last("payment"), *[F.desc_nulls_last(c) for c in tie_break]
    )
    return (
        df.withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def first_arrivals(df: DataFrame) -> DataFrame:
    """The earliest delivered row of each record (smallest ``received_at``).

    Rows tied on ``received_at`` are ordered by their other columns, so a
    recomputation always keeps the same row.
    """
    w = Window.partitionBy("record_id").orderBy(
        F.asc("received_at"), F.desc_nulls_last("payment"), *[F.desc_nulls_last(c) for c in TIE_BREAK]
    )
    return (
        df.withColumn("_arrival", F.row_number().over(w))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


# DuckDB statement of the latest version of each record, as a CTE named ``latest``.
LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, payment DESC NULLS LAST,
      date DESC NULLS LAST, device_id DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
      time_spent DESC NULLS LAST, user_id DESC NULLS LAST, traffic_in DESC NULLS LAST, traffic_out DESC NULLS LAST,
      price_in DESC NULLS LAST, price_out DESC NULLS LAST) AS _rn
    FROM traffic_records) WHERE _rn = 1
)"""

DEDUP_TRAFFIC_RECORDS_SQL = "SELECT DISTINCT * FROM traffic_records"

LATEST_RECORD_VERSIONS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

# Latest versions with resolved user numbers, as CTEs ``latest``, ``ltok`` and ``lusr``.
LATEST_USERS_CTE = f"""{LATEST_CTE}, ltok AS (
  SELECT *, string_split(rtrim(user_id, '_'), '_') AS toks FROM latest
), lusr AS (
  SELECT *, toks[3] AS user_num_id FROM ltok WHERE user_id IS NOT NULL AND len(toks) >= 3
)"""

FIRST_ARRIVAL_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at, payment DESC NULLS LAST,
    date DESC NULLS LAST, device_id DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
    time_spent DESC NULLS LAST, user_id DESC NULLS LAST, traffic_in DESC NULLS LAST, traffic_out DESC NULLS LAST,
    price_in DESC NULLS LAST, price_out DESC NULLS LAST) AS _rn
  FROM traffic_records) WHERE _rn = 1
"""

PUBLISH_TRAFFIC_BY_DAY_SQL = f"""
WITH {LATEST_CTE}
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_records FROM latest GROUP BY 1
"""
