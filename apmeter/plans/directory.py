"""Merging canonical names from traffic into the user directory."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from apmeter.operators.identity import canonical_user_names
from apmeter.plans.storage import checkpointed
from apmeter.plans.tables import read_or_empty
from apmeter.schema import USER_DIRECTORY_SCHEMA

VERSIONS_SCHEMA = StructType([StructField("run", LongType()), StructField("folder", StringType())])
DEFAULT_RUN_TIME = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def merge_user_directory(directory: DataFrame, canonical: DataFrame, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The directory after merging canonical names, with a ``change`` column.

    Users only in the directory are ``unchanged``; users only in traffic are
    ``inserted`` as active at ``run_time``; users in both are ``updated``
    (new name, ``updated_at = run_time``, status kept) unless the stored
    name equals the canonical one exactly.  A NULL stored name differs.
    """
    ts = F.lit(run_time).cast("timestamp")
    d = directory.alias("d")
    c = canonical.select("user_num_id", F.col("user_name").alias("_canon")).alias("c")
    j = d.join(c, "user_num_id", "full_outer")
    in_dir = F.col("d.status").isNotNull()
    in_traffic = F.col("_canon").isNotNull()
    same = F.col("d.user_name").eqNullSafe(F.col("_canon"))
    change = F.when(~in_traffic, "unchanged").when(~in_dir, "inserted").when(same, "unchanged").otherwise("updated")
    return j.select(
        "user_num_id",
        F.when(change == "unchanged", F.col("d.user_name")).otherwise(F.col("_canon")).alias("user_name"),
        F.when(change == "unchanged", F.col("d.updated_at")).otherwise(ts).alias("updated_at"),
        F.when(change == "inserted", F.lit("active")).otherwise(F.col("d.status")).alias("status"),
        change.alias("change"),
    )


def directory_name_mismatches(directory: DataFrame, traffic: DataFrame) -> DataFrame:
    """Directory users whose registered name differs from their canonical name in traffic.

    ``kind`` is ``case_only`` when the names differ only in letter case,
    ``missing`` when the directory has no name, else ``different``.  Users
    without traffic are not compared.
    """
    canon = canonical_user_names(traffic).select("user_num_id", F.col("user_name").alias("canonical_name"))
    j = directory.select("user_num_id", F.col("user_name").alias("registered_name"), "status").join(canon, "user_num_id")
    kind = (
        F.when(F.col("registered_name").isNull(), "missing")
        .when(F.lower("registered_name") == F.lower("canonical_name"), "case_only")
        .otherwise("different")
    )
    return j.where(~F.col("registered_name").eqNullSafe(F.col("canonical_name"))).select(
        "user_num_id", "registered_name", "canonical_name", "status", kind.alias("kind")
    )


def _last_version(spark: SparkSession, directory_path: str) -> tuple[int, str | None]:
    log = read_or_empty(spark, os.path.join(directory_path, "versions"), VERSIONS_SCHEMA)
    last = log.orderBy(F.desc("run")).limit(1).collect()
    return (last[0]["run"], last[0]["folder"]) if last else (0, None)


def read_user_directory(spark: SparkSession, directory_path: str) -> DataFrame:
    """The directory as the last completed merge left it; empty before the first."""
    folder = _last_version(spark, directory_path)[1]
    if folder is None:
        return spark.createDataFrame([], USER_DIRECTORY_SCHEMA)
    return spark.read.schema(USER_DIRECTORY_SCHEMA).parquet(os.path.join(directory_path, folder))


def _switch_version(spark: SparkSession, directory_path: str, run: int, folder: str) -> None:
    row = spark.createDataFrame([(run, folder)], VERSIONS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(os.path.join(directory_path, "versions"))


def upsert_user_directory(
    spark: SparkSession,
    traffic: DataFrame,
    directory_path: str,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Merge canonical names into the directory table at ``directory_path``.

    ``seed`` is the directory to start from when no merge has completed yet
    (for example an export of the current directory).  Each merge writes a new
    folder and then logs it as the current version, so a run that stops early
    leaves the last version in force.  Older versions stay until their owner
    removes them.  A rerun with the same traffic finds every name equal.
    """
    run, folder = _last_version(spark, directory_path)
    if folder is None and seed is not None:
        directory = seed.select(*USER_DIRECTORY_SCHEMA.fieldNames())
    else:
        directory = read_user_directory(spark, directory_path)
    merged = checkpointed(merge_user_directory(directory, canonical_user_names(traffic), run_time))
    folder = f"merge-{uuid.uuid4().hex[:12]}"
    merged.select(*USER_DIRECTORY_SCHEMA.fieldNames()).write.parquet(os.path.join(directory_path, folder))
    _switch_version(spark, directory_path, run + 1, folder)
    return merged


# DuckDB statement of the merged directory over views named like the tables.
UPSERT_USER_DIRECTORY_SQL = """
WITH tok AS (SELECT *, string_split(rtrim(user_id, '_'), '_') AS toks FROM traffic_records),
usr AS (SELECT toks[3] AS user_num_id, toks[2] AS user_name FROM tok WHERE user_id IS NOT NULL AND len(toks) >= 3),
c AS (SELECT user_num_id, user_name, count(*) AS n FROM usr GROUP BY ALL),
canon AS (SELECT user_num_id, user_name FROM c
          QUALIFY row_number() OVER (PARTITION BY user_num_id ORDER BY n DESC, user_name) = 1),
j AS (SELECT coalesce(d.user_num_id, c.user_num_id) AS user_num_id, d.user_name AS old_name, d.updated_at,
             d.status, c.user_name AS canon, d.user_num_id IS NOT NULL AS in_dir, c.user_num_id IS NOT NULL AS in_tr
      FROM user_directory d FULL OUTER JOIN canon c ON d.user_num_id = c.user_num_id),
k AS (SELECT *, CASE WHEN NOT in_tr THEN 'unchanged' WHEN NOT in_dir THEN 'inserted'
                     WHEN old_name IS NOT DISTINCT FROM canon THEN 'unchanged' ELSE 'updated' END AS change FROM j)
SELECT user_num_id,
       CASE WHEN change = 'unchanged' THEN old_name ELSE canon END AS user_name,
       CASE WHEN change = 'unchanged' THEN updated_at ELSE TIMESTAMPTZ '2026-05-01 00:00:00+00' END AS updated_at,
       CASE WHEN change = 'inserted' THEN 'active' ELSE status END AS status,
       change
FROM k
"""

DIRECTORY_NAME_MISMATCHES_SQL = """
WITH tok AS (SELECT *, string_split(rtrim(user_id, '_'), '_') AS toks FROM traffic_records),
usr AS (SELECT toks[3] AS user_num_id, toks[2] AS user_name FROM tok WHERE user_id IS NOT NULL AND len(toks) >= 3),
c AS (SELECT user_num_id, user_name, count(*) AS n FROM usr GROUP BY ALL),
canon AS (SELECT user_num_id, user_name FROM c
          QUALIFY row_number() OVER (PARTITION BY user_num_id ORDER BY n DESC, user_name) = 1)
SELECT d.user_num_id, d.user_name AS registered_name, c.user_name AS canonical_name, d.status,
       CASE WHEN d.user_name IS NULL THEN 'missing'
            WHEN lower(d.user_name) = lower(c.user_name) THEN 'case_only' ELSE 'different' END AS kind
FROM user_directory d JOIN canon c ON c.user_num_id = d.user_num_id
WHERE d.user_name IS DISTINCT FROM c.user_name
"""
