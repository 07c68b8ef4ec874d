"""Ingest of landed CSV lines into typed traffic records.

Each landed line is validated field by field.  Accepted lines are written
with the typed record's names and types; rejected lines keep their raw text
and the source name of the first failing field.  Both outputs are
partitioned by the landing day taken from the file path and replaced
partition by partition, so rerunning after a stop writes no row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.operators.quality import landing_verdicts
from apmeter.plans.storage import written
from apmeter.plans.tables import by_partition, overwrite_partitions
from apmeter.schema import SOURCE_FIELD_NAMES


def _landing_day(file_name: str = "file_name") -> F.Column:
    day = F.regexp_extract(F.col(file_name), r"(?:^|/)inbox/([^/]+)/", 1)
    return F.when(day == "", F.lit("unknown")).otherwise(day)


def ingest_landing(landing: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted and rejected lines; return ``file_name, line_no, status, reason``."""
    spark = landing.sparkSession
    # Lines are judged once; both outputs read the verdicts.
    judged = written(landing_verdicts(landing, keep_raw=True).withColumn("landing_day", _landing_day()), "judged-lines")
    typed_cols = [dest for _, dest in SOURCE_FIELD_NAMES]
    accepted = judged.where(F.col("status") == "accepted").select("file_name", "line_no", *typed_cols, "landing_day")
    rejected = judged.where(F.col("status") == "rejected").select(
        "file_name", "line_no", "reason", *[F.col(f"raw_{src}").alias(src) for src, _ in SOURCE_FIELD_NAMES], "landing_day"
    )
    acc_path = os.path.join(output_dir, "accepted")
    rej_path = os.path.join(output_dir, "quarantine")
    overwrite_partitions(by_partition(accepted, "landing_day"), acc_path, ["landing_day"])
    overwrite_partitions(by_partition(rejected, "landing_day"), rej_path, ["landing_day"])
    acc = spark.read.parquet(acc_path).select(
        "file_name", "line_no", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    rej = spark.read.parquet(rej_path).select("file_name", "line_no", F.lit("rejected").alias("status"), "reason")
    return acc.unionByName(rej)


# DuckDB statement of each landed line's verdict, over a ``traffic_landing`` view.
def _clean_sql(f: str) -> str:
    t = f"regexp_replace({f}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} = '' OR lower({t}) = 'null' THEN NULL ELSE {t} END AS {f}"


def _fits_sql(f: str, precision: int, scale: int) -> str:
    body = f"ltrim({f}, '-')"
    int_digits = f"length(ltrim(regexp_extract({body}, '^([0-9]+)', 1), '0'))"
    frac_digits = f"length(rtrim(regexp_extract({body}, '\\.([0-9]+)$', 1), '0'))"
    return f"(regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') AND {int_digits} <= {precision - scale} AND {frac_digits} <= {scale})"


_NUM_SQL = "regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?')"
_CHECKS_SQL = {
    "date": "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)",
    "device_id": "true",
    "longitude": "(" + _NUM_SQL.format(f="longitude") + " AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180)",
    "lattitude": "(" + _NUM_SQL.format(f="lattitude") + " AND TRY_CAST(lattitude AS DOUBLE) BETWEEN -90 AND 90)",
    "spended_time": _fits_sql("spended_time", 18, 6),
    "user_id": "(len(string_split(rtrim(user_id, '_'), '_')) >= 3)",
    "income_traf": _fits_sql("income_traf", 18, 6),
    "outcome_traf": _fits_sql("outcome_traf", 18, 6),
    "payment": _fits_sql("payment", 28, 12),
    "incomeUnitPrice": _fits_sql("incomeUnitPrice", 18, 6),
    "outcomeUnitPrice": _fits_sql("outcomeUnitPrice", 18, 6),
}
_REASON_SQL = "CASE " + " ".join(
    f"WHEN {f} IS NOT NULL AND NOT coalesce({_CHECKS_SQL[f]}, false) THEN '{f}'" for f, _ in SOURCE_FIELD_NAMES
) + " END"
_CLEAN_CTE = f"""c AS (SELECT file_name, line_no, {", ".join(_clean_sql(f) for f, _ in SOURCE_FIELD_NAMES)} FROM traffic_landing)"""
_TYPES_SQL = {"date": "TIMESTAMPTZ", "longitude": "DOUBLE", "latitude": "DOUBLE", "device_id": "VARCHAR", "user_id": "VARCHAR", "payment": "DECIMAL(28,12)"}
# Accepted lines with our names and types, as a CTE named ``landed``.
LANDED_CTE = f"""{_CLEAN_CTE}, landed AS (
  SELECT file_name, line_no, {", ".join(f"CAST({src} AS {_TYPES_SQL.get(dest, 'DECIMAL(18,6)')}) AS {dest}" for src, dest in SOURCE_FIELD_NAMES)}
  FROM c WHERE {_REASON_SQL} IS NULL
)"""
INGEST_TRAFFIC_LANDING_SQL = f"""
WITH {_CLEAN_CTE},
r AS (SELECT file_name, line_no, {_REASON_SQL} AS reason FROM c)
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
"""
