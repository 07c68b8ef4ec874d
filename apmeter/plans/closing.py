"""Closing a billing month: a statement that is written once, and what later records change."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from apmeter.functions.money import MONEY_TYPE, record_charge
from apmeter.operators.billing import CHARGE_SQL
from apmeter.operators.identity import resolved_users
from apmeter.operators.versions import latest_versions
from apmeter.plans.tables import read_or_empty

STATEMENT_SCHEMA = StructType([StructField("user_num_id", StringType()), StructField("expected", MONEY_TYPE), StructField("paid", MONEY_TYPE)])
CLOSED_SCHEMA = StructType([StructField("month", DateType()), StructField("closed_at", TimestampType()), StructField("folder", StringType())])
_BILLED = ["date", "user_id", "traffic_in", "traffic_out", "price_in", "price_out"]


def month_totals(traffic: DataFrame, month: dt.date) -> DataFrame:
    """``user_num_id, expected, paid`` over the latest versions of the records dated in the UTC month of ``month``; empty sums are 0."""
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    latest = latest_versions(traffic.select("record_id", "received_at", "payment", *_BILLED), tie_break=tuple(_BILLED))
    dated = latest.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    zero = F.lit(0).cast(MONEY_TYPE)
    return resolved_users(dated, name_col=None).groupBy("user_num_id").agg(
        F.coalesce(F.sum(record_charge()).cast(MONEY_TYPE), zero).alias("expected"),
        F.coalesce(F.sum("payment").cast(MONEY_TYPE), zero).alias("paid"),
    )


def closed_statement(spark: SparkSession, path: str, month: dt.date) -> DataFrame | None:
    """The frozen statement of a month under ``path``, or None if the month is still open."""
    log = read_or_empty(spark, os.path.join(path, "closed"), CLOSED_SCHEMA).where(F.col("month") == F.lit(month.replace(day=1)))
    first = log.orderBy("closed_at", "folder").limit(1).collect()
    return spark.read.schema(STATEMENT_SCHEMA).parquet(os.path.join(path, first[0]["folder"])) if first else None


def close_month(traffic: DataFrame, path: str, month: dt.date, closed_at: dt.datetime) -> DataFrame:
    """Freeze the month's totals per user as of ``closed_at``, and return the statement.

    A month that is closed already keeps its statement, whatever ``traffic`` and
    ``closed_at`` now are.  The statement goes to a new folder that counts only once
    it is logged, so a run that stops early leaves the month open.
    """
    spark = traffic.sparkSession
    frozen = closed_statement(spark, path, month)
    if frozen is not None:
        return frozen
    folder = f"statement-{month:%Y-%m}-{uuid.uuid4().hex[:12]}"
    month_totals(traffic.where(F.col("received_at") < F.lit(closed_at)), month).write.parquet(os.path.join(path, folder))
    row = spark.createDataFrame([(month.replace(day=1), closed_at, folder)], CLOSED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(os.path.join(path, "closed"))
    return closed_statement(spark, path, month)


def monthly_billing_close(traffic: DataFrame, path: str, month: dt.date, closed_at: dt.datetime) -> DataFrame:
    """Close the month if it is open, write what later records change, and return both per user.

    ``closed_expected`` and ``closed_paid`` come from the frozen statement;
    ``expected_change`` and ``paid_change`` are the totals over all of ``traffic`` minus
    those.  Each run's changes go to a new folder under ``adjustments``.
    """
    spark = traffic.sparkSession
    frozen = close_month(traffic, path, month, closed_at).select("user_num_id", *(F.col(c).alias(f"closed_{c}") for c in ("expected", "paid")))
    both = frozen.join(month_totals(traffic, month), "user_num_id", "full_outer")

    def amount(column: str) -> Column:  # one digit less before the point leaves room for all twelve places of a difference
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(37,12)")

    changes = both.select(
        "user_num_id",
        *(amount(f"closed_{c}").cast(MONEY_TYPE).alias(f"closed_{c}") for c in ("expected", "paid")),
        *((amount(c) - amount(f"closed_{c}")).cast(MONEY_TYPE).alias(f"{c}_change") for c in ("expected", "paid")),
    )
    run = os.path.join(path, "adjustments", f"{month:%Y-%m}-{uuid.uuid4().hex[:12]}")
    changes.write.parquet(run)
    return spark.read.schema(changes.schema).parquet(run)


def _month_sql(name: str, rows: str) -> str:
    """Month totals over the latest versions of some rows, as a CTE; March 2026 in UTC."""
    return f"""{name} AS (
  SELECT string_split(rtrim(user_id, '_'), '_')[3] AS user_num_id, coalesce(sum({CHARGE_SQL}), 0) AS expected, coalesce(sum(payment), 0) AS paid
  FROM (SELECT * FROM traffic_records WHERE {rows}
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, payment DESC NULLS LAST) = 1)
  WHERE date >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND len(string_split(rtrim(user_id, '_'), '_')) >= 3
  GROUP BY 1)"""


# DuckDB statement of March 2026 closed on 3 April; later records are compared with the totals of that day.
MONTHLY_BILLING_CLOSE_SQL = f"""
WITH {_month_sql("closed", "received_at < TIMESTAMPTZ '2026-04-03 00:00:00+00'")}, {_month_sql("now", "true")}
SELECT coalesce(c.user_num_id, n.user_num_id) AS user_num_id,
       CAST(coalesce(c.expected, 0) AS DECIMAL(38,12)) AS closed_expected, CAST(coalesce(c.paid, 0) AS DECIMAL(38,12)) AS closed_paid,
       CAST(coalesce(n.expected, 0) - coalesce(c.expected, 0) AS DECIMAL(38,12)) AS expected_change,
       CAST(coalesce(n.paid, 0) - coalesce(c.paid, 0) AS DECIMAL(38,12)) AS paid_change
FROM closed c FULL OUTER JOIN now n ON n.user_num_id = c.user_num_id
"""
