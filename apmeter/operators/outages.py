"""Outages: spans in which an access point in service reported nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmeter.functions.timeparts import utc_day


def silent_access_points(
    traffic: DataFrame, access_points: DataFrame, first_day: str = "2026-02-01", last_day: str = "2026-04-30", min_days: int = 7
) -> DataFrame:
    """``device_id, silent_from, silent_to, n_days``: runs of at least ``min_days`` silent days from ``first_day`` to ``last_day``.

    An access point is in service from the UTC day it was installed to the day
    before it was retired.  A day is silent if no record has its date on it.  Access
    points that never report are included, unregistered ones are not.

    Silent days are never listed: the days before and after the service period count
    as reports, and the gaps between an access point's reports are measured.
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    served = access_points.select(
        "device_id",
        F.greatest(utc_day("installed_at"), F.lit(first)).alias("from"),
        F.coalesce(F.least(F.date_sub(utc_day("retired_at"), 1), F.lit(last)), F.lit(last)).alias("to"),
    ).where("from <= to")
    # The plain range on the raw timestamp reaches the scan.
    reports = traffic.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    reports = reports.select("device_id", utc_day("date").alias("day")).distinct()
    reports = reports.join(served, "device_id").where(F.col("day").between(F.col("from"), F.col("to"))).select("device_id", "day")
    edges = served.select("device_id", F.explode(F.array(F.date_sub("from", 1), F.date_add("to", 1))).alias("day"))
    after = F.lead("day").over(Window.partitionBy("device_id").orderBy("day"))
    gaps = reports.union(edges).select("device_id", "day", after.alias("next"))
    n_days = F.datediff("next", "day") - 1
    return gaps.where(n_days >= min_days).select(
        "device_id", F.date_add("day", 1).alias("silent_from"), F.date_sub("next", 1).alias("silent_to"), n_days.cast("bigint").alias("n_days")
    )


# DuckDB statement of the same outages: lists every day of every access point and numbers the silent ones.
SILENT_ACCESS_POINTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT a.device_id, d.day FROM access_points a, days d
      WHERE d.day >= CAST(a.installed_at AT TIME ZONE 'UTC' AS DATE)
        AND (a.retired_at IS NULL OR d.day < CAST(a.retired_at AT TIME ZONE 'UTC' AS DATE))
        AND NOT EXISTS (SELECT 1 FROM traffic_records t WHERE t.device_id = a.device_id AND CAST(t.date AT TIME ZONE 'UTC' AS DATE) = d.day)),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY device_id ORDER BY day) AS INTEGER) AS run FROM s)
SELECT device_id, min(day) AS silent_from, max(day) AS silent_to, count(*) AS n_days FROM g GROUP BY device_id, run HAVING count(*) >= 7
"""
