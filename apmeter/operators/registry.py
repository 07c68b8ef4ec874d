"""Traffic checked against the access-point registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.functions.geo import haversine_m, haversine_sql
from apmeter.operators.proximity import positions
from apmeter.operators.versions import LATEST_CTE
from apmeter.plans.sizing import broadcast_if_small


def unregistered_devices(df: DataFrame, access_points: DataFrame) -> DataFrame:
    """Devices reporting traffic with no registry row of exactly equal id.

    Records are summarized per device first (combined map-side), so the
    registry lookup joins one row per device, whatever a busy device carries.
    """
    per_device = df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_device.join(access_points.select("device_id"), "device_id", "left_anti")


def registry_position_drift(df: DataFrame, access_points: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Reported positions more than ``max_m`` from the registered position."""
    reg = access_points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "device_id", F.col("latitude").alias("_rlat"), F.col("longitude").alias("_rlon")
    )
    pos = positions(df).join(reg, "device_id")
    return (
        pos.withColumn("distance_m", haversine_m("latitude", "longitude", "_rlat", "_rlon"))
        .where(F.col("distance_m") > max_m)
        .select("device_id", "latitude", "longitude", F.col("n").alias("n_records"), "distance_m")
    )


# Largest set of retired devices broadcast to the records.
BROADCAST_RETIRED = 1_000_000


def retired_device_traffic(df: DataFrame, access_points: DataFrame) -> DataFrame:
    """Registered devices still reporting traffic at or after their retirement.  Pass merged records.

    Retired devices are few; when their count allows they are broadcast, so
    records are matched where they are read and never shuffled by device.
    """
    retired = broadcast_if_small(
        access_points.where(F.col("retired_at").isNotNull()).select("device_id", "retired_at"), BROADCAST_RETIRED
    )
    rows = df.select("device_id", "date").join(retired, "device_id").where(F.col("date") >= F.col("retired_at"))
    return rows.groupBy("device_id", "retired_at").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("date").alias("last_date")
    )


# DuckDB statements of the same results over views named like the tables.
UNREGISTERED_DEVICES_SQL = """
SELECT device_id, count(*) AS n_records, min(date) AS first_date, max(date) AS last_date
FROM traffic_records t
WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_points a WHERE a.device_id = t.device_id)
GROUP BY ALL
"""

REGISTRY_POSITION_DRIFT_SQL = f"""
WITH p AS (
  SELECT device_id, latitude, longitude, count(*) AS n FROM traffic_records
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
d AS (
  SELECT p.device_id, p.latitude, p.longitude, p.n AS n_records,
         {haversine_sql('p.latitude', 'p.longitude', 'a.latitude', 'a.longitude')} AS distance_m
  FROM p JOIN access_points a ON a.device_id = p.device_id
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL)
SELECT * FROM d WHERE distance_m > 500
"""

RETIRED_DEVICE_TRAFFIC_SQL = f"""
WITH {LATEST_CTE}
SELECT l.device_id, a.retired_at, count(*) AS n_records, max(l.date) AS last_date
FROM latest l JOIN access_points a ON a.device_id = l.device_id
WHERE a.retired_at IS NOT NULL AND l.date >= a.retired_at
GROUP BY ALL
"""
