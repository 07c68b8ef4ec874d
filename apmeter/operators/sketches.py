"""Approximate aggregates for very large inputs.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches map-side, so each
group costs a buffer of bounded size however many rows it has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.functions.timeparts import utc_day
from apmeter.operators.identity import resolved_users

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# error under 5% with a wide margin.
DISTINCT_RSD = 0.01


def approx_distinct_users_per_device(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user numbers per device.

    Most devices have few users, so their sketches start small and grow with the
    users seen, where a fixed buffer for each device would fill the memory.
    """
    users = resolved_users(df.select("user_id", "device_id"), name_col=None).where(F.col("device_id").isNotNull())
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return users.groupBy("device_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_num_id", size)).cast("double").alias("n_users_est")
    )


def approx_daily_distinct_users(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user numbers per UTC day."""
    users = resolved_users(df.select("user_id", "date"), name_col=None).where(F.col("date").isNotNull())
    return users.groupBy(utc_day("date").alias("day")).agg(
        F.approx_count_distinct("user_num_id", rsd).cast("double").alias("n_users_est")
    )


def approx_traffic_quantiles_per_device(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of inbound volume per device (rank error 1/accuracy)."""
    rows = df.where(F.col("device_id").isNotNull() & F.col("traffic_in").isNotNull())
    q = F.percentile_approx(F.col("traffic_in").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("device_id", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_heavy_hitter_devices(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices carrying at least ``share`` of all records with a device id.

    Per-device counts are combined map-side in the single scan; the total is
    the sum of those counts, a one-row aggregate broadcast back.  Counts are
    exact, which is within any error budget for the estimate.
    """
    counts = df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.join(F.broadcast(total), F.col("_n") >= F.col("_total") * F.lit(share))
        .select("device_id", F.col("_n").cast("double").alias("n_records_est"))
    )
