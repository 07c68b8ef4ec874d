"""A table's global sort order as a column."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.plans.storage import written


def with_place(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``place``, the 0-based position of each row in the order of ``keys``.

    The rows are sorted over range partitions and written once; only the number
    of rows in each partition reaches the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    table = written(ordered.withColumn("part", F.shiftright(number, 33)).withColumn("at", number.bitwiseAND(F.lit((1 << 33) - 1))), "ordered")
    sizes = sorted((r["part"], r["count"]) for r in table.groupBy("part").count().collect())
    starts = [(part, start) for (part, _), start in zip(sizes, accumulate([0, *(n for _, n in sizes)]))]
    before = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return table.join(F.broadcast(before), "part").withColumn("place", F.col("before") + F.col("at")).drop("part", "at", "before")
