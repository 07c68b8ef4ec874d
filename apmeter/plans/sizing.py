"""Size checks that guard broadcast joins.

A side is broadcast only after its row count is measured below a bound;
otherwise it is left to the planner, which shuffles both sides (and AQE can
still switch to a broadcast at runtime when the real size turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
