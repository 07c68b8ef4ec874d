"""Places that a user's nearby positions form."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.functions.geo import haversine_m, unit_xyz
from apmeter.operators.graph import connected_components
from apmeter.operators.identity import resolved_users
from apmeter.operators.proximity import RADIUS_M
from apmeter.plans.storage import written

# Positions closer than the radius are at most so many cells apart in each direction.
_REACH = 2
# How far below a cell a larger one may lie; cells are ordered by x first.
_LOW = {"x": 0, "y": -_REACH, "z": -_REACH}
# Cells along the edge of a block; a cell is copied to the blocks within its reach, two on average.
_BLOCK = 16


def user_places(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """``user_num_id, latitude, longitude, n_positions, n_devices, n_records`` of each user's places.

    A place is a set of one user's positions connected by steps shorter than
    ``radius_m``; it is named by its position of smallest latitude, then longitude.
    Records without a user number or without finite coordinates are left out.

    Positions are put into cubic cells so small that all positions of a cell belong
    together, and only cells are linked: two cells are linked if any two of their
    positions are close enough.  Cells are matched by user and block of cells, so that
    a very active user is spread over many tasks and a cell has few copies.
    """
    side = 0.99 * radius_m / math.sqrt(3)  # the diagonal stays below the radius, also along the surface
    rows = resolved_users(df.select("user_id", "device_id", "latitude", "longitude"), name_col=None)
    finite = [(F.col(c) > float("-inf")) & (F.col(c) < float("inf")) for c in ("latitude", "longitude")]
    keys = ("user_num_id", "latitude", "longitude")
    counted = rows.where(finite[0] & finite[1]).groupBy(*keys, "device_id").agg(F.count(F.lit(1)).alias("n"))
    cell = F.struct("user_num_id", *(F.floor(v / side).alias(c) for v, c in zip(unit_xyz("latitude", "longitude"), "xyz")))
    counted = written(counted.withColumn("cell", cell), "user-positions")

    positions = counted.select("cell", "latitude", "longitude").distinct()
    cells = written(positions.select("cell").distinct(), "user-cells")
    # Only cells that have a neighbour with positions in it take part in the comparison.
    beside = written(_neighbour_cells(cells), "neighbour-cells")
    others = positions.select(F.col("cell").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    close = haversine_m("latitude", "longitude", "lat", "lon") < radius_m
    links = positions.join(beside, "cell").join(others, "other").where(close).select(F.col("cell").alias("src"), F.col("other").alias("dst")).distinct()
    places = written(connected_components(links).withColumnRenamed("node", "cell"), "place-cells")

    placed = counted.join(places, "cell", "left").withColumn("place", F.coalesce("component", "cell"))
    by_position = placed.groupBy("place", "latitude", "longitude").agg(F.sum("n").alias("n"))
    named = by_position.groupBy("place").agg(F.min(F.struct("latitude", "longitude")).alias("at"), F.count(F.lit(1)).alias("n_positions"), F.sum("n").alias("n_records"))
    devices = placed.groupBy("place").agg(F.count_distinct("device_id").alias("n_devices"))
    return named.join(devices, "place").select("place.user_num_id", "at.latitude", "at.longitude", "n_positions", "n_devices", "n_records")


def _neighbour_cells(cells: DataFrame) -> DataFrame:
    """``cell, other`` for every two cells of one user within reach of each other, the larger one as ``other``."""
    blocks = [F.floor(F.col(f"other.{c}") / _BLOCK).alias(f"b{c}") for c in _LOW]
    others = cells.select(F.col("cell").alias("other")).select("other", F.col("other.user_num_id").alias("user"), *blocks)
    pairs = _in_blocks(cells).join(others, ["user", *(f"b{c}" for c in _LOW)])
    for c, low in _LOW.items():
        pairs = pairs.where((F.col(f"other.{c}") - F.col(f"cell.{c}")).between(low, _REACH))
    return pairs.where("cell < other").select("cell", "other")


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Each cell once for every block that may hold a larger cell within its reach."""
    near = cells.withColumn("user", F.col("cell.user_num_id"))
    for c, low in _LOW.items():
        first, last = (F.floor((F.col(f"cell.{c}") + d) / _BLOCK) for d in (low, _REACH))
        near = near.withColumn(f"b{c}", F.explode(F.sequence(first, last)))
    return near
