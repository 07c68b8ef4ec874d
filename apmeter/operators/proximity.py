"""Neighbouring access points by great-circle distance.

Two located records are neighbours when their haversine distance is below a
radius (1,500 m by default: a 1,000 m locality times a 1.5 proximity
factor).  Records are first collapsed to distinct positions with a record
count, so a busy access point costs as much as its few positions, not its
many records.  Candidate pairs come from an equi-join on 3-D grid cells
instead of comparing all pairs:

* each position becomes a point ``(x, y, z)`` in metres on the sphere;
* the right side sits in exactly one cubic cell of side ``cell_m``;
* the left side is copied to every cell its ``radius + 1 mm`` box touches.

A chord is never longer than its arc, so no neighbour is missed, and each
right position has one cell, so no pair is found twice.  Poles and the
antimeridian need no special case.  Lists that repeat a neighbour once per
record pair carry a weight ``n_left * n_right`` until the final projection.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apmeter.functions.geo import EARTH_RADIUS_M, haversine_m, haversine_sql, unit_xyz
from apmeter.functions.timeparts import utc_day
from apmeter.operators.graph import connected_components
from apmeter.plans.storage import checkpointed, written

# Neighbour radius: a 1,000 m locality times a 1.5 proximity factor.
LOCALITY_M = 1000.0
PROXIMITY = 1.5
RADIUS_M = LOCALITY_M * PROXIMITY
# Slack added to the search box so that rounding never loses a pair.
_MARGIN_M = 0.001
# Target number of list entries expanded by one task.
ENTRIES_PER_TASK = 2_000_000
# Most rows made from one row at a time: all of them are held until the last is made.
_COPIES_AT_ONCE = 100_000
# Records of one day in a block; two blocks make up to the square of it in rows.
_RECORDS_PER_BLOCK = 4000
# Longest possible great-circle distance (half the circumference).
MAX_ARC_M = math.pi * EARTH_RADIUS_M


def located(df: DataFrame) -> DataFrame:
    """Records with a device id and both coordinates."""
    return df.where(F.col("device_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def positions(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(keys..., device_id, latitude, longitude)`` with record count ``n``."""
    return (
        located(df.select(*keys, "device_id", "latitude", "longitude"))
        .groupBy(*keys, "device_id", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _finite(c: str) -> Column:
    return ~F.isnan(F.col(c)) & (F.abs(F.col(c)) != float("inf"))


def _with_xyz(df: DataFrame) -> DataFrame:
    x, y, z = unit_xyz("latitude", "longitude")
    return df.where(_finite("latitude") & _finite("longitude")).withColumns({"_x": x, "_y": y, "_z": z})


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / F.lit(size))


def _cell_range(c: str, reach: Column, size: float) -> Column:
    return F.sequence(F.floor((F.col(c) - reach) / F.lit(size)), F.floor((F.col(c) + reach) / F.lit(size)))


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float | str = RADIUS_M,
    keys: tuple[str, ...] = (),
    cell_m: float | None = None,
    same_device: bool = False,
) -> DataFrame:
    """Pairs of positions closer than the radius, found through grid cells.

    ``left`` and ``right`` carry ``device_id, latitude, longitude`` and any
    other columns; right-side columns come back prefixed with ``o_``.
    ``radius_m`` is a number or the name of a left column (per-row radius).
    ``keys`` must match on both sides (for example the day).  Pairs on the
    same device are dropped unless ``same_device``.
    """
    if isinstance(radius_m, str):
        radius = F.col(radius_m)
        default_cell = 2 * (RADIUS_M + _MARGIN_M)
    else:
        radius = F.lit(float(radius_m))
        default_cell = 2 * (float(radius_m) + _MARGIN_M)
    size = cell_m or default_cell
    reach = radius + F.lit(_MARGIN_M)

    lhs = (
        _with_xyz(left)
        .withColumn("_r", radius)
        .withColumn("_cx", F.explode(_cell_range("_x", reach, size)))
        .withColumn("_cy", F.explode(_cell_range("_y", reach, size)))
        .withColumn("_cz", F.explode(_cell_range("_z", reach, size)))
    )
    rhs = _with_xyz(right)
    rhs = rhs.select(
        *[F.col(c).alias("o_" + c) for c in right.columns],
        _cell("_x", size).alias("_cx"),
        _cell("_y", size).alias("_cy"),
        _cell("_z", size).alias("_cz"),
    )
    on = (
        (lhs["_cx"] == rhs["_cx"]) & (lhs["_cy"] == rhs["_cy"]) & (lhs["_cz"] == rhs["_cz"])
    )
    for k in keys:
        on = on & (lhs[k] == rhs["o_" + k])
    if not same_device:
        on = on & (lhs["device_id"] != rhs["o_device_id"])
    dist = haversine_m("latitude", "longitude", "o_latitude", "o_longitude")
    joined = lhs.join(rhs, on, "inner").drop(lhs["_cx"], lhs["_cy"], lhs["_cz"], rhs["_cx"], rhs["_cy"], rhs["_cz"])
    return (
        joined.withColumn("distance_m", dist)
        .where(F.col("distance_m") < F.col("_r"))
        .drop("_x", "_y", "_z", "_r")
    )


def device_pairs(df: DataFrame, radius_m: float = RADIUS_M, keys: tuple[str, ...] = ()) -> DataFrame:
    """Weighted device pairs: ``keys..., device_id, other_device_id, w`` (record pairs)."""
    pos = positions(df, keys)
    return (
        pairs_within(pos, pos, radius_m, keys=keys)
        .groupBy(*keys, "device_id", F.col("o_device_id").alias("other_device_id"))
        .agg(F.sum(F.col("n") * F.col("o_n")).alias("w"))
    )


def _all_devices(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keys, "device_id").where(F.col("device_id").isNotNull()).distinct()


def _at_least_two_devices(devices: DataFrame) -> DataFrame:
    """Keep ``devices`` only when it holds two or more distinct ids.

    The guard is a one-row aggregate joined back with a broadcast, so the
    plan stays lazy and the check costs one tiny extra stage.
    """
    guard = devices.agg(F.min("device_id").alias("_lo"), F.max("device_id").alias("_hi"))
    return devices.join(F.broadcast(guard), F.col("_lo") != F.col("_hi"), "inner").drop("_lo", "_hi")


def _sorted_lists(pairs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return pairs.groupBy(*keys, "device_id").agg(F.sort_array(F.collect_list("other_device_id")).alias("local_group"))


def _repeated(df: DataFrame, weight: Column) -> DataFrame:
    """Each row ``weight`` times, in tasks of about ``ENTRIES_PER_TASK`` rows.

    A row is first cut into chunks of few enough copies to be held at once, so
    that a pair of busy devices spreads over tasks as well.  Adaptive execution
    would size the expansion from its small input; the number of copies is
    measured instead, and one number comes back to the driver.
    """
    kept = checkpointed(_in_chunks(df.withColumn("_copies", weight.cast("bigint")), "_copies", min(ENTRIES_PER_TASK, _COPIES_AT_ONCE)))
    total = kept.agg(F.sum("_copies")).first()[0] or 0
    return _copied(kept.repartition(max(1, math.ceil(total / ENTRIES_PER_TASK))), "_copies")


def _in_chunks(df: DataFrame, count: str, most: int) -> DataFrame:
    """Rows cut so that their column ``count`` (at least 1) is at most ``most`` and keeps its sum."""
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"({count} - 1) div {most}"))))
    return chunks.withColumn(count, F.least(F.lit(most).cast("bigint"), F.col(count) - F.col("_chunk") * most)).drop("_chunk")


def _copied(df: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))).drop("_copy", copies)


def _expanded_lists(devices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per device, each neighbour repeated by its weight, sorted; empty when none.

    Until the last step a list holds one ``(neighbour, weight)`` entry per
    neighbour, so the shuffles stay small.  Adaptive execution sizes the
    final stage from that small shuffle and would expand every list in one
    task; instead the total expanded length is measured (one number) and the
    expansion is spread over partitions of about ``ENTRIES_PER_TASK``
    entries each.
    """
    weights = pairs.groupBy("device_id").agg(F.sort_array(F.collect_list(F.struct("other_device_id", "w"))).alias("_s"))
    lists = checkpointed(devices.join(weights, "device_id", "left"))
    total = lists.select(
        F.sum(F.aggregate(F.coalesce("_s", F.array()), F.lit(0).cast("bigint"), lambda acc, x: acc + x["w"]))
    ).first()[0] or 0
    n_parts = max(1, math.ceil(total / ENTRIES_PER_TASK))
    too_long = F.raise_error(F.lit("a neighbour list has over 2**31 entries, more than an array holds; use distinct=True")).cast("bigint")

    def times(x: Column) -> Column:
        return F.when(x["w"] >= (1 << 31) - 16, too_long).otherwise(x["w"]).cast("int")

    expand = F.flatten(F.transform("_s", lambda x: F.array_repeat(x["other_device_id"], times(x))))
    return lists.repartition(n_parts, "device_id").select(
        "device_id", F.coalesce(expand, F.array().cast("array<string>")).alias("local_group")
    )


def device_groups(
    df: DataFrame,
    locality_m: float = LOCALITY_M,
    proximity: float = PROXIMITY,
    distinct: bool = False,
) -> DataFrame:
    """Per device, the other devices closer than ``locality_m * proximity``.

    By default a neighbour is listed once per pair of nearby records (``m``
    records of the device next to ``n`` of the neighbour list it ``m * n``
    times); ``distinct=True`` lists each neighbour once.  Devices without a
    neighbour, or never located, get an empty list.  Lists are sorted.  With
    fewer than two distinct device ids the result is empty.
    """
    pairs = device_pairs(df, locality_m * proximity)
    devices = _at_least_two_devices(_all_devices(df))
    if not distinct:
        return _expanded_lists(devices, pairs)
    lists = _sorted_lists(pairs, ())
    return devices.join(lists, "device_id", "left").select(
        "device_id", F.coalesce("local_group", F.array().cast("array<string>")).alias("local_group")
    )


def device_neighbor_counts(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Distinct neighbouring devices and record count per device."""
    counts = device_pairs(df, radius_m).groupBy("device_id").agg(F.count(F.lit(1)).alias("n_neighbors"))
    records = df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("n_records"))
    return records.join(counts, "device_id", "left").select(
        "device_id", F.coalesce("n_neighbors", F.lit(0)).cast("bigint").alias("n_neighbors"), "n_records"
    )


def device_pairs_within(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Every ordered record pair on different devices closer than the radius.

    Distances are computed once per position pair; the row is then repeated
    ``n_left * n_right`` times to stand for each record pair.
    """
    pos = positions(df)
    pairs = _repeated(pairs_within(pos, pos, radius_m), F.col("n") * F.col("o_n"))
    return pairs.select("device_id", F.col("o_device_id").alias("other_device_id"), "distance_m")


def device_pair_distances(df: DataFrame, day: str = "2026-03-02", blocks: int | None = None) -> DataFrame:
    """Distance for every ordered pair of located records of one UTC day on different devices.

    The output is quadratic by definition, so pairs are made where they are
    returned and never stored.  Positions are spread over ``blocks`` random blocks,
    by default one for every few thousand records, and each (left block, right
    block) combination is one join key with its own share of the output.  A busy
    position counts as several, so that no pair stands for too many rows; the
    distance of a position pair is computed once and repeated for each record
    pair it stands for.
    """
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    # A plain range on the raw timestamp reaches the parquet scan, so files
    # and row groups of other days are skipped.
    one_day = df.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    pos = written(positions(one_day), "day-positions")
    if blocks is None:
        blocks = max(1, math.ceil((pos.agg(F.sum("n")).first()[0] or 0) / _RECORDS_PER_BLOCK))
    # A random block spreads the chunks of a busy position, so they are stored before both sides read them.
    block = F.floor(F.rand(0) * blocks)
    pieces = written(_in_chunks(pos, "n", _COPIES_AT_ONCE // _RECORDS_PER_BLOCK).withColumn("_block", block), "day-blocks")
    others = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    lhs = pieces.select("*", F.explode(others).alias("_other_block"))
    rhs = pieces.select(
        *[F.col(c).alias("o_" + c) for c in ("device_id", "latitude", "longitude", "n")],
        F.col("_block").alias("_other_block"),
        F.explode(others).alias("_block"),
    )
    # Adaptive execution would size the join from its small input.
    keys = ["_block", "_other_block"]
    lhs, rhs = (side.repartition(blocks * blocks, *keys) for side in (lhs, rhs))
    pairs = lhs.join(rhs, keys).where(F.col("device_id") != F.col("o_device_id"))
    measured = pairs.select(
        "device_id",
        F.col("o_device_id").alias("other_device_id"),
        haversine_m("latitude", "longitude", "o_latitude", "o_longitude").alias("distance_m"),
        (F.col("n") * F.col("o_n")).alias("w"),
    )
    return _copied(measured, "w")


def device_groups_by_area(df: DataFrame, access_points: DataFrame, proximity: float = PROXIMITY) -> DataFrame:
    """Distinct neighbour lists with each device's radius from its registered area.

    The radius is ``proximity * locality_m`` of the registry row with the
    same id, else ``proximity * 1000``.  The relation is not symmetric: it
    uses the radius of the device whose list is built.
    """
    radius = access_points.select("device_id", (F.col("locality_m") * proximity).alias("radius_m"))
    devices = _all_devices(df).join(radius, "device_id", "left").select(
        "device_id", F.coalesce("radius_m", F.lit(LOCALITY_M * proximity)).alias("radius_m")
    )
    pos = positions(df)
    left = pos.join(devices, "device_id")
    pairs = (
        pairs_within(left, pos, "radius_m")
        .select("device_id", F.col("o_device_id").alias("other_device_id"))
        .distinct()
    )
    lists = _sorted_lists(pairs, ())
    return devices.join(lists, "device_id", "left").select(
        "device_id", "radius_m", F.coalesce("local_group", F.array().cast("array<string>")).alias("local_group")
    )


def device_groups_per_day(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Distinct neighbours per UTC day and device, from that day's records only.

    Each position carries the days on which it was reported, so that two positions are
    compared once and not again every day.
    """
    daily = df.where(F.col("date").isNotNull()).withColumn("day", utc_day("date"))
    keys = ("device_id", "latitude", "longitude")
    pos = located(daily).select(*keys, "day").distinct().groupBy(*keys).agg(F.collect_list("day").alias("days"))
    shared = F.explode(F.array_intersect("days", "o_days")).alias("day")
    pairs = pairs_within(pos, pos, radius_m).select(shared, "device_id", F.col("o_device_id").alias("other_device_id"))
    lists = _sorted_lists(pairs.distinct(), ("day",))
    return _all_devices(daily, ("day",)).join(lists, ["day", "device_id"], "left").select(
        "day", "device_id", F.coalesce("local_group", F.array().cast("array<string>")).alias("local_group")
    )


def device_group_changes(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Neighbours gained and lost between consecutive UTC days, per device."""
    groups = device_groups_per_day(df, radius_m)
    earlier = F.lag(F.struct("day", "local_group")).over(Window.partitionBy("device_id").orderBy("day"))
    both = groups.withColumn("_earlier", earlier).where(F.col("_earlier.day") == F.date_sub("day", 1))
    return both.select(
        "device_id",
        "day",
        F.array_except("local_group", "_earlier.local_group").alias("added"),
        F.array_except("_earlier.local_group", "local_group").alias("removed"),
    ).where((F.size("added") > 0) | (F.size("removed") > 0))


def _device_distances_within(pos: DataFrame, left: DataFrame, radius_m: float) -> DataFrame:
    pairs = pairs_within(left, pos, radius_m)
    return pairs.groupBy("device_id", F.col("o_device_id").alias("neighbor_id")).agg(
        F.min("distance_m").alias("distance_m")
    )


def device_k_nearest(df: DataFrame, k: int = 5, start_radius_m: float = RADIUS_M, growth: float = 4.0) -> DataFrame:
    """The ``k`` closest other devices of each located device, ranked.

    Device distance is the minimum over their positions.  Search runs in
    rounds of growing radius: a device is settled once ``k`` others lie
    within the radius (any device not yet found is farther), and only
    unsettled devices search again.  The last round covers the whole sphere.
    """
    pos = checkpointed(positions(df).select("device_id", "latitude", "longitude"))
    pending = checkpointed(pos.select("device_id").distinct())
    settled: list[DataFrame] = []
    radius = start_radius_m
    while True:
        final = radius > MAX_ARC_M
        left = pos.join(pending, "device_id", "left_semi")
        dists = _device_distances_within(pos, left, radius)
        w = Window.partitionBy("device_id").orderBy("distance_m", "neighbor_id")
        ranked = dists.withColumns({"rank": F.row_number().over(w), "_found": F.count(F.lit(1)).over(Window.partitionBy("device_id"))})
        done = ranked if final else ranked.where(F.col("_found") >= k)
        done = checkpointed(done.where(F.col("rank") <= k).select("device_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_m"))
        settled.append(done)
        if final:
            break
        pending = checkpointed(pending.join(done.select("device_id").distinct(), "device_id", "left_anti"))
        if pending.limit(1).count() == 0:
            break
        radius = min(radius * growth, MAX_ARC_M + 1.0)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def device_nearest_neighbor(df: DataFrame) -> DataFrame:
    """The closest other device of each located device (NULLs when alone)."""
    nearest = device_k_nearest(df, k=1).select("device_id", F.col("neighbor_id").alias("nearest_device_id"), "distance_m")
    devices = located(df).select("device_id").distinct()
    return devices.join(nearest, "device_id", "left")


def proximity_clusters(df: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Connected clusters of devices linked by chains of neighbours.

    ``cluster_id`` is the smallest device id of the cluster; unlinked and
    never-located devices are clusters of their own.
    """
    links = device_pairs(df, radius_m).select(F.col("device_id").alias("src"), F.col("other_device_id").alias("dst"))
    comps = connected_components(links).select(F.col("node").alias("device_id"), F.col("component").alias("cluster_id"))
    devices = _all_devices(df).join(comps, "device_id", "left").select(
        "device_id", F.coalesce("cluster_id", "device_id").alias("cluster_id")
    )
    sizes = devices.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return devices.join(sizes, "cluster_id").select("device_id", "cluster_id", "cluster_size")


def device_density_clusters(df: DataFrame, eps_m: float = RADIUS_M, min_pts: int = 5) -> DataFrame:
    """DBSCAN over distinct device positions.

    A point is core when at least ``min_pts`` points (itself included) lie
    closer than ``eps_m``.  Core points closer than ``eps_m`` form clusters
    (connected components) named by their smallest device id; other points
    within reach of a core join the nearest core's cluster; the rest are
    noise with a NULL cluster.

    Pairs of points are never stored, since they outgrow the points where access
    points stand close together.  Core points are put into cells so small that all
    of a cell belong together, and only cells are linked.
    """
    key = ["device_id", "latitude", "longitude"]
    pts = written(positions(df).select(*key), "points")
    counts = pairs_within(pts, pts, eps_m, same_device=True).groupBy(*key).agg(F.count(F.lit(1)).alias("_near"))
    # A point without finite coordinates is near itself alone.
    is_core = F.coalesce("_near", F.lit(1)) >= min_pts
    side = 0.99 * eps_m / math.sqrt(3)  # the diagonal stays below the radius, also along the surface
    cell = F.struct(*(F.floor(v / side).alias(c) for v, c in zip(unit_xyz("latitude", "longitude"), "xyz")))
    points = pts.join(counts, key, "left").select(*key, is_core.alias("is_core"))
    points = written(points.withColumn("cell", F.when(F.col("is_core") & _finite("latitude") & _finite("longitude"), cell)), "core-points")

    core = points.where("is_core").drop("is_core")
    links = pairs_within(core, core, eps_m, same_device=True).select(F.col("cell").alias("src"), F.col("o_cell").alias("dst")).distinct()
    cells = connected_components(links).withColumnRenamed("node", "cell")
    named = core.groupBy("cell").agg(F.min("device_id").alias("_first")).join(cells, "cell")
    names = named.groupBy("component").agg(F.min("_first").alias("cluster_id"))
    clusters = named.join(names, "component").select("cell", "cluster_id")
    labelled = written(points.join(clusters, "cell", "left").drop("cell"), "labelled-points")

    rest, core = labelled.where(~F.col("is_core")).select(*key), labelled.where("is_core").drop("is_core")
    nearest = F.min(F.struct("distance_m", "o_cluster_id"))["o_cluster_id"].alias("_border")
    border = pairs_within(rest, core, eps_m, same_device=True).groupBy(*key).agg(nearest)
    own = F.when(F.col("is_core"), F.coalesce("cluster_id", "device_id")).otherwise(F.col("_border"))
    return labelled.join(border, key, "left").select(*key, own.alias("cluster_id"), "is_core")


def moving_devices(df: DataFrame) -> DataFrame:
    """Devices seen at two or more exact positions and their widest span.

    The span compares a device's distinct positions with each other, which
    are few per device however many records it has.
    """
    pos = positions(df).select("device_id", "latitude", "longitude")
    counts = pos.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_positions")).where("n_positions >= 2")
    a = pos.join(counts.select("device_id"), "device_id", "left_semi")
    b = a.select(F.col("device_id").alias("o_device_id"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"))
    before = (F.col("latitude") < F.col("o_lat")) | ((F.col("latitude") == F.col("o_lat")) & (F.col("longitude") < F.col("o_lon")))
    span = (
        a.join(b, (F.col("device_id") == F.col("o_device_id")) & before)
        .groupBy("device_id")
        .agg(F.max(haversine_m("latitude", "longitude", "o_lat", "o_lon")).alias("max_span_m"))
    )
    return counts.join(span, "device_id", "left").select("device_id", "n_positions", "max_span_m")


# DuckDB statements of the same results over views named like the tables.
# They pair every two positions directly, independent of the grid above.
_HAV = haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")
_POS_CTE = """p AS (
  SELECT device_id, latitude, longitude, count(*) AS n FROM traffic_records
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)"""
_PAIRS_CTE = f"""{_POS_CTE}, pr AS (
  SELECT a.device_id, b.device_id AS other_device_id, a.n * b.n AS w, {_HAV} AS d
  FROM p a JOIN p b ON a.device_id <> b.device_id)"""
_DEVS_CTE = "devs AS (SELECT DISTINCT device_id FROM traffic_records WHERE device_id IS NOT NULL)"

DEVICE_PAIR_DISTANCES_SQL = f"""
WITH r AS (
  SELECT device_id, latitude, longitude FROM traffic_records
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date IS NOT NULL
    AND CAST(date AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-02')
SELECT a.device_id, b.device_id AS other_device_id, {_HAV} AS distance_m
FROM r a JOIN r b ON a.device_id <> b.device_id
"""

DEVICE_PAIRS_WITHIN_SQL = f"""
WITH {_PAIRS_CTE}
SELECT device_id, other_device_id, distance_m FROM (
  SELECT device_id, other_device_id, d AS distance_m, unnest(range(w)) AS copy FROM pr WHERE d < 1500)
"""

DEVICE_GROUPS_SQL = f"""
WITH {_PAIRS_CTE}, {_DEVS_CTE},
ex AS (SELECT device_id, other_device_id FROM (
  SELECT device_id, other_device_id, unnest(range(w)) AS copy FROM pr WHERE d < 1500)),
lists AS (SELECT device_id, list(other_device_id ORDER BY other_device_id) AS local_group FROM ex GROUP BY device_id)
SELECT device_id, coalesce(local_group, []::VARCHAR[]) AS local_group
FROM devs LEFT JOIN lists USING (device_id)
WHERE (SELECT count(*) FROM devs) >= 2
"""

DEVICE_GROUPS_DISTINCT_SQL = f"""
WITH {_PAIRS_CTE}, {_DEVS_CTE},
ex AS (SELECT DISTINCT device_id, other_device_id FROM pr WHERE d < 1500),
lists AS (SELECT device_id, list(other_device_id ORDER BY other_device_id) AS local_group FROM ex GROUP BY device_id)
SELECT device_id, coalesce(local_group, []::VARCHAR[]) AS local_group
FROM devs LEFT JOIN lists USING (device_id)
WHERE (SELECT count(*) FROM devs) >= 2
"""

DEVICE_NEIGHBOR_COUNTS_SQL = f"""
WITH {_PAIRS_CTE},
c AS (SELECT device_id, count(DISTINCT other_device_id) AS k FROM pr WHERE d < 1500 GROUP BY device_id),
r AS (SELECT device_id, count(*) AS n_records FROM traffic_records WHERE device_id IS NOT NULL GROUP BY ALL)
SELECT device_id, coalesce(k, 0) AS n_neighbors, n_records FROM r LEFT JOIN c USING (device_id)
"""

DEVICE_GROUPS_BY_AREA_SQL = f"""
WITH {_PAIRS_CTE}, {_DEVS_CTE},
rad AS (SELECT d.device_id, coalesce(a.locality_m * 1.5, 1500.0) AS radius_m
        FROM devs d LEFT JOIN access_points a USING (device_id)),
ex AS (SELECT DISTINCT pr.device_id, pr.other_device_id FROM pr JOIN rad USING (device_id) WHERE pr.d < rad.radius_m),
lists AS (SELECT device_id, list(other_device_id ORDER BY other_device_id) AS local_group FROM ex GROUP BY device_id)
SELECT device_id, radius_m, coalesce(local_group, []::VARCHAR[]) AS local_group
FROM rad LEFT JOIN lists USING (device_id)
"""

_DAILY_LISTS_CTE = f"""dp AS (
  SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, device_id, latitude, longitude FROM traffic_records
  WHERE date IS NOT NULL AND device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
dd AS (
  SELECT DISTINCT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, device_id FROM traffic_records
  WHERE date IS NOT NULL AND device_id IS NOT NULL),
dpr AS (
  SELECT DISTINCT a.day, a.device_id, b.device_id AS other_device_id
  FROM dp a JOIN dp b ON a.day = b.day AND a.device_id <> b.device_id WHERE {_HAV} < 1500),
dl AS (SELECT day, device_id, list(other_device_id ORDER BY other_device_id) AS local_group FROM dpr GROUP BY ALL),
daily AS (
  SELECT day, device_id, coalesce(local_group, []::VARCHAR[]) AS local_group
  FROM dd LEFT JOIN dl USING (day, device_id))"""

DEVICE_GROUPS_PER_DAY_SQL = f"WITH {_DAILY_LISTS_CTE} SELECT day, device_id, local_group FROM daily"

DEVICE_GROUP_CHANGES_SQL = f"""
WITH {_DAILY_LISTS_CTE}, ch AS (
  SELECT t.device_id, t.day,
         list_filter(t.local_group, lambda x: NOT list_contains(y.local_group, x)) AS added,
         list_filter(y.local_group, lambda x: NOT list_contains(t.local_group, x)) AS removed
  FROM daily t JOIN daily y ON y.device_id = t.device_id AND y.day = t.day - INTERVAL 1 DAY)
SELECT device_id, day, added, removed FROM ch WHERE len(added) > 0 OR len(removed) > 0
"""

_DEVICE_DIST_CTE = f"""{_PAIRS_CTE},
dd AS (SELECT device_id, other_device_id, min(d) AS distance_m FROM pr GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY distance_m, other_device_id) AS rank FROM dd)"""

DEVICE_NEAREST_NEIGHBOR_SQL = f"""
WITH {_DEVICE_DIST_CTE}, locs AS (SELECT DISTINCT device_id FROM p)
SELECT device_id, other_device_id AS nearest_device_id, distance_m
FROM locs LEFT JOIN (SELECT * FROM rk WHERE rank = 1) USING (device_id)
"""

DEVICE_K_NEAREST_SQL = f"""
WITH {_DEVICE_DIST_CTE}
SELECT device_id, CAST(rank AS INTEGER) AS rank, other_device_id AS neighbor_id, distance_m FROM rk WHERE rank <= 5
"""

PROXIMITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE}, {_DEVS_CTE},
links AS (SELECT DISTINCT device_id, other_device_id FROM pr WHERE d < 1500),
reach(device_id, member) AS (
  SELECT device_id, device_id FROM devs
  UNION
  SELECT r.device_id, l.other_device_id FROM reach r JOIN links l ON l.device_id = r.member)
SELECT device_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY device_id
"""

DEVICE_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_POS_CTE},
pp AS (
  SELECT a.device_id, a.latitude, a.longitude, b.device_id AS o_dev, b.latitude AS o_lat, b.longitude AS o_lon,
         {_HAV} AS d
  FROM p a JOIN p b ON NOT (a.device_id = b.device_id AND a.latitude = b.latitude AND a.longitude = b.longitude)
  WHERE {_HAV} < 1500),
pts AS (
  SELECT p.device_id, p.latitude, p.longitude,
         1 + (SELECT count(*) FROM pp WHERE pp.device_id = p.device_id AND pp.latitude = p.latitude
              AND pp.longitude = p.longitude) >= 5 AS is_core
  FROM p),
core AS (SELECT device_id, latitude, longitude FROM pts WHERE is_core),
cl AS (
  SELECT pp.* FROM pp
  JOIN core a ON a.device_id = pp.device_id AND a.latitude = pp.latitude AND a.longitude = pp.longitude
  JOIN core b ON b.device_id = pp.o_dev AND b.latitude = pp.o_lat AND b.longitude = pp.o_lon),
reach(device_id, latitude, longitude, m_dev, m_lat, m_lon) AS (
  SELECT device_id, latitude, longitude, device_id, latitude, longitude FROM core
  UNION
  SELECT r.device_id, r.latitude, r.longitude, cl.o_dev, cl.o_lat, cl.o_lon FROM reach r
  JOIN cl ON cl.device_id = r.m_dev AND cl.latitude = r.m_lat AND cl.longitude = r.m_lon),
core_cluster AS (SELECT device_id, latitude, longitude, min(m_dev) AS cluster_id FROM reach GROUP BY ALL),
border AS (
  SELECT pp.device_id, pp.latitude, pp.longitude, c.cluster_id,
         row_number() OVER (PARTITION BY pp.device_id, pp.latitude, pp.longitude ORDER BY pp.d, c.cluster_id) AS k
  FROM pp
  JOIN pts n ON n.device_id = pp.device_id AND n.latitude = pp.latitude AND n.longitude = pp.longitude AND NOT n.is_core
  JOIN core_cluster c ON c.device_id = pp.o_dev AND c.latitude = pp.o_lat AND c.longitude = pp.o_lon)
SELECT pts.device_id, pts.latitude, pts.longitude, coalesce(cc.cluster_id, b.cluster_id) AS cluster_id, pts.is_core
FROM pts
LEFT JOIN core_cluster cc USING (device_id, latitude, longitude)
LEFT JOIN (SELECT * FROM border WHERE k = 1) b USING (device_id, latitude, longitude)
"""

MOVING_DEVICES_SQL = f"""
WITH {_POS_CTE}, c AS (SELECT device_id, count(*) AS n_positions FROM p GROUP BY ALL HAVING count(*) >= 2)
SELECT c.device_id, c.n_positions, max({_HAV}) AS max_span_m
FROM c JOIN p a ON a.device_id = c.device_id JOIN p b ON b.device_id = c.device_id
GROUP BY c.device_id, c.n_positions
"""
