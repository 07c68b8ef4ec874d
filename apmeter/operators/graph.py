"""Connected components of an edge table, by alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to its smallest one, a
small-star step does the same with its smaller neighbours.  Each pair of steps
keeps the components and shortens their paths, so that even a long chain is a
star around its smallest node after a number of rounds that grows with the
logarithm of its length.  Every step's edges go to the shared checkpoint folder.
The neighbours counted for a round show whether only stars are left, so that
links which are stars from the start cost no round at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.plans.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that appears in ``edges(src, dst)``.

    Node values may be of any orderable type; ``component`` is the smallest
    node of the component.  Edges are treated as undirected, and an edge from
    a node to itself only makes the node known.  Nulls are left out.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges = written(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")), "edges")
    links = edges.where("src != dst")
    while True:
        both = links.union(links.select("dst", "src"))
        around = written(both.groupBy("src").agg(F.min("dst").alias("low"), F.max("dst").alias("high")), "neighbours")
        # In a star, a node with a smaller neighbour has no other.
        if around.where("low < src and low < high").isEmpty():
            break
        large = both.join(around.select("src", F.least("src", "low").alias("low")), "src").where(F.col("dst") > F.col("src"))
        links = written(large.select(F.col("dst").alias("src"), F.col("low").alias("dst")), "links")
        lowest = written(links.groupBy("src").agg(F.min("dst").alias("low")), "lowest")
        small = links.join(lowest, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = written(small.union(lowest.select("src", "low")).distinct(), "links")
    found = around.select(F.col("src").alias("node"), F.least("src", "low").alias("component"))
    own = edges.where("src = dst").select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return found if own.isEmpty() else found.union(own).groupBy("node").agg(F.min("component").alias("component"))
