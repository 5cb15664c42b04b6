"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse.operators import materialize

MAX_PASSES = 60


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hangs neighbours of each node on the smallest of them.

    With ``larger_only`` the neighbours above the node move; otherwise the node and its
    neighbours below it do. The smallest neighbour comes from an aggregation with map-side
    partial sums and is joined back, so a hub never has its neighbours gathered in one task.
    """
    if larger_only:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        moved = pairs.where("b > a").join(least, "a")
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(least.select("a", F.col("low").alias("b")))
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node of the undirected graph ``edges(a, b)`` with the smallest node it reaches.

    Returns ``node, component`` for every node that has an edge to another node. Each pass hangs
    neighbours on ever smaller nodes until every component is a star around its smallest node,
    after a number of passes that grows with the logarithm of the graph. A pass is written to the
    checkpoint folder, so a lost executor costs at most that pass. Self-loops, repeated edges,
    missing ends and an empty graph are fine.
    """

    def fingerprint(stars: DataFrame) -> tuple:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return tuple(stars.agg(F.count(F.lit(1)), total).first())

    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "component-edges",
    )
    last = fingerprint(stars)
    for _ in range(MAX_PASSES):
        if last[0] == 0:
            break
        stars = materialize(
            _hang_on_smallest(_hang_on_smallest(stars, True), False), "component-pass"
        )
        now = fingerprint(stars)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
