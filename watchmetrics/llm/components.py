"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.sources.storage import stage


def _minimum_star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node beside it.

    ``larger`` takes every neighbour into account and moves the larger ones;
    otherwise only smaller neighbours count and the node moves with them.
    """
    near = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low"))) if larger else edges
    near = near.toDF("at", "beside")
    least = near.groupBy("at").agg(F.least(F.min("beside"), F.col("at")).alias("least"))
    moved = near.join(least, "at")
    moved = moved.filter("beside > at") if larger else moved.filter("beside > least").unionAll(
        least.select("at", F.col("at").alias("beside"), "least"))
    return moved.select(F.col("beside").alias("node"), F.col("least").alias("low")).filter("node > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of the component of every node that has an edge.

    ``edges`` has two columns of one ordered type; direction, loops and repeats
    do not matter. Returns ``node`` and ``component``; a component's least node is
    included. An empty table gives an empty result. Stars are merged in turns, so
    the number of turns grows with the logarithm of a component's extent, and a
    node with many edges is aggregated before any shuffle.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                .filter("node > low").distinct())
    digest = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == digest or not state[0]:
            break
        digest = state
        now = stage(_minimum_star(_minimum_star(now, True), False))
    return now.toDF("node", "component").unionAll(now.select(F.col("low"), F.col("low")).distinct())
