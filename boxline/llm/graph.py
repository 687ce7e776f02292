"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them (edges have ``u > v``)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    below = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction; loops and
    repeats are allowed, edges with a null end are ignored.  Returns (node,
    component) for all nodes but the smallest of each component.  Each round
    shuffles one row per edge and is written to the shared folder; the number
    of rounds grows with the logarithm of a component's diameter.  No node's
    neighbours are gathered: minima are partial aggregates.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    state = None
    for _ in range(max_rounds):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        now = stored(_small_star(_large_star(now)), "edges")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
