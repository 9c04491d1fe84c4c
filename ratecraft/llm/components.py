"""Connected components of a large graph, by alternating star steps.

Every round is two joins over the edge table, written to the shared work
folder, so no group, node list or edge list is held by one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import written


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (node, other) plus ``least``: the smallest of the node and all its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two columns of one comparable type.  Returns (node,
    component), where component is the smallest node reachable.  Loops and
    edges with a null end are ignored; no edges give no rows.

    Large-star links every larger neighbour to the smallest one, small-star
    does the same below each node; the edge set shrinks to one star per
    component in a logarithmic number of rounds.
    """
    first, second = edges.columns
    current = edges.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
    current = written(current.filter("node != other").distinct(), "component-edges")
    state = None
    for _ in range(max_rounds):
        large = _with_least_neighbour(_both_ways(current)).filter("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _with_least_neighbour(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        current = written(small.filter("node != other").distinct(), "component-edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select("node", F.col("other").alias("component"))
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
