"""Connected components by alternating large-star and small-star steps.

Large-star links every larger neighbour of a node to the smallest node of its
neighbourhood; small-star does the same for the smaller neighbours and the node
itself. Alternating them turns each component into a star around its smallest
node, in a number of steps that grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(low.select("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``a``, ``b`` (longs).

    Returns ``node``, ``component`` for every node that has a neighbour;
    ``component`` is the smallest node reachable. Loops, repeated edges and edges
    with a null end are ignored; no edges give an empty table.
    """
    current = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        current = staged(_small_star(_large_star(current)).distinct(), "edges")
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if tuple(seen) == state:
            break
        state = tuple(seen)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
