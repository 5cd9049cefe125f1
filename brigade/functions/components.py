"""Connected components of an edge table, by repeated joins on the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.runtime import materialize


def _to_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's higher neighbours move to the lowest node around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _between_lower(edges: DataFrame) -> DataFrame:
    """Each node and its lower neighbours move to the lowest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the lowest node of its component.

    Every round stores its edges, so a lost executor costs one round at most. The number of
    rounds grows with the logarithm of the longest path. An empty table gives an empty one.
    """
    state, edges = None, materialize(edges.where("a <> b"))
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod("a", F.lit(1 << 20)))).first()
        if now == state or not now[0]:
            break
        state, edges = now, materialize(_between_lower(_to_lowest_neighbour(edges)))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
