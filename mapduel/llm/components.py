"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Large-star and small-star steps alternate until nothing changes.  Each
    step is one aggregate and one join, so a node with very many links is
    summed before the shuffle and split by the join.  The number of rounds
    grows with the logarithm of the longest path.  Links of a node with itself
    add the node alone.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        # every larger neighbour of a node is linked with the node's smallest neighbour
        large = edges.select("b", F.col("a").alias("up")).join(least.withColumnRenamed("a", "b"), "b").select(F.col("up").alias("a"), F.col("root").alias("b")).distinct()
        # every smaller neighbour, and the node, with the smallest of them
        small = large.groupBy("a").agg(F.min("b").alias("root"))
        moved = large.join(small, "a").select("a", "b", "root")
        pairs = moved.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        after = materialize(pairs.select("e.*").distinct(), "links")
        # done when every node hangs directly on a root: no node above is also below another
        roots = after.where("a <> b").select("a").distinct()
        done = after.groupBy("a").count().where("count > 1").isEmpty() and after.where("a <> b").select(F.col("b").alias("a")).join(roots, "a", "left_semi").isEmpty()
        edges = after
        if done:
            nodes = edges.unionByName(edges.select(F.col("b").alias("a"), "b"))
            return nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
