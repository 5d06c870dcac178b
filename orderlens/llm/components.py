"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a != b")
        .distinct()
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    hooked = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hooked.union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge.

    ``edges`` has two columns of comparable node keys; loops and repeated edges
    are allowed. Returns ``node`` and ``root``, the smallest key of the component.
    The number of passes grows with the logarithm of the graph's size, and no
    pass gathers the neighbours of a node. An edgeless input gives no rows.
    """
    edges = edges.toDF("a", "b").where("a != b").distinct()
    before = None
    while True:
        edges = stored(_small_stars(_stars(edges)))
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
