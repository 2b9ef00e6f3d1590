"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.session import staged


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the least of the node and all its neighbours."""
    least = pairs.groupBy("node").agg(F.min("neighbour").alias("least")).select("node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a lesser node, or only links to greater ones; then that node is its root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the least node of its component.

    Nodes may be of any type that has an order. Rounds grow with the logarithm of a component's size.
    No node's links are gathered in one place.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
        large = _to_least(both).where("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct()
        small = _to_least(large)
        small = small.select(F.col("neighbour").alias("a"), F.col("least").alias("b")).unionByName(small.select(F.col("node").alias("a"), F.col("least").alias("b")))
        links = staged(small.where("a != b").distinct(), "component-links")
        if _are_stars(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
