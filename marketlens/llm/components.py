"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Alternates two steps until the links stop changing: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones. Each
    step is an aggregate and a join on the node, so a node with many links is
    summed before the shuffle and its join, always a merge, can be split: nothing
    that grows with the graph passes through the driver. The number of rounds
    grows with the logarithm of the longest path. Each round's links are written
    to the shared checkpoint folder.

    Nodes are longs. Links with a null end, and links from a node to itself,
    are ignored; repeated links count once. Without links the result is empty.
    """
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = stored(small.where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
