"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import materialise


def _linked_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours `b` of each node `a` to the smallest of them and the node itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with a link; the component is its smallest node.

    Alternates two steps until nothing changes: all nodes link their larger
    neighbours to their smallest one, then their smaller ones. Trees flatten
    into stars in a number of rounds that grows with the logarithm of their
    depth, and no node's neighbours are gathered in one row.
    """
    spark, before = links.sparkSession, None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upward = _linked_to_smallest(both, larger_only=True).distinct()
        links = materialise(spark, _linked_to_smallest(upward, larger_only=False).distinct(), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
