"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that an edge names: (node, component), its smallest node.

    Each round links every node to the smallest node around it, first through its larger
    neighbours and then through its smaller ones, until all nodes of a component hang on one.
    Rounds grow with the logarithm of the longest path. Repeated edges, loops and NULL ends do
    no harm; a node with only loops is not returned.
    """
    links = _directed(edges.select(F.col(left).alias("high"), F.col(right).alias("low"))).checkpoint()
    while not _settled(links):
        links = _hang_on_least(_hang_on_least(links, through_larger=True), through_larger=False).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low")).distinct()


def _directed(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where(
        F.col("high") > F.col("low")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other, on which nothing but such nodes hang: another round changes nothing."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        F.col("hangs") + F.col("holds") > 1).isEmpty()


def _hang_on_least(links: DataFrame, through_larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the least node around it."""
    if through_larger:
        around = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(
            links.select("high", "low"))
    else:
        around = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    # Written out, so that the join may split the neighbours of a node that has very many.
    least = around.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least")).checkpoint()
    moved = around.where(F.col("near") > F.col("node")) if through_larger else around
    found = moved.join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    if not through_larger:
        found = found.union(least)
    return _directed(found)
