"""Connected components of a graph given as pairs of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biasfit.workspace import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``edges(a, b)``: the smallest node it can reach.

    Each round links all neighbours of a node to the smallest of them, first
    those larger than the node, then those smaller. That leaves one star per
    component after a number of rounds that grows with the logarithm of its
    size, also for long chains. Minima are combined before the shuffle, so a
    node with very many neighbours does not gather them in one place. Each
    round's links are written to the shared checkpoint folder.
    """

    def stars(links: DataFrame, larger: bool) -> DataFrame:
        """Every neighbour on one side of a node linked to the smallest node around."""
        both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b"))
            )
        return moved.where("a <> b").distinct()

    def summary(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every link points from the larger node to the smaller one.
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, summary(links)
    while now != before:
        links = materialize(stars(stars(links, larger=True), larger=False), "links")
        before, now = now, summary(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
