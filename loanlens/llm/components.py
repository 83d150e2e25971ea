"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every end of a link ``a``, ``b``.

    Each pass links every node's neighbours to the smallest node around it, first among the
    larger neighbours and then among the smaller ones, until the links form stars. Distances
    halve, so long chains need few passes; every pass is a grouped aggregate and a join, and
    no neighbourhood is ever collected.
    """
    def around(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or the other) neighbours of each node to its smallest neighbour or itself."""
        if larger:
            both = edges.union(edges.select("b", "a"))
        else:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        joined = both.join(smallest, "a")
        moved = joined.filter("b > a") if larger else joined.union(smallest.select("a", F.col("a").alias("b"), "low"))
        return moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()

    edges = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        edges = store(around(around(edges, larger=True), larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
