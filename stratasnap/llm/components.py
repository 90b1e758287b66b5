"""Connected components of a graph given as edges, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratasnap.llm.texts import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges with columns ``a`` and ``b``.

    Each round first links every node's larger neighbours to its smallest
    one, then its smaller neighbours and itself; the graph turns into stars.
    A node's neighbours are never collected, only aggregated and joined. The
    edges of each round are written to the checkpoint folder.
    """
    edges = materialise(_distinct(edges))
    before = None
    while True:
        edges = materialise(_link_to_smallest(_link_to_smallest(edges, larger=True),
                                              larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select("component", F.col("component").alias("same")).distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, without loops and repeats."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    around = edges.unionAll(edges.select("b", "a")) if larger else edges
    smallest = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    if larger:
        smallest = smallest.withColumn("low", F.least("node", "low"))
        linked = around.filter("b > a").join(smallest, F.col("a") == F.col("node"))
        return _distinct(linked.select(F.col("b").alias("a"), F.col("low").alias("b")))
    linked = around.join(smallest, F.col("a") == F.col("node"))
    return _distinct(linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionAll(smallest.select("node", "low")))
