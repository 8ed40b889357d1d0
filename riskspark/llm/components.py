"""Connected components, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest member of each of ``count`` items' component, given edges between them."""
    roots = np.arange(count)
    while len(a):
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], least)
        np.minimum.at(roots, roots[b], least)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has an edge.

    Takes edges ``a`` and ``b`` and alternates two steps until nothing changes:
    link each node's larger neighbours, then its smaller ones, to its smallest
    neighbour. The edges shrink to one star per component in a number of passes
    that grows with the logarithm of its diameter. Minima combine before the
    shuffle, so a node with many neighbours fills no task.
    """
    oriented = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = oriented.distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = small.select("e.*").filter("a <> b").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
