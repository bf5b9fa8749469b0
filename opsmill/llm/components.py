"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmill.llm.batches import saved


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, root[a], root[b])
        np.minimum.at(root, root[b], root[a])
        root = root[root]
        if np.array_equal(before, root):
            return root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the edges ``a``-``b``.

    Nodes of any one sortable type.  Each round ties every node's neighbours to
    the smallest of them, first among the smaller neighbours, then among the
    larger ones, which halves the depth at least; the rounds end when every node
    is tied to its root alone.  Each round is written to the shared folder.
    """
    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        return pairs.join(least, "a")

    # a > b from here on.
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        small = tie(edges)
        stars = small.select("a", F.col("m").alias("b")).union(
            small.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        stars = saved(stars, "components")
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both).where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
        edges = saved(large.distinct(), "components")
        state = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
