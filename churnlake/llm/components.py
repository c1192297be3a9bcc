"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = edges.union(edges.select("other", "node"))
    low = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))
    hung = (both.join(low, "node").filter("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
    low = hung.groupBy("node").agg(F.min("other").alias("low"))
    again = hung.join(low, "node")
    return (again.filter("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(low.select("node", F.col("low").alias("other"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and component (its smallest node).

    ``edges`` has two columns of one integer type.  Links from a node to itself are ignored;
    nodes without other links do not appear in the result.
    """
    a, b = edges.columns
    edges = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, other) as decimal(20, 0)))")).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        state, edges = now, _stars(edges).checkpoint()


def smallest_linked(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each position the smallest one it is connected with."""
    root = np.arange(n)
    while len(pairs):
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for side in (0, 1):
            np.minimum.at(new, root[pairs[:, side]], low)
        new = new[new]
        new = np.minimum(new, new[root])
        if (new == root).all():
            break
        root = new
    return root
