"""What each feature adds to a boosted-tree model's score of a user, exactly.

A tree node expects the mean output of the training rows that reached it.  On a user's way down, each
split changes the expectation, and the change is credited to the feature it asks about.  The
credits of all trees and the expectation at the roots add up to the raw score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

REASONS = "msno string, feature string, value double, contribution double, base double, raw_score double"


class Tree(NamedTuple):
    """Arrays by node number; ``left`` is -1 at leaves."""

    weight: float
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    expected: np.ndarray


def saved_trees(spark: SparkSession, path: str, weights: list[float]) -> list[Tree]:
    """The trees of a saved boosted model; their number and depth are parameters, not data."""
    nodes = spark.read.parquet(path).selectExpr(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex as feature",
        "nodeData.split.numCategories as categories", "get(nodeData.split.leftCategoriesOrThreshold, 0) as threshold", "nodeData.prediction").toPandas()
    if (nodes["categories"] > 0).any():
        raise ValueError("the model has splits on categories; only numeric features can be explained")
    trees = []
    for number, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        column = lambda name: tree[name].to_numpy()
        trees.append(Tree(weights[number], column("leftChild"), column("rightChild"), column("feature"), column("threshold"), column("prediction")))
    return trees


def credits(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Contribution of each feature to each row's raw score, the base value, and the raw scores."""
    found, score = np.zeros(x.shape), np.zeros(len(x))
    for tree in trees:
        node = np.zeros(len(x), int)
        while (moving := np.flatnonzero(tree.left[node] >= 0)).size:
            at = node[moving]
            feature = tree.feature[at]
            node[moving] = np.where(x[moving, feature] <= tree.threshold[at], tree.left[at], tree.right[at])
            found[moving, feature] += tree.weight * (tree.expected[node[moving]] - tree.expected[at])
        score += tree.weight * tree.expected[node]
    return found, float(sum(t.weight * t.expected[0] for t in trees)), score


def reasons(rows: DataFrame, features: list[str], trees: list[Tree]) -> DataFrame:
    """One row per user and feature; ``rows`` has msno and the arrays ``shown`` and ``used`` (by the model)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, base, score = credits(trees, np.vstack(batch["used"].to_numpy()))
                yield pd.DataFrame({
                    "msno": np.repeat(batch["msno"].to_numpy(), len(features)), "feature": np.tile(features, len(batch)),
                    "value": np.concatenate(batch["shown"].to_numpy()), "contribution": found.ravel(), "base": base,
                    "raw_score": np.repeat(score, len(features))})

    return rows.select("msno", "shown", "used").mapInPandas(run, REASONS)
