"""Splitting and rebalancing of the training matrix.

All draws are seeded hashes of the user id (``seeded_uniform``), so a draw
depends on the user and the seed only.  Exact counts (test share per class,
majority rows equal to minority rows) come from ``lowest_per_group``, which
never sorts a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.ranking import lowest_per_group, seeded_uniform


def _round_half_up(x: float) -> int:
    return int(x + 0.5)


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 13,
                     stratify: bool = True, label: str = "is_churn", key: str = "msno") -> DataFrame:
    """Add ``split`` ('train'/'test'); per class round(f n_c) rows go to test.

    The test rows of a class are the ones with the smallest seeded hash, so
    the same seed always yields the same split.
    """
    u = df.withColumn("_u", seeded_uniform(key, seed))
    group = label if stratify else None
    g = F.col(label) if stratify else F.lit(None)
    counts = {r["g"]: r["n"] for r in u.groupBy(g.alias("g")).agg(F.count("*").alias("n")).collect()}
    take = {grp: _round_half_up(test_fraction * n) for grp, n in counts.items()}
    flagged = lowest_per_group(u, "_u", key, group, take, flag="_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_u", "_test")


def undersample_majority(train: DataFrame, seed: int = 13, label: str = "is_churn",
                         key: str = "msno") -> DataFrame:
    """Every minority row plus an equal number of seeded-random majority rows."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return train
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    minority = 1 if n1 <= n0 else 0
    majority = 1 - minority
    u = train.withColumn("_u", seeded_uniform(key, seed + 7919))
    take = {minority: counts[minority], majority: counts[minority]}
    return lowest_per_group(u, "_u", key, label, take, flag="_keep") \
        .filter(F.col("_keep")).drop("_u", "_keep")
