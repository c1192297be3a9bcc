"""Seeded, order-free selection of rows.

``seeded_uniform`` maps a key and a seed to a number in [0, 1) with a
64-bit hash, so whether a row is drawn depends on its key and the seed only:
the same seed gives the same rows on any cluster and partitioning.

``lowest_per_group`` flags exactly k rows per group - those with the k
smallest (u, key) - without sorting a whole group in one task.  Because u
is uniform, the k-th smallest value lies near k / n; one counting pass over
a narrow bracket around it, and a sort of only the rows inside the bracket,
find the exact cut.  The bracket widens and the pass repeats in the rare
case it missed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def seeded_uniform(key, seed: int) -> Column:
    """Uniform [0, 1) from xxhash64(key, seed)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k, F.lit(int(seed)))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def lowest_per_group(df: DataFrame, u: str, key: str, group: str | None,
                     take: dict, flag: str = "taken") -> DataFrame:
    """Add boolean ``flag``: row is among the ``take[g]`` smallest (u, key) of its group.

    ``take`` maps each group value to k (the number of groups is small, e.g.
    classes).  With ``group=None`` the whole frame is one group keyed ``None``.
    """
    g = F.col(group) if group else F.lit(None)
    counts = {r["g"]: r["n"] for r in df.groupBy(g.alias("g")).agg(F.count("*").alias("n")).collect()}
    cuts: dict = {}
    widen = 1.0
    todo = {grp: take.get(grp, 0) for grp in counts}
    while todo:
        brackets = {}
        for grp, k in todo.items():
            n = counts[grp]
            if k <= 0:
                cuts[grp] = ("none", None, None)
                continue
            if k >= n:
                cuts[grp] = ("all", None, None)
                continue
            p = k / n
            d = widen * (8.0 * math.sqrt(p * (1 - p) / n) + 16.0 / n)
            brackets[grp] = (max(0.0, p - d), min(1.0, p + d) if p + d < 1 else 1.01)
        if not brackets:
            break
        aggs = []
        for i, (grp, (lo, hi)) in enumerate(brackets.items()):
            in_g = g.eqNullSafe(F.lit(grp))
            aggs += [F.count_if(in_g & (F.col(u) < F.lit(lo))).alias(f"b{i}"),
                     F.count_if(in_g & (F.col(u) >= F.lit(lo)) & (F.col(u) < F.lit(hi))).alias(f"i{i}")]
        row = df.agg(*aggs).first()
        next_todo = {}
        for i, (grp, (lo, hi)) in enumerate(brackets.items()):
            k = todo[grp]
            below, inside = row[f"b{i}"], row[f"i{i}"]
            if not (below <= k <= below + inside):
                next_todo[grp] = k
                continue
            need = k - below
            if need == 0:
                cuts[grp] = ("below", lo, None)
                continue
            in_b = df.filter(g.eqNullSafe(F.lit(grp)) & (F.col(u) >= F.lit(lo)) & (F.col(u) < F.lit(hi)))
            w = Window.orderBy(F.col(u), F.col(key))
            last = (in_b.select(u, key, F.row_number().over(w).alias("_r"))
                        .filter(F.col("_r") == need).first())
            cuts[grp] = ("upto", last[u], last[key])
        todo = next_todo
        widen *= 4.0
    cond = F.lit(False)
    for grp, (kind, cu, ck) in cuts.items():
        in_g = g.eqNullSafe(F.lit(grp))
        if kind == "all":
            sel = F.lit(True)
        elif kind == "none":
            sel = F.lit(False)
        elif kind == "below":
            sel = F.col(u) < F.lit(cu)
        else:
            sel = (F.col(u) < F.lit(cu)) | ((F.col(u) == F.lit(cu)) & (F.col(key) <= F.lit(ck)))
        cond = F.when(in_g, sel).otherwise(cond)
    return df.withColumn(flag, cond)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Dense 1..n ranks under ``order`` without a single-partition window.

    The frame is range-partitioned and sorted by ``order``; each row gets its
    position within its partition, and partition offsets - one number per
    partition - are summed up on the Spark driver and added back.  The
    sorted frame is checkpointed to the shared work folder first.
    """
    from churnlake.session import work_dir
    work_dir(df.sparkSession)
    # Checkpointed so that partition ids and sizes are fixed once and for all.
    ordered = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = sorted((r["_pid"], r["n"]) for r in
                   ordered.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets, acc = [], 0
    for pid, n in sizes:
        offsets.append((pid, acc))
        acc += n
    # One row per partition: a table whose size is the partition count, so it is broadcast.
    offset_table = df.sparkSession.createDataFrame(offsets, "_pid int, _offset bigint")
    # Within a partition, monotonically_increasing_id follows the sorted order.
    w = Window.partitionBy("_pid").orderBy("_mid")
    return (ordered.join(F.broadcast(offset_table), on="_pid", how="inner")
                   .withColumn(rank_col, (F.col("_offset") + F.row_number().over(w)).cast("int"))
                   .drop("_pid", "_mid", "_offset"))


def rank_within_groups(df: DataFrame, keys: list[str], order: list[str], rank_col: str = "rank") -> DataFrame:
    """Ranks 1..n within each ``keys`` group under ``order`` (a total order within a group).

    A plain window would sort a whole group in one task, however hot the
    key.  Instead rows are range-partitioned on (keys, order), so a hot
    group spreads over several ranges; each row is ranked within its
    range, and the group's rows in earlier ranges - one count per (group,
    range), at most as many as there are ranges - are added.  The ranged
    frame is checkpointed so that range ids stay fixed.
    """
    from churnlake.session import work_dir
    work_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*keys, *order).withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (ranged.groupBy(*keys, "_pid").agg(F.count("*").alias("_n"))
                       .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                       .select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], "_pid", "_before")
                       .withColumnRenamed("_pid", "_gpid"))
    # Null-safe on the keys: a NULL key is a group of its own, as in a window.
    cond = [local[k].eqNullSafe(per_range[f"_g{i}"]) for i, k in enumerate(keys)]
    return (local.join(per_range, on=cond + [local["_pid"] == per_range["_gpid"]], how="inner")
                 .withColumn(rank_col, (F.col("_before") + F.col("_local")).cast("int"))
                 .drop("_pid", "_local", "_before", "_gpid", *[f"_g{i}" for i in range(len(keys))]))
