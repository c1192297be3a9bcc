"""SMOTE oversampling of the minority class, distributed.

Synthetic rows are x + u (y - x) for a minority row x, one of its k nearest
minority neighbours y and a seeded gap 0 <= u < 1, until both classes have
equal counts.

Neighbour search never compares all pairs, and no group grows with a hot
value.  Identical minority vectors are first collapsed to one row with a
multiplicity (map-side, before the shuffle): the copies of a vector are its
nearest neighbours at distance 0, so however many users share one vector,
it is searched once.  The distinct vectors are grouped into cells by k-means
(cells of about ``cell_size`` vectors); a vector is a query in its own cell
and a candidate in its ``probes`` nearest cells.  A cell k-means left far
larger than ``cell_size`` is split again by k-means over its vectors, for a
few levels, and at last around vectors drawn from it, which lie as densely as
the vectors do.  Vectors near a border stay candidates on both sides of it.
Each cell then solves exact k-nearest-neighbour among its
queries and candidates with NumPy inside ``applyInPandas``, in chunks sized
so that a distance block stays small.

Which rows receive how many synthetic rows is exact: every minority row
gets q = need div m, and the r = need mod m rows with the smallest seeded
hash get one more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.ranking import lowest_per_group, seeded_uniform
from churnlake.session import work_dir

NEIGHBOUR_SCHEMA = "features array<double>, neighbours array<array<double>>"
PLACED_SCHEMA = "features array<double>, mult bigint, rep string, ask boolean, cells array<int>"

# Cells around drawn vectors are uneven and touch more others than k-means cells do.
DRAWN_PROBES = 4

# Numbers computed at once inside a cell: distances, or differences of vectors.
BLOCK_ELEMENTS = 4_000_000


def _nearest_pairs(qx: np.ndarray, cx: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, squared distance) of at least the k nearest candidates of each query, ties included.

    A matrix product gives distances up to rounding.  Whatever may be among the nearest within its error
    is then measured exactly.  ``same`` marks pairs that do not count.
    """
    if not len(cx):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    centre = cx.mean(axis=0)
    q, c = qx - centre, cx - centre
    qn, cn = (q ** 2).sum(axis=1), (c ** 2).sum(axis=1)
    rough = qn[:, None] + cn[None, :] - 2.0 * (q @ c.T)
    rough[same] = np.inf
    kth = np.partition(rough, min(k, len(cx)) - 1, axis=1)[:, min(k, len(cx)) - 1]
    error = 8 * (cx.shape[1] + 4) * np.finfo(float).eps * (qn + cn.max() + (centre ** 2).sum())
    rows, cols = np.nonzero((rough <= (kth + error)[:, None]) & ~same)
    step = max(1, BLOCK_ELEMENTS // cx.shape[1])
    exact = [((qx[rows[i:i + step]] - cx[cols[i:i + step]]) ** 2).sum(axis=1) for i in range(0, len(rows), step)]
    return rows, cols, np.concatenate([np.empty(0), *exact])


def _knn_in_cell(k: int):
    """k nearest vectors of each query vector, counting each candidate ``mult`` times."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["_role"] == "q"]
        cands = pdf[pdf["_role"] == "c"]
        if queries.empty:
            return pd.DataFrame({"features": pd.Series([], dtype=object),
                                 "neighbours": pd.Series([], dtype=object)})
        qx, cx = (np.vstack(part["features"].to_numpy()) for part in (queries, cands))
        finite = np.isfinite(cx).all(axis=1)  # no other vector has a distance
        cands, cx = cands[finite], cx[finite]
        codes = pd.factorize(pd.concat([queries["rep"], cands["rep"]]), sort=True)[0]
        qrep, crep = codes[:len(queries)], codes[len(queries):]
        qmult, cmult = queries["mult"].to_numpy(), cands["mult"].to_numpy()
        step = max(1, BLOCK_ELEMENTS // max(1, len(cands)))
        out_nb = []
        for start in range(0, len(queries), step):
            chunk = slice(start, start + step)
            # The query's own vector is handled by its multiplicity below.
            rows, cols, d = _nearest_pairs(qx[chunk], cx, qrep[chunk, None] == crep[None, :], k)
            order = np.lexsort((crep[cols], d, rows))
            cols, ends = cols[order], np.searchsorted(rows[order], np.arange(len(qx[chunk]) + 1))
            for i, (v, mult) in enumerate(zip(qx[chunk], qmult[chunk])):
                nb = [v] * int(min(k, mult - 1))
                for j in cols[ends[i]:ends[i + 1]]:
                    if len(nb) >= k:
                        break
                    nb += [cx[j]] * int(min(k - len(nb), cmult[j]))
                out_nb.append(nb)
        return pd.DataFrame({"features": list(qx), "neighbours": out_nb})
    return solve


def _nearest_centres(x: np.ndarray, centres: np.ndarray, probes: int) -> np.ndarray:
    """Indices of the ``probes`` nearest centres of each row, nearest first."""
    out = []
    step = max(1, BLOCK_ELEMENTS // max(1, len(centres) * x.shape[1]))
    for start in range(0, len(x), step):
        d = ((x[start:start + step, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        out.append(np.argsort(d, axis=1, kind="stable")[:, :probes])
    return np.vstack(out)


def _place(vectors: DataFrame, seed: int, cell_size: int, probes: int, offset: int,
           drawn: bool = False) -> DataFrame:
    """(features, mult, rep, ask, cells): cells of distinct vectors, ids from ``offset``.

    Centres come from k-means or, if ``drawn``, are vectors with the lowest seeded hashes.
    """
    n = vectors.count()
    cells = max(1, math.ceil(n / cell_size))
    if drawn:
        lowest = vectors.orderBy(F.xxhash64("rep", F.lit(seed)), "rep").limit(cells).select("features").collect()
        centres = np.array([r["features"] for r in lowest])
    elif cells > 1:
        km = KMeans(k=cells, seed=seed, featuresCol="_v", predictionCol="_cell", maxIter=10).fit(
            vectors.withColumn("_v", array_to_vector("features")))
        centres = np.array([c.tolist() for c in km.clusterCenters()])
    else:
        centres = np.zeros((1, len(vectors.first()["features"])))
    near = min(probes, len(centres))
    bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(it):
        cs = bc.value
        for pdf in it:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy())
            nearest = _nearest_centres(x, cs, near) + offset
            yield pd.DataFrame({"features": list(map(list, x)), "mult": pdf["mult"].to_numpy(),
                                "rep": pdf["rep"].to_numpy(), "ask": pdf["ask"].to_numpy(),
                                "cells": [list(map(int, r)) for r in nearest]})

    return vectors.select("features", "mult", "rep", "ask").mapInPandas(assign, PLACED_SCHEMA)


def nearest_minority_neighbours(minority: DataFrame, k: int = 5, seed: int = 13,
                                cell_size: int = 2048, probes: int = 3,
                                max_cell_factor: int = 8, levels: int = 3) -> DataFrame:
    """(features, neighbours): the k nearest other minority rows of each distinct minority vector.

    A vector shared by several rows lists its own copies first (distance 0).
    A cell still above ``max_cell_factor * cell_size`` vectors after
    ``levels`` k-means levels is cut around vectors drawn from it, one for
    about ``cell_size`` vectors.
    """
    work_dir(minority.sparkSession)
    limit = max_cell_factor * cell_size
    vectors = minority.groupBy("features").agg(F.count("*").alias("mult"), F.min("msno").alias("rep"))
    todo, offset, roles = vectors.withColumn("ask", F.lit(True)), 0, []
    for level in range(levels + 1):
        placed = _place(todo, seed + level, cell_size, probes * (DRAWN_PROBES if level == levels else 1), offset,
                        drawn=level == levels).checkpoint(eager=True)
        sizes = {r["c"]: r["n"] for r in placed.groupBy(F.col("cells")[0].alias("c"))
                 .agg(F.count("*").alias("n")).collect()}
        hot = [c for c, n in sizes.items() if n > limit and level < levels]
        own = F.col("cells")[0]
        roles.append(placed.filter(F.col("ask") & ~own.isin(hot))
                     .select(own.alias("_cell"), F.lit("q").alias("_role"), "features", "mult", "rep"))
        roles.append(placed.select(F.explode("cells").alias("_cell"), F.lit("c").alias("_role"), "features", "mult", "rep")
                     .filter(~F.col("_cell").isin(hot)))
        if not hot:
            break
        offset = placed.agg(F.max(F.array_max("cells"))).first()[0] + 1
        # Neighbours from other cells go along as candidates.
        todo = placed.filter(F.exists("cells", lambda c: c.isin(hot))) \
            .select("features", "mult", "rep", (F.col("ask") & own.isin(hot)).alias("ask"))
    members = roles[0]
    for part in roles[1:]:
        members = members.unionByName(part)
    # Cells are small but take long, so they are dealt to tasks by number, not by size.  What is found is kept,
    # since training reads the new rows several times.
    count = members.select("_cell").distinct().count()
    return (members.repartition(max(1, count), "_cell").groupBy("_cell")
            .applyInPandas(_knn_in_cell(k), NEIGHBOUR_SCHEMA).checkpoint())


def smote(train: DataFrame, k: int = 5, seed: int = 13, label: str = "is_churn") -> DataFrame:
    """Input (msno, label, features array) -> rows plus synthetic minority rows.

    Output columns: msno (NULL for synthetic rows), label, is_synthetic, features.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    base = train.select("msno", F.col(label).cast("int").alias(label), F.lit(False).alias("is_synthetic"),
                        "features")
    if len(counts) < 2:
        return base
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    minority = 1 if n1 <= n0 else 0
    m, need = counts[minority], abs(n0 - n1)
    if need == 0 or m < 2:
        return base
    mino = train.filter(F.col(label) == minority).select("msno", "features")
    nb = nearest_minority_neighbours(mino, k, seed)
    q, r = divmod(need, m)
    u = mino.withColumn("_u", seeded_uniform("msno", seed + 104729))
    extra = lowest_per_group(u, "_u", "msno", None, {None: r}, flag="_extra")
    per_row = extra.withColumn("_copies", F.lit(q) + F.col("_extra").cast("int")) \
        .filter(F.col("_copies") > 0).join(nb, on="features", how="inner") \
        .filter(F.size("neighbours") > 0)
    copies = per_row.select("msno", "features", "neighbours",
                            F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_j"))
    pick_hash = F.xxhash64("msno", "_j", F.lit(seed))
    idx = F.pmod(pick_hash, F.size("neighbours")).cast("int")
    gap = seeded_uniform(F.concat_ws("#", "msno", F.col("_j").cast("string")), seed + 1)
    y = F.element_at("neighbours", idx + 1)
    synth = copies.select(
        F.lit(None).cast("string").alias("msno"), F.lit(minority).cast("int").alias(label),
        F.lit(True).alias("is_synthetic"),
        F.zip_with("features", y, lambda a, b: a + gap * (b - a)).alias("features"))
    return base.unionByName(synth)
