"""Near-duplicate vectors of equal label, by product quantisation and exact cosines.

Directions are assigned to coarse inverted lists, and what is left after the list's centre is
coded per subspace.  A vector probes its own list and every other one whose dividing plane lies
within ``PROBE_SIGMAS`` standard deviations of where partners scatter.  In a list, table lookups give
the distance to each coded vector; those that could be close enough, given their coding error, are
compared exactly.  A link counts for both its ends, even if only one of them probes the other's list.
Only partners that differ mostly towards one far list can be missed.

Equal vectors of a label count as one and are expanded afterwards.  Lists are cut into blocks
on both sides, so no task holds a whole list.  Vectors that are null, zero or hold null or non-finite
components, and rows without a label, link with nothing.  Vectors of different size never link.  Rows
that repeat a vec_id are separate vectors with one id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.components import components, smallest_linked
from churnlake.session import work_dir

COSINE = 0.93
SAMPLE = 8192
LISTS = 64
PARTS, CODES = 8, 64
PROBE_SIGMAS = 4.0
BLOCK = 1024
_MEMBER = "size int, list int, set_id long, copies long, vector binary, codes binary, error double, asks long"


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        near = _nearest(points, centres)[0]
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in points.T], 1)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None, :] - 2 * a @ b.T, 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = _squares(points, centres)
    return distance.argmin(1), distance


@dataclass
class Quantiser:
    """Coarse centres and, for each subspace, the codes' centres, of unit vectors of one size."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, seed: int = 5) -> Quantiser:
        rng = np.random.default_rng(seed)
        centres = _k_means(points, LISTS, rng)
        rest = points - centres[_nearest(points, centres)[0]]
        return cls(centres, [_k_means(part, CODES, rng) for part in np.array_split(rest, min(PARTS, points.shape[1]), 1)])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        near = _nearest(points, self.centres)[0]
        parts = np.array_split(points - self.centres[near], len(self.books), 1)
        codes = np.stack([_nearest(part, book)[0] for part, book in zip(parts, self.books)], 1).astype(np.uint8)
        error = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(parts, self.books, codes.T))
        return near, codes, np.sqrt(error)

    def probes(self, points: np.ndarray, reach: float) -> list[np.ndarray]:
        """Lists that may hold a vector within ``reach`` of each point."""
        near, squares = _nearest(points, self.centres)
        apart = np.sqrt(_squares(self.centres, self.centres))[near]
        to_plane = (squares - squares[np.arange(len(points)), near][:, None]) / (2 * np.maximum(apart, 1e-12))
        return [np.flatnonzero(row) for row in (to_plane <= reach + 1e-9)]

    def distances(self, points: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point to each coded vector of a list, by table lookups."""
        total = np.zeros((len(points), len(codes)))
        for part, book, code in zip(np.array_split(points - self.centres[number], len(self.books), 1), self.books, codes.T):
            total += _squares(part, book)[:, code]
        return np.sqrt(total)


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    points = np.array([np.asarray(v, float) for v in vectors])
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Number of links, component (its smallest vec_id) and whether to keep each vector."""
    spark = vectors.sparkSession
    work_dir(spark)
    usable = ("label is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
              "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(F.expr(usable), F.lit(False)).alias("usable"))
    distinct = (rows.filter("usable").groupBy("label", "embedding")
                .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                .withColumn("set_id", F.monotonically_increasing_id())).checkpoint()
    sample = (distinct.orderBy(F.xxhash64("embedding"), "set_id").limit(SAMPLE).select("embedding").toPandas())["embedding"]
    quantisers = {size: Quantiser.fit(_unit([v for v in sample if len(v) == size])) for size in {len(v) for v in sample}}
    shared = spark.sparkContext.broadcast(quantisers)
    reach = float(np.sqrt(2 - 2 * cosine))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["embedding"].map(len)
            for size, group in batch.groupby(sizes):
                points = _unit(group["embedding"].tolist())
                q = shared.value.get(size) or Quantiser(np.zeros((1, size)), [np.zeros((1, size))])  # not sampled: one list
                across = reach * min(1, PROBE_SIGMAS / np.sqrt(size))
                near, codes, error = q.encode(points)
                probes = q.probes(points, across)
                yield pd.DataFrame({
                    "label": group["label"], "size": size, "list": near, "set_id": group["set_id"], "copies": group["copies"],
                    "vector": [p.tobytes() for p in points], "codes": [c.tobytes() for c in codes], "error": error,
                    "asks": [sum(1 << i for i in map(int, p)) - (1 << 64 if LISTS - 1 in p else 0) for p in probes],  # one bit a list
                    "probes": probes})

    label = distinct.schema["label"].dataType.simpleString()
    members = distinct.select("label", "embedding", "set_id", "copies").mapInPandas(
        index, f"label {label}, {_MEMBER}, probes array<int>").checkpoint()
    place = ["label", "size", "list"]
    queries = members.select("label", "size", F.explode("probes").alias("list"), "set_id", "vector", "copies", F.col("list").alias("home"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    counts = (members.groupBy(place).agg(blocks.alias("member_blocks"))
              .join(queries.groupBy(place).agg(blocks.alias("query_blocks")), place))
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (members.drop("probes").join(counts, place).withColumn("m", block("member_blocks")).withColumn("q", every("query_blocks")))
    right = queries.join(counts, place).withColumn("q", block("query_blocks")).withColumn("m", every("member_blocks"))
    right = right.toDF(*right.columns)  # columns of its own, apart from those of left

    def compare(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"node": [], "other": [], "links": []}
        if len(own) and len(asked):
            size, number = int(key[1]), int(key[2])
            q = shared.value.get(size) or Quantiser(np.zeros((1, size)), [np.zeros((1, size))])
            members, points = (np.frombuffer(b"".join(x["vector"]), float).reshape(-1, size) for x in (own, asked))
            codes = np.frombuffer(b"".join(own["codes"]), np.uint8).reshape(len(own), -1)
            near = q.distances(points, number, codes) <= reach + own["error"].to_numpy()[None, :] + 1e-7
            a, b = np.nonzero(near & (asked["set_id"].to_numpy()[:, None] != own["set_id"].to_numpy()[None, :]))
            exact = np.concatenate([np.zeros(0), *((points[a[i:i + 65536]] * members[b[i:i + 65536]]).sum(1)
                                                   for i in range(0, len(a), 65536))])
            a, b = a[exact >= cosine], b[exact >= cosine]
            links = np.bincount(a, own["copies"].to_numpy()[b], len(asked)).astype(np.int64)
            silent = own["asks"].to_numpy()[b] >> asked["home"].to_numpy()[a] & 1 == 0  # this partner never asks back
            answered = np.bincount(b[silent], asked["copies"].to_numpy()[a[silent]], len(own)).astype(np.int64)
            names, place = np.unique(np.concatenate([asked["set_id"], own["set_id"]]), return_inverse=True)
            root = smallest_linked(np.stack([place[a], place[len(asked) + b]], 1), len(names))
            joined = np.flatnonzero(root != np.arange(len(names)))
            counted = [(side["set_id"].to_numpy()[n > 0], n[n > 0]) for side, n in ((asked, links), (own, answered))]
            linked = [ids for ids, _ in counted]
            out = {"node": np.concatenate([*linked, names[joined]]), "other": np.concatenate([*linked, names[root[joined]]]),
                   "links": np.concatenate([*(n for _, n in counted), np.zeros(len(joined), np.int64)])}
        return pd.DataFrame(out)

    cell = [*place, "m", "q"]
    found = (left.groupBy(cell).cogroup(right.groupBy(cell))
             .applyInPandas(compare, "node long, other long, links long").checkpoint())
    links = found.groupBy(F.col("node").alias("set_id")).agg(F.sum("links").alias("links"))
    parts = components(found.select("node", "other")).withColumnRenamed("node", "set_id")
    sets = (distinct.join(links, "set_id", "left").join(parts, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    named = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    sets = sets.join(named, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.filter("usable").join(sets, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with cosine 0.93 or more within a label."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
