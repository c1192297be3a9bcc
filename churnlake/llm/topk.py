"""Exact search for the largest integer inner products, with vectors bucketed by length.

Components x are turned into floor(256 * x).  Vectors are sorted by length into buckets.  The
bucket of the longest vectors gives each query a first threshold.  For every other bucket,
the threshold over both lengths is the least cosine that a hit needs there: above 1 the bucket is
skipped; if high, a few large coordinates of the query bound the products; else vectors too
short for the threshold are cut off.  What is left is multiplied out.

Vectors that are null or hold null or non-finite components take no part; shorter vectors count as
padded with zeros.  Ties go to the smaller vec_id; repeated rows are separate candidates, except
that a query never finds rows with its own vec_id.  Rows without a vec_id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.session import work_dir

BUCKET = 2048
QUERY_BLOCK = 256
SHELVES = 64  # a block of queries travels to each shelf of buckets at most once
FOCUS = 8
HIGH_COSINE = 0.5
_BLOCK = "bucket long, longest double, ids binary, vectors binary, width int"


def integer_vectors(vectors: DataFrame) -> DataFrame:
    finite = "embedding is not null and vec_id is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return (vectors.filter(finite)
            .selectExpr("vec_id", "transform(embedding, x -> floor(256 * cast(x as double))) as vector")
            .withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + cast(x as double) * x))")))


def _matrix(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.int64).reshape(len(ids), width)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of blocks, each with up to ``size`` vectors, longest first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else 0
            for i in range(0, len(batch), size):
                block = batch.iloc[i:i + size].sort_values(["length", "vec_id"], ascending=[False, True])
                width = max(map(len, block["vector"]))
                data = np.zeros((len(block), width), np.int64)
                for row, vector in enumerate(block["vector"]):
                    data[row, :len(vector)] = vector
                yield pd.DataFrame({"bucket": [part << 32 | number], "longest": [block["length"].iloc[0]],
                                    "ids": [block["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [data.tobytes()],
                                    "width": [width]})
                number += 1

    return rows.withColumn("part", F.spark_partition_id()).mapInPandas(run, _BLOCK)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products: in floating point where every partial sum is a whole number below 2**53."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(len(query), 1)
    return (vectors.astype(float) @ query.astype(float)).astype(np.int64) if most < 2 ** 53 else vectors @ query


def search(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best products of one query in a bucket (longest vectors first) that reach ``least``."""
    width = min(vectors.shape[1], len(query))
    vectors, query = vectors[:, :width], query[:width]
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    size = np.sqrt((query.astype(float) ** 2).sum())
    slack = 1e-9 * (abs(least) + 1) if np.isfinite(least) else 0
    keep = np.flatnonzero(ids != own)
    if least > 0:
        keep = keep[length[keep] * size >= least - slack]
        if len(keep) and least > HIGH_COSINE * size * length[keep].max():
            focus = np.argsort(-np.abs(query))[:FOCUS]
            near = vectors[keep][:, focus].astype(float)
            rest = np.sqrt(np.maximum(length[keep] ** 2 - (near ** 2).sum(1), 0))
            left = np.sqrt(max(size ** 2 - (query[focus].astype(float) ** 2).sum(), 0))
            keep = keep[near @ query[focus] + rest * left >= least - slack - 1e-6 * size]
    scores = _products(vectors[keep], query)
    best = np.lexsort((ids[keep], -scores))[:k]
    return ids[keep][best], scores[best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query (vec_id, embedding), its ``k`` highest products with other vectors."""
    work_dir(vectors.sparkSession)
    rows = integer_vectors(vectors).checkpoint()
    parts = max(1, -(-rows.count() // BUCKET))
    buckets = _blocks(rows.repartitionByRange(parts, F.desc("length"), "vec_id"), BUCKET).checkpoint()
    asked = integer_vectors(queries)
    asked = _blocks(asked.repartition(max(1, -(-asked.count() // QUERY_BLOCK)), "vec_id"), QUERY_BLOCK)
    known = buckets.select("bucket", "longest")
    first = known.orderBy(F.desc("longest"), "bucket").first()
    # Sought by number: sorting whole buckets would send one from every partition to the Spark driver.
    top = buckets.filter(F.col("bucket") == first.bucket if first else F.lit(False)).toPandas()

    def first_thresholds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, block = _matrix(row.ids, row.vectors, row.width)
                least = np.full(len(own), -np.inf)
                for ids, data, width in zip(top["ids"], top["vectors"], top["width"]):
                    ids, data = _matrix(ids, data, width)
                    for i, query in enumerate(block):
                        scores = search(ids, data, own[i], query, -np.inf, k)[1]
                        least[i] = scores[-1] if len(scores) == k else -np.inf
                size = np.sqrt((block.astype(float) ** 2).sum(1))
                # The shortest vector that could still enter some query's list.
                need = np.where(least > 0, least / np.maximum(size, 1e-300), 0).min(initial=np.inf)
                yield pd.DataFrame({"query_ids": [row.ids], "queries": [row.vectors], "query_width": [row.width],
                                    "least": [least.tobytes()], "need": [need * (1 - 1e-9)]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, block = _matrix(row.query_ids, row.queries, row.query_width)
                ids, data = _matrix(row.ids, row.vectors, row.width)
                found = [search(ids, data, o, q, t, k) for o, q, t in zip(own, block, np.frombuffer(row.least))]
                yield pd.DataFrame({"query_id": np.repeat(own, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found])})

    asked = asked.mapInPandas(first_thresholds, "query_ids binary, queries binary, query_width int, least binary, need double")
    # Every query block meets the buckets long enough for it.  It travels once for a whole shelf of them.
    shelf = F.floor(F.shiftright("bucket", 32) / -(-parts // SHELVES)).alias("shelf")
    shelves = known.groupBy(shelf).agg(F.max("longest").alias("reach"))
    pairs = (asked.join(F.broadcast(shelves), F.col("reach") >= F.col("need"))
             .join(buckets.select(shelf, "*"), "shelf").filter(F.col("longest") >= F.col("need")))
    found = pairs.mapInPandas(verify, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all other vectors."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
