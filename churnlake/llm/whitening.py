"""Whiten vectors with the leading eigenvectors of their covariance, found by contour integration.

Spark sums and multiplies the centred vectors; what reaches the Spark driver has the size of one
covariance matrix.  There the FEAST method finds the eigenvectors: inertia counts cut the spectrum into
intervals of few eigenvalues, solves with the covariance shifted to points on a circle around an interval project random
vectors onto its eigenvectors, Rayleigh-Ritz extracts them, and the counts prove that none is missed.

Each entry c of a vector becomes the whole number x = floor(64 * c) + 1000000.  The constant cancels in every
result, so it is never added.  Vectors that are null or hold null or non-finite entries take no part.  Shorter vectors
count as padded with zeros; entries beyond 1e13 count as 1e13.  Repeated rows count each time.  Directions in which
the vectors do not vary have no component, so equal vectors, like an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

COMPONENTS = 32
SCALE = 64
LARGEST = 1e13
LEAST_SHARE = 1e-10  # of the trace: below it an eigenvalue is rounding noise
_SPAN = 8
_NODES = 8
_TABLE = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count eigenvalues above ``shift`` by the signs of the pivots of the shifted matrix (Sylvester)."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal, off = np.abs(np.diag(a)), np.abs(a - np.diag(np.diag(a)))
        p = diagonal.argmax()
        i, j = np.unravel_index(off.argmax(), off.shape)
        if max(diagonal[p], off[i, j]) == 0:
            break
        # A pair of rows as pivot has one eigenvalue on either side of the shift.
        pivot = [p] if diagonal[p] >= 0.64 * off[i, j] else [i, j]
        above += int(a[p, p] > 0) if len(pivot) == 1 else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def _rayleigh_ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(vectors)[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turn


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    turn = np.exp(0.5j * np.pi * (1 - nodes))  # upper half of the circle; the lower half is its conjugate
    radius = (high - low) / 2
    shifted = ((low + high) / 2 + radius * turn)[:, None, None] * np.eye(len(matrix)) - matrix
    factors = (weights * radius * turn / 2)[:, None, None]
    vectors = rng.normal(size=(len(matrix), min(len(matrix), 2 * count + _SPAN)))
    best, found = np.inf, vectors[:, :0]
    for _ in range(100):
        values, vectors = _rayleigh_ritz(matrix, (factors * np.linalg.solve(shifted, vectors[None])).sum(0).real)
        inside = (values > low) & (values <= high)
        errors = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)[inside]
        error = errors.max(initial=0) if inside.sum() == count else np.inf
        if error >= 0.9 * best and best < 1e-12 * np.linalg.norm(matrix):  # no further gain: rounding is reached
            break
        if error < best:
            best, found = error, vectors[:, inside]
    if best > 1e-10 * np.linalg.norm(matrix):
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but their vectors were not found")
    return found


def _edge(matrix: np.ndarray, low: float, at: float, high: float) -> tuple[float, int]:
    """Move ``at`` to about the middle of its gap between eigenvalues; also the number of them above."""
    held, ends = eigenvalues_above(matrix, at), []
    for far in (low, high):
        near = at
        for _ in range(6):
            middle = (near + far) / 2
            near, far = (middle, far) if eigenvalues_above(matrix, middle) == held else (near, middle)
        ends.append(near)
    return sum(ends) / 2, held


def leading_components(matrix: np.ndarray, most: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues (falling) above rounding noise, ``most`` at most, and their unit eigenvectors."""
    floor, top = LEAST_SHARE * np.trace(matrix), 1.01 * np.linalg.norm(matrix)
    wanted = min(most, eigenvalues_above(matrix, floor)) if top > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    (low, above), high = _edge(matrix, floor, floor, top), top
    while above > wanted and high - low > 1e-9 * high:  # raise the lower edge while enough lie above it
        middle = (low + high) / 2
        held = eigenvalues_above(matrix, middle)
        low, above, high = (middle, held, high) if held >= wanted else (low, above, middle)
    low, above = _edge(matrix, floor, low, top)

    rng = np.random.default_rng(seed)
    intervals, found = [(low, top, above, 0)], []
    while intervals:
        low, high, over_low, over_high = intervals.pop()
        count = over_low - over_high
        if count > _SPAN and high - low > 1e-9 * high:
            middle, held = _edge(matrix, low, (low + high) / 2, high)
            intervals += [(low, middle, over_low, held), (middle, high, held, over_high)]
        elif count:
            found.append(interval_vectors(matrix, low, high, count, rng))
    values, vectors = _rayleigh_ritz(matrix, np.hstack(found))
    order = np.argsort(-values)[:wanted]
    return values[order], vectors[:, order]


def _numbers(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    """floor(64 * c) of all entries, one row per vector, padded with zeros to ``width``."""
    size = pc.list_value_length(column).to_numpy()
    width = int(size.max(initial=0)) if width is None else width
    out = np.zeros((len(size), width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(width) < size[:, None]] = np.floor(SCALE * np.clip(values, -LARGEST, LARGEST)).astype(np.int64)
    return out


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Every usable vector's coordinates on the leading components, each of variance 1.

    ``deviation`` is the exact sum over dimensions of (n * x - S)**2, with S the sum of x over all n vectors, and null
    beyond 64 bits; ``explained`` is the component's share of the variance, ``identity_error`` the largest
    difference between the covariance of the whitened vectors and the identity.
    """
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter("embedding is not null and not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _numbers(batch["embedding"]).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(sums)), pa.int32()), pa.array([len(batch), *sums], pa.int64())],
                                             ["at", "total"])

    totals = rows.mapInArrow(add, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"))
    totals = {r["at"]: int(r["total"]) for r in totals.collect()}  # one number per dimension
    n, width = totals.pop(-1, 0), len(totals)
    sums = [totals[i] for i in range(width)]
    mean = np.array([s / n for s in sums])
    centre = np.rint(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            apart = _numbers(batch["embedding"], width) - centre
            products += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))],
                                         ["at", "products"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": group["at"].iloc[:1], "products": [np.sum(group["products"].tolist(), axis=0)]})

    kind = "at int, products array<double>"
    covariance = np.zeros((width, width))
    if width:
        for row in rows.mapInArrow(multiply, kind).groupBy("at").applyInPandas(merge, kind).collect():  # one matrix
            covariance[row["at"]] = row["products"]
        covariance = covariance / n - np.outer(mean - centre, mean - centre)
    values, directions = leading_components(covariance, most)
    found = len(values)
    projection = directions / np.sqrt(values)
    explained = values / max(np.trace(covariance), 1e-300)
    identity_error = float(np.abs(projection.T @ covariance @ projection - np.eye(found)).max(initial=0))
    wrapped = np.array([s & (1 << 64) - 1 for s in sums], np.uint64).astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch["embedding"], width)
            apart = numbers - mean
            large = (apart ** 2).sum(1) * float(n) ** 2 >= 2.0 ** 63
            deviation = ((n * numbers - wrapped) ** 2).sum(1)  # wraps only where the result is too large itself
            each = np.repeat(np.arange(len(batch)), found)
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1), len(batch)), pa.int32()),
                pa.array(np.full(size, n)), pa.array(deviation[each], mask=large[each]), pa.array((apart @ projection).ravel()),
                pa.array(np.tile(explained, len(batch))), pa.array(np.full(size, identity_error))], schema.names)

    schema = StructType([StructField("vec_id", rows.schema["vec_id"].dataType), *StructType.fromDDL(_TABLE)])
    return rows.mapInArrow(project, schema)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of the corpus on their 32 leading components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
