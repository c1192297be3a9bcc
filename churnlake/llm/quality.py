"""Quality of texts by a factorisation machine.

Features are hashed words (by their share of the text), levels of structure statistics such as
the share of capitals, symbols or repeated words, and levels of numeric metadata columns.  Every
feature has a weight and a short vector; a text's score adds the weights and, for each pair
of features, the product of their vectors, computed in linear time as half of the square of the
sum less the sum of squares.

The model is fitted to at most ``SAMPLE_DOCS`` labelled documents.  Missing and empty texts have
the statistics of a text without words and are scored like all others, as are repeated rows.
Without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.scoring import fold
from churnlake.llm.words import slices, split_words

FOLDS, HELD_OUT_FOLD = 3, 1
SAMPLE_DOCS = 2000
WORD_FEATURES = 1 << 16
LEVELS = 16
RANK = 8


@dataclass
class Features:
    """Sparse rows: feature numbers, their values, and the row of each."""

    feature: np.ndarray
    value: np.ndarray
    row: np.ndarray
    rows: int


def _shares(data: np.ndarray, first: np.ndarray, last: np.ndarray, marked: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(marked[data]))
    return (sums[last] - sums[first]) / np.maximum(last - first, 1)


def _kinds() -> dict[str, np.ndarray]:
    code = np.arange(256)
    letter = (code >= 65) & (code <= 90) | (code >= 97) & (code <= 122) | (code >= 128)
    digit, space = (code >= 48) & (code <= 57), (code == 32) | (code >= 9) & (code <= 13)
    plain = np.isin(code, list(b".,;:'\"-()?"))
    return {"capital": (code >= 65) & (code <= 90), "digit": digit, "mark": plain, "line": code == 10,
            "symbol": ~(letter | digit | space | plain)}


_KINDS = _kinds()


def extract(texts: list[str | None], metadata: np.ndarray) -> Features:
    """Features of each text; ``metadata`` has one column per metadata field, NaN where missing."""
    words = split_words(texts)
    n, counts = len(texts), np.diff(words.first)
    hashes, owner = words.hashes(), words.text_of_word()
    key, count = np.unique(owner.astype(np.int64) * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64),
                           return_counts=True)
    row, feature = key // WORD_FEATURES, key % WORD_FEATURES
    filled = counts > 0
    begin, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    begin[filled], end[filled] = words.start[words.first[:-1][filled]], words.end[words.first[1:][filled] - 1]
    statistics = [_shares(words.data, begin, end, kind) for kind in _KINDS.values()]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[words.first]) / np.maximum(counts, 1)
    length = words.end - words.start
    statistics += [per_text(again), per_text(length == 1), np.minimum(per_text(length) / 30, 1),
                   np.bincount(row, minlength=n) / np.maximum(counts, 1)]
    levels = [np.minimum(np.sqrt(s) * LEVELS, LEVELS - 1) for s in statistics] + [np.minimum(np.log2(counts + 1), LEVELS - 1)]
    levels += [np.where(np.isnan(m), 0, 1 + np.clip(np.log2(np.maximum(m, 0) + 1) / 2, 0, LEVELS - 2))
               for m in metadata.T]
    extra = [WORD_FEATURES + i * LEVELS + level.astype(np.int64) for i, level in enumerate(levels)]
    return Features(np.concatenate([feature, *extra]),
                    np.concatenate([count / counts[row], np.ones(n * len(extra))]).astype(np.float32),
                    np.concatenate([row, np.tile(np.arange(n), len(extra))]), n)


def extract_in_slices(texts: list[str | None], metadata: np.ndarray) -> Features:
    """The same as ``extract``, with the memory of a slice at a time."""
    parts = [(part.start, extract(texts[part], metadata[part])) for part in slices(texts, 1 << 20)]
    join = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
    return Features(join([x.feature for _, x in parts], np.int64), join([x.value for _, x in parts], np.float32),
                    join([x.row + start for start, x in parts], np.int64), len(texts))


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = self.vector[x.feature] * x.value[:, None]
        order = np.argsort(x.row, kind="stable")
        begin = np.searchsorted(x.row[order], np.arange(x.rows))
        total = np.add.reduceat(part[order], begin)
        linear = np.bincount(x.row, self.weight[x.feature] * x.value, x.rows)
        return part, total, self.bias + linear + 0.5 * ((total ** 2).sum(1) - np.bincount(x.row, (part ** 2).sum(1), x.rows))

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2], -30, 30))) if x.rows else np.zeros(0)


def fit(x: Features, label: np.ndarray, epochs: int = 15, batch: int = 128, seed: int = 3) -> FactorisationMachine:
    """Logistic loss, AdaGrad over random batches, light shrinkage."""
    rng = np.random.default_rng(seed)
    size = WORD_FEATURES + 64 * LEVELS  # room for 64 statistics and metadata columns
    fm = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    if not len(label) or label.min() == label.max():
        fm.vector[:] = 0
        fm.bias = 0.0 if not len(label) else (4.0 if label[0] else -4.0)
        return fm
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    order = np.argsort(x.row, kind="stable")
    ends = np.searchsorted(x.row[order], np.arange(x.rows + 1))
    for _ in range(epochs):
        shuffled = rng.permutation(x.rows)
        for rows in (shuffled[i:i + batch] for i in range(0, x.rows, batch)):
            at = np.concatenate([order[ends[r]:ends[r + 1]] for r in rows])
            own = Features(x.feature[at], x.value[at], np.repeat(np.arange(len(rows)), ends[rows + 1] - ends[rows]), len(rows))
            part, total, raw = fm._sums(own)
            slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
            used, where = np.unique(own.feature, return_inverse=True)
            pull = (slope[own.row] * own.value)[:, None]
            g_w = np.bincount(where, pull[:, 0], len(used)) + 1e-5 * fm.weight[used]
            g_v = np.zeros((len(used), RANK))
            np.add.at(g_v, where, pull * (total[own.row] - part))
            g_v += 1e-5 * fm.vector[used]
            seen_w[used] += g_w ** 2
            seen_v[used] += g_v ** 2
            fm.weight[used] -= (0.1 * g_w / np.sqrt(seen_w[used])).astype(np.float32)
            fm.vector[used] -= (0.02 * g_v / np.sqrt(seen_v[used])).astype(np.float32)
            fm.bias -= 0.5 * slope.sum()
    return fm


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), folds: int = FOLDS,
          held_out_fold: int = HELD_OUT_FOLD, sample_docs: int = SAMPLE_DOCS) -> FactorisationMachine:
    """Fit to the labelled documents outside the held-out fold that have the smallest id hashes."""
    known = (labels.filter("quality is not null").filter(fold(F.col("doc_id"), folds) != held_out_fold)
             .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    fields = [F.col(c).cast("double").alias(f"metadata_{i}") for i, c in enumerate(metadata)]
    sample = docs.select("doc_id", "text", *fields).join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    sample = sample.sort_values("doc_id", ignore_index=True)
    return fit(extract_in_slices(sample["text"].tolist(), sample.filter(like="metadata_").to_numpy(float)),
               sample["label"].to_numpy(float))


def quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> Column:
    """Quality score between 0 and 1, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, fields in batches:
            texts, fields = texts.tolist(), np.array([list(f) for f in fields], float).reshape(len(texts), len(metadata))
            scores = [shared.value.score(extract(texts[part], fields[part])) for part in slices(texts)]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return run("text", F.array(*metadata).cast("array<double>"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learnt from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ("n_chars",))
    return docs.select("doc_id", quality(docs, model, ("n_chars",)).alias("score")).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
