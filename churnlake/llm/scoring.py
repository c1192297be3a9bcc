"""Score texts by a causal self-attention model, beside a word-frequency baseline.

Both score the same text: A-Z folded to lower case, words joined by single spaces, and an end.
The baseline counts the words of all training documents, the attention model their subword ids, id
pairs and id triples.  The counts lie in an index spread over the cluster, and each chunk of documents
asks for what it holds.  The weights of attention, whose number is fixed, start from a fit to a few documents
(``SAMPLE_DOCS``).  From there every task goes on over all its training documents, and the mean of what the
tasks find is sent to all of them with what follows each id of the vocabulary.

A missing or empty text is just an end.  Documents without a doc_id are not held out.  Repeated rows
are counted and scored as often as they occur.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import exchange
from churnlake.llm.attention import (FOUND, SEQUENCE, Attention, Pairs, continued, sequence_keys, train, with_ends,
                                     with_totals, with_weights)
from churnlake.llm.bpe import default_vocabulary, load
from churnlake.llm.words import Words, distinct, places, split_words

FOLDS, HELD_OUT_FOLD = 7, 2
SAMPLE_DOCS = 1500
PAIR_PARTS = 32
CHUNK_CHARS = 2 << 20  # the more text asks at once, the fewer sequences are asked for twice
_COUNT = np.dtype([("key", "<u8"), ("count", "<i4")])
_ANSWER = np.dtype([("count", "<i4"), ("total", "<i4")])


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()).decode()


def _ids(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and where each row begins."""
    return (np.concatenate([np.zeros(0, np.uint32), *rows["ids"]]),
            np.append(0, np.cumsum(rows["ids"].map(len).to_numpy(np.int64))))


def _asked(rows: pd.DataFrame, words: Words, model: Attention) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, keys of all id sequences, and the distinct keys of both in order."""
    hashes = words.hashes() & ~SEQUENCE
    sequences = sequence_keys(*with_ends(*_ids(rows), model.end), model.class_of, model.end)
    return hashes, sequences, distinct(np.concatenate([hashes, sequences.ravel()]))


def count_pairs(stored: DataFrame, end: int) -> Pairs:
    """Count neighbouring ids in all stored training documents."""

    def pairs(row: np.ndarray, column: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        groups = stored.sparkSession.sparkContext.broadcast((row, column))
        ends = np.linspace(0, shape[0] * shape[1], PAIR_PARTS + 1).astype(int)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            row, column = groups.value
            total = np.zeros(ends[-1], np.int64)
            for batch in batches:
                for data in batch["data"]:
                    rows = exchange.load_chunk(data)
                    target, before, _ = with_ends(*_ids(rows[~rows["held_out"].astype(bool)]), end)
                    np.add.at(total, row[before] * shape[1] + column[target], 1)
            yield pd.DataFrame({"part": np.arange(PAIR_PARTS), "data": [
                pa.compress(total[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(ends[:-1], ends[1:])]})

        def add(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros(ends[key[0] + 1] - ends[key[0]], np.int64)
            for data in group["data"]:
                total += np.frombuffer(pa.decompress(data, total.nbytes, "zstd"), np.int64)
            return pd.DataFrame({"part": [key[0]], "data": [total.astype(np.float32).tobytes()]})

        kind = "part int, data binary"
        found = stored.mapInPandas(count, kind).groupBy("part").applyInPandas(add, kind).toPandas()
        groups.destroy()
        out = np.frombuffer(b"".join(found.sort_values("part")["data"]), np.float32)
        return out.reshape(shape) if len(out) else np.zeros(shape, np.float32)

    return pairs


def fit_to_all(model: Attention, stored: DataFrame) -> Attention:
    """Go on fitting attention in each task, over all stored training documents, and take the mean of the weights."""
    start = stored.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (exchange.load_chunk(data) for batch in batches for data in batch["data"])
        weights, windows = continued(start.value, (_ids(rows[~rows["held_out"].astype(bool)]) for rows in chunks))
        yield pd.DataFrame({"windows": [windows], "weights": [np.concatenate([w.ravel() for w in weights.values()]).tobytes()]})

    found = stored.mapInPandas(fit, "windows long, weights binary").filter("windows > 0").toPandas()
    start.destroy()
    if found.empty:
        return model
    mean = np.average([np.frombuffer(w, np.float32) for w in found["weights"]], 0, found["windows"]).astype(np.float32)
    ends = np.cumsum([w.size for w in model.weights.values()])
    return with_weights(model, {name: part.reshape(w.shape) for (name, w), part in zip(model.weights.items(), np.split(mean, ends[:-1]))})


def train_model(docs: DataFrame, stored: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS) -> Attention:
    """Count ids in all stored documents and fit attention to them, starting with those of the smallest id hashes.

    The first documents' ids come from the store, so the Spark driver loads no encoder and no text.
    """
    names = (docs.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
             .toPandas()["doc_id"])
    place = {name: i for i, name in enumerate(names)}

    def picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["data"]:
                rows = exchange.load_chunk(data)
                rows = rows[rows["doc_id"].isin(place.keys())]
                yield pd.DataFrame({"place": rows["doc_id"].map(place), "ids": [x.tobytes() for x in rows["ids"]]})

    sample = stored.mapInPandas(picked, "place long, ids binary").toPandas().sort_values(["place", "ids"])["ids"]
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    end = max(token["id"] for token in spec["added_tokens"])
    size = max(end, *spec["model"]["vocab"].values()) + 1
    del spec
    first = train([np.frombuffer(ids, np.uint32) for ids in sample], size, end, pairs=count_pairs(stored, end))
    return fit_to_all(first, stored)


def _totals(entries: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's total count; one of the chunks that ask for a word gets it negated, to count the word once."""
    key, first, group = np.unique(entries["key"], return_index=True, return_inverse=True)
    out = with_totals(key, np.bincount(group, entries["count"], len(key)).astype(np.int64))[group]
    out["count"][first[key & SEQUENCE == 0]] *= -1
    return np.arange(len(out)), out[["count", "total"]].astype(_ANSWER)


def score_documents(docs: DataFrame, vocabulary: str, folds: int = FOLDS, held_out_fold: int = HELD_OUT_FOLD,
                    sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """log10 probability of every text by the attention model and by word counts."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def encoded(rows: pd.DataFrame) -> pd.DataFrame:
        ids, begin = load(vocabulary).encode([plain(t) for t in rows["text"]])
        return rows.assign(ids=[ids[a:b] for a, b in zip(begin[:-1], begin[1:])])

    marked = docs.withColumn("held_out", fold(F.col("doc_id"), folds) == held_out_fold)
    stored, blocks = exchange.chunks(marked, CHUNK_CHARS, encoded), exchange.block_count(docs)
    model = spark.sparkContext.broadcast(
        train_model(docs.filter(fold(F.col("doc_id"), folds) != held_out_fold), stored, vocabulary, sample_docs))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["data"]):
                rows = exchange.load_chunk(data)
                counted = ~rows["held_out"].to_numpy(bool)
                words = split_words(rows["text"].tolist(), lower=True)
                hashes, sequences, known = _asked(rows, words, model.value)
                of_id = np.repeat(counted, rows["ids"].map(len).to_numpy(np.int64) + 1)
                key, count = np.unique(np.concatenate([hashes[counted[words.text_of_word()]], sequences[:, of_id].ravel()]),
                                       return_counts=True)
                entries = np.zeros(len(known), _COUNT)
                entries["key"] = known
                entries["count"][np.searchsorted(known, key)] = count
                yield exchange.to_blocks(chunk, entries, blocks, exchange.pack)

    def score(chunk: int, rows: pd.DataFrame, totals: np.ndarray) -> pd.DataFrame:
        words = split_words(rows["text"].tolist(), lower=True)
        hashes, _, known = _asked(rows, words, model.value)
        count = np.abs(totals["count"][places(known, hashes)].astype(np.int64))
        sequence = known & SEQUENCE > 0
        found = np.zeros(int(sequence.sum()), FOUND)
        found["key"], found["count"], found["total"] = known[sequence], totals["count"][sequence], totals["total"][sequence]
        summed = lambda x: np.diff(np.append(0, np.cumsum(x))[words.first])
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_words": np.diff(words.first),
            "known_words": summed(count > 0), "log_counts": summed(np.log10(count + 1.0)),
            "score": model.value.score(*_ids(rows), found) / np.log(10),
            "distinct": [int((totals["count"] < 0).sum()), *[0] * (len(rows) - 1)]})

    requests = stored.mapInPandas(ask, exchange.REQUESTS)
    scored = exchange.with_answers(
        stored, exchange.answer(requests, _COUNT, _totals, packed=True), _ANSWER, score,
        "doc_id long, held_out boolean, n_words long, known_words long, log_counts double, score double, distinct long",
        packed=True).checkpoint()
    total = scored.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_words") + 1)), F.lit(0)),
                       F.count_if(~F.col("held_out")), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    tokens, ends, distinct = total[0], total[1], total[2] + (total[1] > 0)
    length = F.col("n_words") + 1
    return scored.select(
        "doc_id", "held_out", length.alias("n_tokens"), (F.col("known_words") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(ends + 1)) - length * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with models learnt from six sevenths of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
