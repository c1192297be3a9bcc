"""Encoding, packing and language-model scoring against the tokenizers library and plain counts."""

import collections
import hashlib
import math
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm import bpe, exchange, packing, scoring
from churnlake.llm.attention import continued, train, with_weights

# Made-up texts: odd spaces, scripts, a special token and very long words.
TEXTS = ["", None, "  a  b   c  ", "a\n \nb", "x <|endoftext|>  y<|endoftext|>", "aaaaaaa aaaa", "it's we'll 'd", "\x1c b \x85",
         "日本語 テスト\t\t tab", "é 🎉 ½", "a  \nb", " ", "ab" * 3000, "one two three " * 900, "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(14, TEXTS[14], "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_texts_match_the_library(docs, library):
    got = sorted(map(tuple, bpe.token_digests(docs, bpe.default_vocabulary()).collect()), key=str)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for doc_id, text, _ in docs.collect():
        own = ids(library, text)
        want.append((doc_id, len(own), sha(",".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False))))
    assert got == sorted(want, key=str)


def test_packing_covers_every_id_once_without_gaps(docs, library):
    rows = packing.pack_documents(docs, bpe.default_vocabulary(), capacity=64).collect()
    whole = {i: ids(library, t) + [2] for i, t, _ in docs.collect()}
    places = collections.defaultdict(list)
    for r in rows:
        piece = np.array(whole[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 64
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(whole[i]) for i, _, _ in docs.collect())
    assert sum(r.length for r in rows) == total and len(places) <= math.ceil(total / 64) + 1


def test_local_search_empties_a_sequence():
    lengths = [6, 3, 5, 4, 2]
    assert len(packing.local_search([[0, 1], [2, 3], [4]], lengths, 10)) == 2


def test_word_baseline_matches_plain_counts(docs):
    rows = scoring.score_documents(docs, bpe.default_vocabulary(), sample_docs=20).collect()
    words = lambda t: [*(t or "").encode().lower().split(), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(w for i, t, _ in docs.collect() if not held(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), held(i), len(words(t)), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t)), 4))
                  for i, t, _ in docs.collect())
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == n and math.isfinite(r.score) and r.score < 0 for r in rows)


def test_attention_model_counts_all_training_documents(spark):
    # Made-up texts: one phrase fills half of the documents, but not the one that attention is fitted to.
    phrase, turned = "violet engines hum softly", "softly hum engines violet"
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2]
    docs = spark.createDataFrame([(i, phrase if i % 2 else f"plain text {i}") for i in range(400)] + [(held[0], phrase), (held[1], turned)],
                                 "doc_id long, text string").repartition(3)
    sampled = docs.filter("crc32(cast(string(doc_id) as binary)) % 7 != 2").orderBy(F.xxhash64("doc_id")).select("doc_id", "text").collect()
    docs = docs.withColumn("text", F.when(F.col("doc_id") == sampled[0].doc_id, "plain text").otherwise(F.col("text")))
    score = lambda n: {r.doc_id: r.score for r in scoring.score_documents(docs, bpe.default_vocabulary(), sample_docs=n).collect()}
    few = score(1)
    assert few[held[0]] > few[held[1]] + 5
    # It is the model that one process makes of all documents, then fitted further to those of each task.
    coder = bpe.load(bpe.default_vocabulary())
    texts = ["plain text" if i == 0 else r.text for i, r in enumerate(sampled)]
    model = train([coder.encode([t])[0] for t in texts], coder.size, max(coder.special.values()))
    tasks = collections.defaultdict(list)
    for r in docs.filter(~F.col("doc_id").isin(held[:2])).select("doc_id", "text", F.spark_partition_id().alias("task")).collect():
        tasks[r.task].append((r.doc_id, r.text))
    trained = {r.doc_id for r in sampled}
    fits = [continued(model, [coder.encode([t for i, t in sorted(rows) if i in trained])]) for rows in tasks.values()]
    model = with_weights(model, {n: np.average([w[n] for w, _ in fits], 0, [k for _, k in fits]).astype(np.float32) for n in model.weights})
    want = [model.score(*coder.encode([t]))[0] / math.log(10) for t in (phrase, turned)]
    every = score(1000)
    assert [every[i] for i in held[:2]] == pytest.approx(want, abs=1e-3)


def test_attention_gives_probabilities_and_learns():
    texts = [np.array([5, 6, 7] * 20)] * 30
    model = train(texts, 12, 11, steps=60)
    one = np.array([model.score(np.array([i], np.uint32), np.array([0, 1]))[0] for i in range(11)])
    end = model.score(np.zeros(0, np.uint32), np.array([0, 0]))[0]
    assert np.exp(one).sum() + np.exp(end) <= 1.0001
    right, wrong = (model.score(np.array(x * 10, np.uint32), np.array([0, 30]))[0] for x in ([5, 6, 7], [7, 6, 5]))
    assert right > wrong


def test_attention_is_fitted_to_documents_outside_the_first_ones(spark):
    # Made-up texts: an id repeats the one two places before it, which neighbouring ids do not tell.
    rng = np.random.default_rng(5)
    texts = [np.tile(rng.integers(3, 11, 2), 30).astype(np.uint32) for _ in range(1500)]
    model = train(texts, 12, 11, steps=20)
    rows = pd.DataFrame({"doc_id": range(1500), "text": "", "held_out": False, "ids": texts})
    half = [(i, exchange._store(rows.iloc[i::2])) for i in range(2)]
    fitted = scoring.fit_to_all(model, spark.createDataFrame(half, "chunk long, data binary"))
    begin = np.append(0, np.cumsum([len(t) for t in texts]))
    assert fitted.score(np.concatenate(texts), begin).sum() > model.score(np.concatenate(texts), begin).sum() + 100


def test_attention_sees_at_least_sixteen_ids_back():
    model = train([np.array([5, 6, 7] * 20)] * 30, 12, 11, steps=60)
    score = lambda first, last: model.score(np.array([first, *[5, 6, 7] * 6, 5, last], np.uint32), np.array([0, 21]))[0]
    assert abs((score(5, 6) - score(5, 7)) - (score(7, 6) - score(7, 7))) > 1e-4


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert scoring.score_documents(none, bpe.default_vocabulary()).count() == 0
