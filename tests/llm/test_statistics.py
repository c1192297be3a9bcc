"""Exact copies, phrases and whitened vectors against brute force on small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlake.llm import copies, phrases, whitening


@pytest.mark.parametrize("counters", [1024, 3])
def test_exact_copies_match_brute_force(spark, counters):
    rng = random.Random(1)
    texts = [None, "", " ", "a  b", "a b", "a\tb\n", "a b", "A b", "x " * 5000] + [f"text {i}" for i in range(20)]
    rows = [(i, rng.choice(texts), "x") for i in range(300)] + [(1000 + i, "often  copied", None) for i in range(200)]
    rows += [(5, "twice", "x"), (5, "twice", "x"), (None, "twice", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(7)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    want = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, first, len(ids), digest) for i in ids]
    found = copies.exact_copies(docs, counters).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(want, key=key)
    stay = [r for r in found if r.kept]
    assert len(stay) == len(groups) and all(r.doc_id == r.keep_id for r in stay)


def test_frequent_values_are_all_found(spark):
    values = [i % 3 for i in range(600)] + list(range(10, 700))
    random.Random(3).shuffle(values)
    held = copies.frequent_values(spark.createDataFrame([(v,) for v in values], "v int").repartition(6), "v", 9)
    assert {0, 1, 2} <= set(held.index) and len(held) <= 9


def brute_phrases(rows, least, most):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in wanted.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in wanted.items())
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("cells", [phrases.CELLS, 50, 1])
def test_phrases_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(phrases, "_MERGED_TASKS", 2)
    rng = random.Random(2)
    words = ["in", "order", "to", "New", "york", "city", "hall", "é", "\x01", "ÀB", "a-b"] + [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(300):
        text = []
        for _ in range(rng.randrange(30)):
            text += rng.choice([["in", "order", "to"], ["New", "York", "City", "Hall"], ["a", "a", "a", "a", "a"],
                                [rng.choice(words)], [rng.choice(words[:11])]])
            text.append(rng.choice(["", "", "", ",", ".\n", "\t", "!", "\r\n"]))
        texts.append((rng.choice(["en", "de", None]), " ".join(text)))
    texts += [("en", None), (None, ""), ("en", " ,;"), ("fr", "only once"), ("en", "New York " * 5000)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, phrase int").repartition(5)
    found = phrases.collocations(docs, most=15, least=9, cells=cells)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_phrases(texts, 9, 15)
    assert sorted(map(tuple, found.collect())) == want and len(want) == 45


def test_leading_components_of_clustered_spectra():
    rng = np.random.default_rng(6)
    basis = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    for values in (np.arange(60.0), np.repeat([9.0, 4.0, 1.0], 20), np.geomspace(1e6, 1e-2, 60), np.r_[np.ones(5), np.zeros(55)],
                   1 + np.arange(60) * 1e-7):
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_components(matrix, 32)
        want = np.sort(values[values > 1e-9 * values.sum()])[::-1][:32]
        assert np.allclose(found, want, rtol=1e-7, atol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * np.linalg.norm(matrix)
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 3
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(500, data[0].tolist(), 1), (501, [0.5, -0.001], 1), (501, [], 1)]
    odd = [(600, None, 1), (601, [float("nan")] * 12, 1), (602, [1.0, None], 1), (603, [float("inf")], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(4)
    x = np.array([np.pad(np.array(v, np.float32).astype(float), (0, 12 - len(v))) for _, v, _ in rows])
    x = np.floor(64 * x).astype(np.int64) + 1000000
    n, total = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - total / n) @ vectors / np.sqrt(values)
    found = whitening.whiten(table, 5).toPandas().sort_values(["vec_id", "component", "whitened"])
    assert len(found) == 5 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    single = found[found["vec_id"] < 500]
    got = single["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(got * np.sign(got[0]), want[:400, :5] * np.sign(want[0, :5]), atol=1e-8)
    assert (single["deviation"].to_numpy()[::5] == ((n * x - total) ** 2).sum(1)[:400]).all()
    assert np.allclose(single["explained"][:5], values[:5] / values.sum(), rtol=1e-9)


def test_tables_without_content(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert copies.exact_copies(docs).count() == phrases.collocations(docs).count() == 0
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(vectors.limit(0)).count() == whitening.whiten(vectors).count() == 0
    far = spark.createDataFrame([(1, [1e30]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitening.whiten(far).collect()] == [None, None]
