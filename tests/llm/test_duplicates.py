"""Near duplicates, repeated passages and similar vectors against brute force on small tables."""

import hashlib
import random

import numpy as np
import pytest

from churnlake.llm import neighbours, substrings, topk, vectors


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a template with few to many words changed, shared passages, copies and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    template, passage = [word() for _ in range(90)], [word() for _ in range(40)]
    rows = []
    for i in range(60):
        words = template.copy()
        for at in rng.sample(range(90), i % 7):
            words[at] = word()
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join([word() for _ in range(60)] + passage + [word() for _ in range(i)])) for i in range(30)]
    rows += [(200, None), (201, ""), (202, "One two"), (203, "one  TWO"), (204, "one two three"), (205, " ".join(passage * 3)),
             (206, "same " * 50), (0, rows[0][1]), (207, " ".join(template).upper())]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, chunk int").repartition(5)


def components(n, linked):
    label = list(range(n))
    for a, b in linked:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("block", [256, 8])
def test_near_duplicates_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rows = docs.collect()
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(len(rows), linked)
    least = {x: min(r.doc_id for r, y in zip(rows, label) if y == x) for x in set(label)}
    want = sorted((r.doc_id, len(s), least[x]) for r, s, x in zip(rows, sets, label))
    assert sorted(map(tuple, neighbours.similar_documents(docs).collect())) == want
    assert len(set(label)) < len(rows) - 25  # the case has links to find


def test_boilerplate_stays_out_of_large_groups(spark, monkeypatch):
    """3,000 made-up texts under one licence text; every tenth has a near copy."""
    rng, most, compare = random.Random(8), [], neighbours._link_blocks
    word = lambda: "".join(rng.choices("abcdefgh", k=6))

    def counted(members, *args):
        most.append(members.groupBy("leader", "block").count().agg({"count": "max"}).first()[0] or 0)
        return compare(members, *args)

    monkeypatch.setattr(neighbours, "_link_blocks", counted)
    licence, rows = " ".join(word() for _ in range(60)), []
    for i in range(3000):
        own = [word() for _ in range(40)]
        rows.append((i, " ".join([licence, *own])))
        if i % 10 == 0:
            rows.append((10_000 + i, " ".join([licence, *own[:-1], word()])))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r.doc_id: r.component_id for r in neighbours.similar_documents(table).collect()}
    assert found == {i: i % 10_000 for i, _ in rows}
    assert max(most) < 3 * neighbours.BLOCK


def test_repeated_passages_match_brute_force(docs):
    seen, want = set(), []
    for r in sorted(docs.dropDuplicates(["doc_id"]).collect()):
        words = (r.text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            phrase = tuple(words[i:i + 20])
            if phrase in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(phrase)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want.append((r.doc_id, len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, substrings.removal_digests(docs.dropDuplicates(["doc_id"])).collect())) == want


def test_spans_repeat_their_source(docs):
    docs = docs.dropDuplicates(["doc_id"])
    words = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    gone = {i: set() for i in words}
    spans = substrings.repeated_spans(docs).collect()
    for r in spans:
        own, source = words[r.doc_id][r.start:r.start + r.n_words], words[r.source_id][r.source_start:r.source_start + r.n_words]
        assert own == source and len(own) == r.n_words >= 20
        assert (r.source_id, r.source_start) < (r.doc_id, r.start)
        gone[r.doc_id].update(range(r.start, r.start + r.n_words))
    assert {r.doc_id: r.n_removed for r in substrings.removal_digests(docs).collect()} == {i: len(x) for i, x in gone.items()}
    assert max(r.n_words for r in spans) >= 40  # a shared passage is one factor


def test_cut_texts_keep_all_columns(docs):
    left = substrings.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert {r.text for r in left.filter("doc_id in (202, 203)").collect()} == {"One two", "one  TWO"}


@pytest.fixture(scope="module")
def embeddings(spark):
    """Made-up vectors: noisy and exact copies within and across labels, and rows that take no part."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(120, 32))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(200 + i, (base[i % 20] + rng.normal(size=32) * 0.22).tolist(), i % 20 % 3) for i in range(150)]
    rows += [(400 + i, base[0].tolist(), 0) for i in range(30)] + [(450, base[0].tolist(), 1), (451, base[0].tolist(), None)]
    rows += [(460, None, 0), (461, [0.0] * 32, 0), (462, [float("nan")] * 32, 0), (463, [1.0, None], 0), (464, [1.0, 2.0], 0),
             (465, [], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(rows, labelled):
    return [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
            and (not labelled or (r.label is not None and any(r.embedding)))]


def test_similar_vectors_match_brute_force(embeddings):
    rows = usable(embeddings.collect(), True)
    found = {r.vec_id: r for r in vectors.similar_vectors(embeddings).collect()}
    assert len(found) == embeddings.count()
    pairs = []
    for a in range(len(rows)):
        for b in range(a):
            x, y = (np.array(r.embedding, float) for r in (rows[a], rows[b]))
            if rows[a].label == rows[b].label and len(x) == len(y) and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y):
                pairs.append((a, b))
    links = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    got = np.array([found[r.vec_id].n_links for r in rows])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum() > 500
    for r in embeddings.collect():
        if r not in rows:
            assert tuple(found[r.vec_id]) == (r.vec_id, 0, r.vec_id, True)


def test_links_count_for_both_ends(spark):
    rng = np.random.default_rng(5)
    base, way = rng.normal(size=(40, 64)), rng.normal(size=(2, 64))  # made-up copies that differ along two directions only
    data = [b + way.T @ rng.normal(size=2) * 0.2 for b in base for _ in range(25)]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    x = np.array(data) / np.linalg.norm(data, axis=1, keepdims=True)
    want = (x @ x.T >= 0.93).sum(1) - 1
    got = np.array([r.n_links for r in vectors.similar_vectors(rows).orderBy("vec_id").collect()])
    assert got.sum() % 2 == 0 and (got <= want).all() and got.sum() >= 0.97 * want.sum() > 5000


def test_top_products_match_brute_force(embeddings, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET", 40)
    monkeypatch.setattr(topk, "SHELVES", 5)
    rows = usable(embeddings.collect(), False)
    whole = {r.vec_id: np.floor(256 * np.pad(np.array(r.embedding, float), (0, 32 - len(r.embedding)))).astype(int) for r in rows}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = topk.top_products(embeddings, embeddings.filter("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert neighbours.similar_documents(texts).count() == substrings.removal_digests(texts).count() == 0
    assert vectors.similar_vectors(none).count() == topk.top_products(none, none, 5).count() == 0


def test_search_sends_one_bucket_to_the_driver(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET", 256)
    rows = spark.range(4096).selectExpr("id as vec_id", "transform(sequence(0, 127), i -> cast(rand(7) as float)) as embedding")
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    conf.set("spark.driver.maxResultSize", "2m")  # all buckets take 4 MB
    try:
        found = topk.top_products(rows, rows.filter("vec_id % 512 = 0"), 5)
        assert found.count() == 40
    finally:
        conf.set("spark.driver.maxResultSize", before)
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
