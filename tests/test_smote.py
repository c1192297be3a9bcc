"""SMOTE neighbour search and oversampling against brute force on small made-up points."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlake.operators import smote


def _points(spark, vectors):
    rows = [(f"u{i:04d}", [float(a) for a in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "msno string, features array<double>")


def _brute_neighbours(vectors, k):
    """k nearest other rows of each distinct vector, as sorted tuples of squared distances."""
    out = {}
    for i, v in enumerate(vectors):
        d = sorted(sum((a - b) ** 2 for a, b in zip(v, w)) for j, w in enumerate(vectors) if j != i)
        out[tuple(v)] = d[:k]
    return out


def test_single_cell_neighbours_equal_brute_force_with_copies(spark):
    rnd = random.Random(3)
    base = [[rnd.random(), rnd.random(), rnd.random()] for _ in range(40)]
    vectors = base + [base[0]] * 3 + [base[5]]  # repeated vectors: copies at distance 0
    got = smote.nearest_minority_neighbours(_points(spark, vectors), k=5, cell_size=1000).collect()
    want = _brute_neighbours(vectors, 5)
    assert len(got) == len(want)
    for r in got:
        v = np.array(r["features"])
        dists = sorted(float(((np.array(n) - v) ** 2).sum()) for n in r["neighbours"])
        assert dists == pytest.approx(want[tuple(r["features"])])


def test_hot_vector_is_searched_once_and_lists_its_copies(spark):
    rnd = random.Random(5)
    hot = [0.5, 0.5]
    vectors = [hot] * 700 + [[rnd.random(), rnd.random()] for _ in range(60)]
    got = {tuple(r["features"]): r["neighbours"] for r in
           smote.nearest_minority_neighbours(_points(spark, vectors), k=4, cell_size=16).collect()}
    assert len(got) == 61
    assert got[(0.5, 0.5)] == [hot] * 4
    assert all(len(nb) == 4 for nb in got.values())


def test_cells_left_hot_are_cut_into_bounded_chunks(spark):
    rnd = random.Random(11)
    vectors = [[rnd.gauss(0, 1), rnd.gauss(0, 1)] for _ in range(300)]
    nb = smote.nearest_minority_neighbours(_points(spark, vectors), k=3, cell_size=8,
                                           max_cell_factor=1, levels=1).collect()
    known = {tuple(v) for v in vectors}
    assert sorted(tuple(r["features"]) for r in nb) == sorted(known)
    for r in nb:
        assert all(tuple(n) in known and tuple(n) != tuple(r["features"]) for n in r["neighbours"])


@pytest.mark.parametrize("levels", [0, 1])
def test_neighbours_stay_near_where_cells_are_cut(spark, levels):
    rnd = np.random.default_rng(19)
    x = np.vstack([rnd.normal(0, 1, (400, 3)), rnd.normal(0, 0.01, (200, 3))])
    got = smote.nearest_minority_neighbours(_points(spark, x), k=5, cell_size=60, max_cell_factor=1, levels=levels).collect()
    outside = 0
    for r in got:
        reach = np.sort(((x - np.array(r["features"])) ** 2).sum(1))[15]
        outside += sum(((np.array(n) - np.array(r["features"])) ** 2).sum() > reach + 1e-12 for n in r["neighbours"])
    assert len(got) == 600 and sum(len(r["neighbours"]) for r in got) == 3000
    assert outside == 0


def test_smote_reaches_parity_with_points_on_minority_segments(spark):
    rnd = random.Random(17)
    minority = [[float(rnd.randint(0, 9)), rnd.random()] for _ in range(30)]
    majority = [[rnd.random() * 10, rnd.random()] for _ in range(95)]
    rows = [(f"p{i}", 1, v) for i, v in enumerate(minority)] + [(f"n{i}", 0, v) for i, v in enumerate(majority)]
    train = spark.createDataFrame(rows, "msno string, is_churn int, features array<double>")
    out = smote.smote(train, k=5, seed=13).collect()
    synth = [r for r in out if r["is_synthetic"]]
    assert sum(r["is_churn"] == 1 for r in out) == sum(r["is_churn"] == 0 for r in out) == 95
    assert len(synth) == 65 and all(r["msno"] is None and r["is_churn"] == 1 for r in synth)
    pts = [np.array(v) for v in minority]
    for r in synth:
        s = np.array(r["features"])
        on_segment = False
        for x in pts:
            for y in pts:
                d = y - x
                u = float(d @ (s - x) / (d @ d)) if d @ d > 0 else 0.0
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * d, s, atol=1e-9):
                    on_segment = True
                    break
            if on_segment:
                break
        assert on_segment


def test_cells_are_searched_in_tasks_of_their_own(spark):
    rnd = np.random.default_rng(23)
    found = smote.nearest_minority_neighbours(_points(spark, rnd.normal(0, 1, (300, 3))), k=3, cell_size=50)
    assert found.count() == 300
    assert found.rdd.getNumPartitions() > 1


def test_neighbours_are_exact_far_from_the_origin(spark):
    rnd = np.random.default_rng(29)
    x = 1e7 + rnd.integers(0, 3, (60, 4)) * 1e-3 + np.arange(60)[:, None] * 1e-4
    got = smote.nearest_minority_neighbours(_points(spark, x), k=4, cell_size=1000).collect()
    want = _brute_neighbours(x.tolist(), 4)
    assert {tuple(r["features"]): sorted(((np.array(n) - r["features"]) ** 2).sum() for n in r["neighbours"]) for r in got} == \
        {v: pytest.approx(d) for v, d in want.items()}
