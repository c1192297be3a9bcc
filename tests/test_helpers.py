"""Exact quantiles, seeded selection, global ranks and per-day lags at odd sizes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlake.functions.quantiles import exact_quantile_table, exact_quantiles_by_group, exact_quantiles
from churnlake.functions.ranking import global_rank, lowest_per_group, seeded_uniform
from churnlake.operators import periods, sampling


@pytest.mark.parametrize("distinct_limit", [10_000_000, 0])
def test_exact_quantiles_both_strategies(spark, distinct_limit):
    rng = random.Random(5)
    vals = [rng.gauss(0, 10) for _ in range(3000)] + [5.0] * 200 + [None] * 7
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, distinct_limit=distinct_limit, collect_limit=500, accuracy=200)
    want = np.quantile(np.array([v for v in vals if v is not None]), probs)
    assert np.allclose(got, want)


def test_exact_quantile_table_handles_empty(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a double, b double")
    q = exact_quantile_table(df, ["a", "b"], [0.5])
    assert q == {"a": [None], "b": [2.0]}


def test_lowest_per_group_is_exact(spark):
    rows = [(f"id{i}", i % 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, g int").withColumn("u", seeded_uniform("k", 9))
    take = {0: 17, 1: 1000, 2: 0}
    flagged = lowest_per_group(df, "u", "k", "g", take)
    got = {r["g"]: r["n"] for r in flagged.filter("taken").groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert got == {0: 17, 1: 1000}
    w = Window.partitionBy("g").orderBy("u", "k")
    brute = df.withColumn("r", F.row_number().over(w))
    want = {r["k"] for r in brute.collect() if r["r"] <= take[r["g"]]}
    assert {r["k"] for r in flagged.filter("taken").collect()} == want


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(f"id{i}", float(i % 37)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, s double").repartition(5)
    ranked = global_rank(df, [F.col("s").desc(), F.col("k").asc()]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 2001))
    assert [(r["s"], r["k"]) for r in by_rank] == sorted([(s, k) for k, s in rows], key=lambda t: (-t[0], t[1]))


def test_stratified_split_counts_and_stability(spark):
    rows = [(f"m{i}", 1 if i % 7 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "msno string, is_churn int")
    split = sampling.stratified_split(df, 0.2, 13)
    counts = {(r["is_churn"], r["split"]): r["n"] for r in
              split.groupBy("is_churn", "split").agg(F.count("*").alias("n")).collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    assert counts[(1, "test")] == round(0.2 * n1)
    assert counts[(0, "test")] == round(0.2 * (3000 - n1))
    again = sampling.stratified_split(df, 0.2, 13)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_undersample_parity(spark):
    rows = [(f"m{i}", 1 if i % 5 == 0 else 0) for i in range(1000)]
    out = sampling.undersample_majority(spark.createDataFrame(rows, "msno string, is_churn int"), 3)
    counts = {r["is_churn"]: r["n"] for r in out.groupBy("is_churn").agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 200, 1: 200}


def test_lag_by_day_equals_plain_lag(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        u = f"u{rng.randint(0, 4)}"
        rows.append((i, u, rng.randint(0, 40), rng.randint(0, 90)))
    df = spark.createDataFrame(rows, "id long, u string, day int, v int")
    got = periods.lag_by_day(df, "u", "day", ["v", "id"], "v", "prev")
    w = Window.partitionBy("u").orderBy("day", "v", "id")
    want = df.withColumn("prev", F.lag("v").over(w))
    assert sorted(map(tuple, got.select("id", "prev").collect())) == \
        sorted(map(tuple, want.select("id", "prev").collect()))


def test_csv_round_trip_keeps_values_nulls_and_awkward_text(spark, tmp_path):
    from churnlake.sources import files
    rows = [("u1", 1, 0.1, "plain"), ("u2", None, -2.5e-7, 'has "quotes", and a comma'),
            ("u3", 3, None, ""), ("u4", 4, 1e300, None), ("u5", 5, 2.0, "line\nbreak")]
    df = spark.createDataFrame(rows, "msno string, n int, x double, note string").repartition(3)
    path = str(tmp_path / "out")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    # Empty text and null share the empty field, so "" comes back as null.
    want = df.withColumn("note", F.when(F.col("note") != "", F.col("note")))
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_csv_read_drops_exported_index_column(spark, tmp_path):
    from churnlake.sources import files
    path = tmp_path / "indexed"
    path.mkdir()
    (path / "part-0.csv").write_text("idx,msno,n\n0,u1,7\n1,u2,\n")
    df = files.read_csv(spark, str(path), spark.createDataFrame([], "msno string, n int").schema, "idx")
    assert df.columns == ["msno", "n"] and sorted(df.collect()) == [("u1", 7), ("u2", None)]


def test_rank_within_groups_splits_a_hot_group_and_matches_a_window(spark):
    from churnlake.functions.ranking import rank_within_groups
    rnd = random.Random(23)
    # One hot group holds most rows; the others are small, with odd keys (None) included.
    rows = [("hot", 1, i) for i in range(3000)]
    rows += [(rnd.choice(["a", "b", None]), rnd.randint(1, 3), 10_000 + i) for i in range(400)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, d int, t int").repartition(5)
    got = rank_within_groups(df, ["k", "d"], ["t"], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k", "d").orderBy("t")))
    assert got.count() == df.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_path_exists_uses_the_cluster_file_system(spark, tmp_path):
    from churnlake.session import path_exists
    (tmp_path / "present").write_text("x")
    assert path_exists(spark, str(tmp_path / "present"))
    assert path_exists(spark, "file://" + str(tmp_path / "present"))
    assert not path_exists(spark, str(tmp_path / "absent"))


def test_quantiles_of_many_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(f"g{min(i % 40, 9)}", None if i % 50 == 0 else float(rng.integers(0, 30) if i % 2 else rng.normal())) for i in range(3000)] + [("one", 4.0)]
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.quantiles for r in exact_quantiles_by_group(df, ["g"], "v", probs).collect()}
    for name in {g for g, _ in rows}:
        assert np.allclose(got[name], np.quantile([v for g, v in rows if g == name and v is not None], probs))
