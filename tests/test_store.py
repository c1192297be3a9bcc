"""Stored tables and models are found by later sessions and never mixed up."""

import os
import shutil

import pytest

from churnlake.plans import features, inputs, modeling
from churnlake.sources import ingest, store

TABLES = [*store.RAW_TABLES, "scoring_users"]


@pytest.fixture
def own_dir(tiny_dir, tmp_path):
    for name in TABLES:
        shutil.copyfile(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def later_session(spark):
    """What a new session changes: Spark names a new checkpoint folder beside the old one."""
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(os.path.dirname(before))
    assert spark.sparkContext.getCheckpointDir() != before


def test_later_sessions_read_tables_and_model(spark, own_dir, monkeypatch):
    quality = modeling.train_churn_classifier(spark, own_dir, "decision_tree", rebalance="none").collect()
    matrix = sorted(map(tuple, features.feature_matrix(spark, own_dir).collect()), key=str)
    later_session(spark)
    monkeypatch.setattr(features, "user_features", None)
    monkeypatch.setattr(modeling.modeling, "train_and_evaluate", None)
    monkeypatch.setattr(store, "stored", lambda spark, path, build: spark.read.parquet(path))
    assert sorted(map(tuple, features.feature_matrix(spark, own_dir).collect()), key=str) == matrix
    assert modeling.train_churn_classifier(spark, own_dir, "decision_tree", rebalance="none").collect() == quality


def test_changed_input_gives_new_tables(spark, own_dir):
    before = inputs.transactions(spark, own_dir)
    count, logs = before.count(), store.location(spark, "clean_user_logs", own_dir, ("user_logs",))
    half = spark.read.parquet(f"{own_dir}/transactions.parquet").filter("txn_id % 2 = 0").toPandas()
    half.to_parquet(f"{own_dir}/transactions.parquet", index=False)
    assert 0 < inputs.transactions(spark, own_dir).count() < count == before.count()
    assert store.location(spark, "clean_user_logs", own_dir, ("user_logs",)) == logs


def test_rejected_rows_are_stored_with_their_reason(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for name in store.RAW_TABLES:
        raw = ingest.read_raw(spark, odd, name).distinct().count()
        clean, rejected = ingest.ingested(spark, odd, name), ingest.quarantined(spark, odd, name)
        assert clean.count() + rejected.count() == raw
        assert rejected.filter("reason is null").count() == 0


def test_scores_and_unscored_users_are_written(spark, own_dir, tmp_path):
    out = str(tmp_path / "out")
    scores = modeling.score_churn_risk(spark, own_dir, out_dir=out)
    unscored = spark.read.parquet(f"{out}/unscored")
    users = spark.read.parquet(f"{own_dir}/scoring_users.parquet").distinct().count()
    assert scores.count() + unscored.count() == users
    assert [r.risk_rank for r in scores.orderBy("risk_rank").collect()] == list(range(1, scores.count() + 1))


def test_refresh_builds_only_what_changed(spark, own_dir):
    built = lambda: {r.stage for r in modeling.refresh_stored_tables(spark, own_dir).collect() if not r.reused}
    assert built() == {*store.RAW_TABLES, "feature_matrix", "churn_model"}
    later_session(spark)
    assert built() == set()
    members = spark.read.parquet(f"{own_dir}/members.parquet").toPandas()
    members["city"] = members["city"].clip(upper=1)
    members.to_parquet(f"{own_dir}/members.parquet", index=False)
    assert built() == {"members", "feature_matrix", "churn_model"}
