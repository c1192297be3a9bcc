"""Churn by cohort and satisfaction, reasons of a score, and a curved boundary."""

import math

import numpy as np
import pytest
from churnlake.plans import features, inputs, modeling, segments
from churnlake.sources import extract


def test_cohorts_match_their_users(spark, small_dir):
    rows = segments.churn_by_cohort(spark, small_dir).toPandas()
    labels = inputs.labels(spark, small_dir).toPandas()
    cohorts = extract.subscription_cohorts(inputs.transactions(spark, small_dir)).select("msno", "cohort").toPandas().merge(labels, on="msno")
    matrix = features.feature_matrix(spark, small_dir).drop("is_churn").toPandas()
    assert set(rows["cohort"]) == set(cohorts["cohort"]) and len(rows) == 23 * rows["cohort"].nunique()
    for cohort, own in cohorts.groupby("cohort"):
        known = own.merge(matrix, on="msno")
        for r in rows[rows["cohort"] == cohort].itertuples():
            assert (r.users, r.churners, r.n) == (len(own), own["is_churn"].sum(), known[r.feature].count())
            assert r.mean_value == pytest.approx(known[r.feature].astype(float).mean(), nan_ok=True)


def test_satisfaction_counts_the_same_users_twice(spark, small_dir):
    rows = segments.satisfaction_by_class(spark, small_dir).toPandas()
    assert np.allclose(rows.groupby(["nth", "is_churn"])["share"].sum(), 1)
    totals = rows.groupby(["is_churn", "nth"])["users"].sum().unstack()
    assert (totals[1] == totals[2]).all()
    assert rows.groupby("nth")["category"].nunique().min() > 1


def test_reasons_add_up_to_the_score(spark, small_dir):
    rows = modeling.risk_reasons(spark, small_dir).toPandas()
    scores = modeling.score_churn_risk(spark, small_dir).toPandas().set_index("msno")["churn_probability"]
    users = rows.groupby("msno").agg({"contribution": "sum", "base": "first", "raw_score": "first", "feature": "nunique"})
    assert set(users.index) == set(scores.index) and (users["feature"] == len(modeling.FEATURES)).all()
    assert np.allclose(users["contribution"] + users["base"], users["raw_score"], atol=1e-9)
    assert np.allclose(1 / (1 + np.exp(-2 * users["raw_score"])), scores[users.index], atol=1e-9)
