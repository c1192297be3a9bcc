"""Operators on small hand-made rows, including edge and odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlake.operators import activity, cleaning, features, metrics, periods
from churnlake.plans.modeling import chi2_scores

D = dt.date


def _members(spark, bds):
    rows = [(f"u{i}", 1, bd, None, 4, D(2015, 1, 1)) for i, bd in enumerate(bds)]
    return spark.createDataFrame(
        rows, "msno string, city int, bd int, gender string, registered_via int, registration_init_time date")


def test_age_versions_and_bands(spark):
    bds = [-5, 15, 16, 24, 25, 26, 27, 64, 65, 120]
    m = _members(spark, bds)
    ages = {r["msno"]: (r["age_v1"], r["age_v2"]) for r in features.feat_age(m).collect()}
    assert [ages[f"u{i}"] for i in range(len(bds))] == [
        (0, -1), (15, 15), (16, 16), (24, 24), (25, 25), (26, 26), (27, 27), (64, 64), (65, -1), (100, -1)]
    cats = {r["msno"]: (r["v1_band10"], r["v1_band5"], r["v1_young"]) for r in features.feat_age_category(m).collect()}
    assert [cats[f"u{i}"] for i in range(len(bds))] == [
        (5, 10, -1), (5, 10, -1), (0, 0, 1), (0, 1, 1), (0, 1, 1), (0, 2, 1), (1, 2, 1), (4, 9, 1),
        (5, 10, -1), (5, 10, -1)]


def test_gender_codes_only_exact_spellings(spark):
    df = spark.createDataFrame([("a", "male"), ("b", "female"), ("c", None), ("d", "Male"), ("e", " female")],
                               "msno string, gender string")
    got = {r["msno"]: r["gender_code"] for r in features.feat_gender(df).collect()}
    assert got == {"a": 1, "b": 2, "c": 0, "d": 0, "e": 0}


@pytest.mark.parametrize("days,months", [(14, 0), (15, 0), (45, 2), (74, 2), (75, 2), (76, 3), (-15, 0), (-46, 2)])
def test_delay_rounds_half_to_even(spark, days, months):
    reg = D(2016, 1, 1)
    m = spark.createDataFrame([("u", reg)], "msno string, registration_init_time date")
    first = spark.createDataFrame([("u", reg + dt.timedelta(days=days))], "msno string, first_txn date")
    assert features.delay_from_first(m, first).first()["delay_months"] == months


@pytest.mark.parametrize("days,months", [(29, 0), (30, 1), (59, 1), (60, 2)])
def test_duration_truncates(spark, days, months):
    start = D(2016, 1, 1)
    txn = spark.createDataFrame(
        [(1, "u", 1, 30, 100, 100, 0, start, start + dt.timedelta(days=days), 0)],
        "txn_id long, msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
        "actual_amount_paid int, is_auto_renew int, transaction_date date, membership_expire_date date, is_cancel int")
    assert features.transaction_features(txn).first()["duration_months"] == months


def _logs(spark, rows):
    return spark.createDataFrame(
        [(u, d, 1, 1, 1, 1, 1, 1, float(s), dt.datetime(2017, 1, 1) + dt.timedelta(seconds=i))
         for i, (u, d, s) in enumerate(rows)],
        "msno string, date date, num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, num_unq int, "
        "total_secs double, ingested_at timestamp")


@pytest.mark.parametrize("gap,cat", [(0, 0), (7, 0), (8, 1), (15, 1), (16, 2), (30, 2), (31, 3), (120, 3),
                                     (121, 4), (365, 4), (366, 5)])
def test_gap_category_left_closed(spark, gap, cat):
    base = D(2016, 1, 1)
    logs = _logs(spark, [("u", base, 1), ("u", base + dt.timedelta(days=gap), 1)])
    row = activity.long_gap(logs).first()
    assert (row["max_gap"], row["gap_category"]) == (gap, cat)


def test_longest_streak_counts_rows(spark):
    b = D(2016, 1, 1)
    day = lambda n: b + dt.timedelta(days=n)
    logs = _logs(spark, [("a", day(1), 1), ("a", day(2), 1), ("a", day(3), 1), ("a", day(5), 1), ("a", day(6), 1),
                         ("b", day(1), 1), ("b", day(1), 2), ("b", day(2), 1), ("c", day(9), 1)])
    got = {r["msno"]: r["max_streak"] for r in activity.longest_streak(logs).collect()}
    assert got == {"a": 3, "b": 3, "c": 1}


def test_satisfaction_uses_second_and_last_rows(spark):
    b = D(2016, 1, 1)
    day = lambda n: b + dt.timedelta(days=n)
    logs = _logs(spark, [("a", day(1), 100), ("a", day(2), 40), ("a", day(3), 60),
                         ("b", day(1), 100),
                         ("c", day(1), 100), ("c", day(2), 0),
                         ("d", day(1), 5), ("d", day(2), 7),
                         ("e", day(1), 1), ("e", day(2), 1), ("e", day(3), 100)])
    got = {r["msno"]: (r["satis"], r["category"]) for r in activity.user_satisfaction(logs).collect()}
    assert got["a"][0] == pytest.approx(0.4) and got["a"][1] == "Neutral"
    assert got["b"] == (0.0, "Neutral")
    assert got["c"] == (None, None)
    assert got["d"] == (0.0, "Neutral")
    assert got["e"][0] == pytest.approx(2 * 99 / 101) and got["e"][1] == "Very Satisfied"


TXN_SCHEMA = ("txn_id long, msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
              "actual_amount_paid int, is_auto_renew int, transaction_date date, membership_expire_date date, "
              "is_cancel int")


def test_subscribe_period_with_cancel(spark):
    rows = [(1, "u", 1, 30, 1, 1, 0, D(2017, 1, 1), D(2017, 1, 31), 0),
            (2, "u", 1, 30, 1, 1, 0, D(2017, 1, 10), D(2017, 1, 11), 1),
            (3, "u", 1, 30, 1, 1, 0, D(2017, 2, 1), D(2017, 3, 3), 0),
            (4, "v", 1, 30, 1, 1, 0, D(2017, 1, 5), D(2017, 1, 6), 1),
            # Same-day rows order by expire, then txn_id.
            (5, "w", 1, 30, 1, 1, 0, D(2017, 1, 5), D(2017, 2, 5), 0),
            (6, "w", 1, 30, 1, 1, 0, D(2017, 1, 5), D(2017, 1, 20), 1)]
    out = {r["txn_id"]: r["periods"] for r in periods.subscribe_period(spark.createDataFrame(rows, TXN_SCHEMA)).collect()}
    assert out == {1: 30, 2: -20, 3: 30, 4: None, 5: 31, 6: None}


def test_clean_transactions_duplicate_masks(spark):
    day = D(2017, 1, 1)
    exp = D(2017, 1, 31)
    rows = [(1, "u", 1, 30, 100, 100, 1, day, exp, 0),
            (2, "u", 2, 30, 100, 90, 1, day, exp, 0),
            (3, "u", 1, 30, 100, 100, 1, day, D(2017, 1, 20), 1),
            (4, "u", 1, 30, 100, 100, 1, day, D(2017, 1, 21), 1),
            (5, "v", 1, 30, 100, 100, 1, day, day, 0),
            (6, "w", 1, 30, 100, 100, 1, day, D(2019, 1, 1), 0)]
    kept = sorted(r["txn_id"] for r in cleaning.clean_transactions(spark.createDataFrame(rows, TXN_SCHEMA)).collect())
    assert kept == [1, 3]


def test_churn_label_cases(spark):
    # Three users as in the churn definition: late renewal, renewal within 30 days after a
    # cancel, and an outcome not yet visible.
    rows = [(1, "a", 1, 30, 1, 1, 1, D(2017, 2, 15), D(2017, 3, 15), 0),
            (2, "a", 1, 30, 1, 1, 1, D(2017, 4, 30), D(2017, 5, 30), 0),
            (3, "b", 1, 30, 1, 1, 1, D(2017, 3, 1), D(2017, 3, 31), 0),
            (4, "b", 1, 30, 1, 1, 0, D(2017, 3, 10), D(2017, 3, 16), 1),
            (5, "b", 1, 30, 1, 1, 1, D(2017, 4, 1), D(2017, 5, 1), 0),
            (6, "c", 1, 30, 1, 1, 1, D(2017, 3, 3), D(2017, 4, 2), 0),
            (7, "d", 1, 30, 1, 1, 1, D(2017, 4, 3), D(2017, 5, 2), 0)]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r["msno"]: r["is_churn"] for r in periods.churn_label(txn, "2017-03-31", "2017-04-30").collect()}
    assert got == {"a": 1, "b": 0, "c": None}


def test_chi2_score(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 1), (4.0, 1)], "x double, is_churn int")
    assert chi2_scores(df, ["x"]).first()["score"] == pytest.approx(8 / 7)


def test_binary_metrics_and_confusion(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 1], [1, 0, 0, 1, 1])), "label int, prediction int")
    r = metrics.binary_metrics(df).first()
    assert (r["n"], r["tp"], r["fp"], r["fn"], r["tn"]) == (5, 2, 1, 1, 1)
    assert r["accuracy"] == pytest.approx(0.6) and r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(2 / 3) and r["f1"] == pytest.approx(2 / 3)
    cells = {(c["actual"], c["predicted"]): c["count"] for c in metrics.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 1}
    empty = spark.createDataFrame([(0, 0)], "label int, prediction int")
    e = metrics.binary_metrics(empty).first()
    assert (e["precision"], e["recall"], e["f1"]) == (0.0, 0.0, 0.0)


def test_roc_auc_matches_pair_count(spark):
    scores = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.3, 0), (0.9, 1), (None, 1)]
    df = spark.createDataFrame(scores, "s double, y int")
    r = metrics.roc_auc(df, "s", "y").first()
    pos = [s for s, y in scores if y == 1 and s is not None]
    neg = [s for s, y in scores if y == 0 and s is not None]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert (r["n_pos"], r["n_neg"]) == (3, 3) and r["auc"] == pytest.approx(brute)


def test_roc_auc_across_many_ranges_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    # Scores on a coarse grid so ties fall inside and across value ranges.
    scores = [(rnd.randint(0, 300) / 100.0, rnd.random() < 0.3) for _ in range(2000)]
    scores += [(None, True), (1.5, None)]
    df = spark.createDataFrame([(s, None if y is None else int(y)) for s, y in scores], "s double, y int")
    r = metrics.roc_auc(df, "s", "y", buckets=16).first()
    pos = [s for s, y in scores if y is True and s is not None]
    neg = [s for s, y in scores if y is False and s is not None]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert (r["n_pos"], r["n_neg"]) == (len(pos), len(neg)) and r["auc"] == pytest.approx(brute)


def test_roc_auc_single_class_and_empty(spark):
    one = spark.createDataFrame([(0.2, 1), (0.3, 1)], "s double, y int")
    r = metrics.roc_auc(one, "s", "y").first()
    assert (r["n_pos"], r["n_neg"], r["auc"]) == (2, 0, None)
    none = spark.createDataFrame([(None, 1)], "s double, y int")
    r = metrics.roc_auc(none, "s", "y").first()
    assert (r["n_pos"], r["n_neg"], r["auc"]) == (0, 0, None)


def test_sequential_std_filter_keeps_bounds(spark):
    rows = [(float(v),) for v in [1, 2, 3, 4, 100]]
    df = spark.createDataFrame(rows, "num_25 double")
    kept = cleaning.clean_logs_std(df, columns=["num_25"]).collect()
    vals = [1, 2, 3, 4, 100]
    m = sum(vals) / 5
    s = math.sqrt(sum((v - m) ** 2 for v in vals) / 4)
    assert sorted(r["num_25"] for r in kept) == [v for v in vals if m - 2 * s <= v <= m + 2 * s]


@pytest.mark.parametrize("method", ["iqr", "std"])
def test_log_fences_follow_each_other(spark, method):
    rng = np.random.default_rng(3)
    left = pd.DataFrame({"id": range(400), "a": rng.poisson(4, 400) ** 2, "b": rng.poisson(9, 400)})
    left["c"] = left["a"] + rng.poisson(2, 400)  # fences of c depend on what those of a removed
    logs = spark.createDataFrame(left)
    clean = cleaning.clean_logs_iqr if method == "iqr" else cleaning.clean_logs_std
    got = sorted(r["id"] for r in clean(logs, columns=["a", "b", "c"]).collect())
    for c in "abc":
        low, high = left[c].quantile([0.25, 0.75]) if method == "iqr" else [left[c].mean()] * 2
        reach = 1.5 * (high - low) if method == "iqr" else 2 * left[c].std()
        left = left[left[c].between(low - reach, high + reach)]
    assert got == list(left["id"]) and len(got) < 400
    assert clean(logs.limit(0), columns=["a"]).count() == 0


def test_daily_drops_rank(spark):
    daily = spark.createDataFrame([(D(2017, 1, 1), 10), (D(2017, 1, 2), 7), (D(2017, 1, 4), 9), (D(2017, 1, 5), 6)],
                                  "date date, rows long")
    got = [(r["date"], r["diff"], r["rank"]) for r in activity.daily_active_drops(daily).orderBy("rank").collect()]
    assert got == [(D(2017, 1, 2), -3, 1), (D(2017, 1, 5), -3, 2)]


def test_transactions_are_shuffled_once_for_cleaning(spark):
    rows = spark.createDataFrame([(1, "u", 1, 30, 100, 100, 1, D(2017, 1, 1), D(2017, 1, 31), 0)], TXN_SCHEMA)
    plan = cleaning.clean_transactions(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_total_periods_sum_subscribe_periods(spark):
    rng = np.random.default_rng(4)
    rows = [(i, f"u{rng.integers(25)}", 1, 30, 1, 1, 0, D(2017, 1, int(rng.integers(1, 6))), D(2017, 2, int(rng.integers(1, 28))),
             int(rng.random() < 0.5)) for i in range(200)] + [(999, "only a cancel", 1, 30, 1, 1, 0, D(2017, 1, 1), D(2017, 1, 2), 1)]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    want = periods.subscribe_period(txn).groupBy("msno").agg(F.sum("periods")).collect()
    assert sorted(map(tuple, periods.total_periods(txn).collect())) == sorted(map(tuple, want))


def test_log_features_equal_those_found_one_by_one(spark):
    rng = np.random.default_rng(5)
    rows = [(f"u{rng.integers(20)}", D(2016, 1, 1) + dt.timedelta(int(rng.integers(500))), *map(int, rng.integers(0, 9, 6)),
             float(rng.integers(-20, 100))) for _ in range(300)] + [("nothing clean", D(2016, 1, 31), 1, 1, 1, 1, 1, 1, -1.0)]
    logs = spark.createDataFrame(rows, "msno string, date date, num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, "
                                       "num_unq int, total_secs double")
    clean = logs.filter("total_secs >= 0")
    want = (logs.groupBy("msno").agg(F.count("*").alias("log_rows")).join(activity.long_gap(clean), "msno")
            .join(activity.user_log_group(clean), "msno").toPandas().sort_values("msno", ignore_index=True))
    found = activity.log_features(logs, F.col("total_secs") >= 0)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    pd.testing.assert_frame_equal(found.toPandas().sort_values("msno", ignore_index=True), want)
