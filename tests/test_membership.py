"""Membership over time on hand-made rows, and features that never see later rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnlake.operators import membership, periods
from churnlake.plans import features
from churnlake.sources import schemas, store

D = dt.date


def payments(spark, rows):
    """Made-up transactions: (user, paid on, membership ends, cancellation)."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "txn_id long, msno string, transaction_date date, membership_expire_date date, is_cancel int")


def test_monthly_churn_equals_one_label_run_per_month(spark):
    txn = payments(spark, [
        ("early", D(2016, 2, 15), D(2016, 3, 17), 0), ("early", D(2016, 3, 16), D(2016, 4, 17), 0),
        ("gone", D(2016, 1, 5), D(2016, 2, 5), 0), ("back", D(2016, 1, 5), D(2016, 2, 5), 0), ("back", D(2016, 5, 1), D(2016, 6, 1), 0),
        ("cancels", D(2016, 1, 31), D(2016, 4, 1), 0), ("cancels", D(2016, 2, 3), D(2016, 2, 3), 1),
        ("two a day", D(2016, 2, 1), D(2016, 3, 1), 0), ("two a day", D(2016, 2, 1), D(2016, 4, 1), 0)])
    got = {r.month: (r.due, r.churned, r.renewed, r.undecided) for r in membership.monthly_churn(txn).collect()}
    want = {}
    for month in (D(2016, m, 1) for m in range(2, 6)):
        labels = periods.churn_label(txn, (month - dt.timedelta(days=1)).isoformat()).filter(F.trunc("last_expire", "month") == month)
        found = [r.is_churn for r in labels.collect()]
        if found:
            want[month] = (len(found), found.count(1), found.count(0), found.count(None))
    assert got == want and got[D(2016, 3, 1)] == (1, 0, 1, 0)


def test_a_returning_user_counts_again(spark):
    txn = payments(spark, [("a", D(2016, 1, 10), D(2016, 2, 10), 0), ("a", D(2016, 4, 2), D(2016, 5, 2), 0),
                           ("b", D(2016, 1, 20), D(2016, 1, 25), 0), ("c", D(2016, 5, 3), D(2016, 6, 3), 0)])
    rows = membership.retention(txn).orderBy("join_month", "months_since").collect()
    assert [(r.join_month.month, r.months_since, r.users, r.subscribed) for r in rows] == [
        (1, 0, 2, 1), (1, 1, 2, 0), (1, 2, 2, 0), (1, 3, 2, 1)]


def test_renewal_habits(spark):
    txn = payments(spark, [
        ("early", D(2016, 1, 1), D(2016, 2, 1), 0), ("early", D(2016, 1, 30), D(2016, 3, 1), 0),
        ("late", D(2016, 1, 1), D(2016, 2, 1), 0), ("late", D(2016, 2, 11), D(2016, 3, 11), 0), ("late", D(2016, 2, 20), D(2016, 2, 20), 1),
        ("once", D(2016, 12, 31), D(2017, 1, 31), 0), ("after", D(2017, 1, 1), D(2017, 2, 1), 0)])
    got = {r.msno: (r.renewals, r.days_to_renewal, r.renewals_per_year) for r in membership.renewal_habits(txn, "2016-12-31").collect()}
    assert got == {"early": (1, -2, 1.0), "late": (1, 10, 1.0), "once": (0, None, None)}


@pytest.fixture
def own_dir(tiny_dir, tmp_path):
    for name in store.RAW_TABLES:
        shutil.copyfile(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_later_rows_change_no_earlier_snapshot(spark, own_dir):
    rows = lambda: {tuple(r) for r in features.feature_snapshots(spark, own_dir).filter("label_month = 201702").collect()}
    before = rows()
    for name, day in (("transactions", "transaction_date"), ("user_logs", "date")):
        raw = spark.read.schema(schemas.RAW[name]).parquet(f"{own_dir}/{name}.parquet")
        late = raw.filter(F.col(day) < 20170301).withColumn(day, F.lit(20170301))  # made-up rows of the day after
        late = late.withColumn("num_100", F.lit(9000)) if name == "user_logs" else late.withColumn("txn_id", -F.col("txn_id") - 1)
        both = raw.unionByName(late).coalesce(1)
        both.write.parquet(f"{own_dir}/changed_{name}")
        os.replace(next(os.path.join(own_dir, f"changed_{name}", f) for f in os.listdir(f"{own_dir}/changed_{name}") if f.endswith(".parquet")),
                   f"{own_dir}/{name}.parquet")
    assert rows() == before and len(before) > 10


def test_newest_snapshot_equals_the_matrix_without_later_rows(spark, own_dir):
    for name, day in (("transactions", "transaction_date"), ("user_logs", "date")):
        raw = spark.read.schema(schemas.RAW[name]).parquet(f"{own_dir}/{name}.parquet").filter(F.col(day) <= 20170331)
        raw.toPandas().to_parquet(f"{own_dir}/{name}.parquet", index=False, coerce_timestamps="us")
    snapshot = features.feature_snapshots(spark, own_dir).filter("label_month = 201703").drop("label_month")
    matrix = features.feature_matrix(spark, own_dir)
    assert snapshot.columns == matrix.columns and snapshot.count() == matrix.count() > 10
    assert snapshot.select("msno", "max_gap", "auto_renew_sum", "log_rows").exceptAll(
        matrix.select("msno", "max_gap", "auto_renew_sum", "log_rows")).count() == 0
