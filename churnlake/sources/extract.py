"""Extracts: the four tables restricted to a set of users.

Used for seeded random samples of labelled users and for subscription-length
cohorts.  Each table is restricted with one join on msno (a left-semi join,
or an inner join that also attaches the cohort name so that all cohorts of a
table are written in one pass, partitioned by cohort).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.dates import months_between_rounded
from churnlake.functions.ranking import seeded_uniform

TABLES = ("members", "transactions", "user_logs", "churn_labels")

# Cohorts of subscription length in months: name -> months it holds.
COHORTS = {"m10_11": (10, 11), "m12_13": (12, 13), "m14_15": (14, 15)}


def sample_labelled_users(labels: DataFrame, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    """Each distinct labelled user drawn independently with probability ``fraction``."""
    users = labels.select("msno").filter(F.col("msno").isNotNull()).distinct()
    return users.filter(seeded_uniform("msno", seed) < F.lit(fraction))


def write_restricted(tables: dict[str, DataFrame], users: DataFrame, out_dir: str,
                     fraction: float | None = None, seed: int | None = None) -> None:
    """Write each table restricted to ``users`` under ``out_dir/<table>``.

    When the users are a seeded hash sample, the same hash predicate is
    applied to each table first, so the big tables are cut down before the
    join ever shuffles them.
    """
    for name, df in tables.items():
        if fraction is not None:
            df = df.filter(seeded_uniform("msno", seed) < F.lit(fraction))
        df.join(users.select("msno"), on="msno", how="left_semi") \
          .write.mode("overwrite").parquet(os.path.join(out_dir, name))


def subscription_cohorts(txn: DataFrame) -> DataFrame:
    """(msno, first_txn, last_expire, months, cohort) for users in a cohort."""
    per_user = txn.groupBy("msno").agg(F.min("transaction_date").alias("first_txn"),
                                       F.max("membership_expire_date").alias("last_expire"))
    months = months_between_rounded("last_expire", "first_txn")
    cohort = None
    for name, values in COHORTS.items():
        cond = months.isin(*values)
        cohort = F.when(cond, F.lit(name)) if cohort is None else cohort.when(cond, F.lit(name))
    out = per_user.select("msno", "first_txn", "last_expire", months.alias("months"), cohort.alias("cohort"))
    return out.filter(F.col("cohort").isNotNull())


def write_cohort_tables(tables: dict[str, DataFrame], cohorts: DataFrame, out_dir: str) -> None:
    """Write every table restricted to cohort users, partitioned by cohort."""
    members_of = cohorts.select("msno", "cohort")
    for name, df in tables.items():
        df.join(members_of, on="msno", how="inner") \
          .write.mode("overwrite").partitionBy("cohort").parquet(os.path.join(out_dir, name))
