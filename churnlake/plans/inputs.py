"""Shared inputs of the named jobs, built from the raw tables in ``data_dir``.

These are the stages many jobs start from: the ingested tables, cleaned
transactions, the log-cleaning stages and the label month.  Keeping them in
one place keeps every job's definition of "cleaned" identical.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from churnlake.operators import cleaning
from churnlake.sources import ingest, store

MAIN_LABEL_MONTH = 201703


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingested_transactions(spark, data_dir)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingested_members(spark, data_dir)


def user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingested_user_logs(spark, data_dir)


def labels(spark: SparkSession, data_dir: str, month: int = MAIN_LABEL_MONTH) -> DataFrame:
    return ingest.labels_for_month(spark, data_dir, month)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.stored(spark, store.location(spark, "deduplicated_transactions", data_dir, ("transactions",)),
                        lambda: cleaning.clean_transactions(transactions(spark, data_dir)))


def valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_invalid_logs(user_logs(spark, data_dir))


def _fence(spark: SparkSession, data_dir: str, find: Callable[[DataFrame], cleaning.Bounds], **params) -> Column:
    """Whether a valid log lies within bounds that are found once for each state of the logs."""
    logs = valid_logs(spark, data_dir)
    bounds = store.stored(
        spark, store.location(spark, "log_bounds", data_dir, ("user_logs",), **params),
        lambda: spark.createDataFrame([(i, *b) for i, b in enumerate(find(logs))], "step int, name string, low double, high double"))
    return cleaning.within([(r.name, r.low, r.high) for r in bounds.orderBy("step").collect()])


def iqr_rule(spark: SparkSession, data_dir: str, k: float = 1.5) -> Column:
    """Whether a row of the logs is among ``iqr_logs``."""
    return cleaning.is_valid_log() & _fence(spark, data_dir, lambda logs: cleaning.iqr_bounds(logs, k), rule="iqr", k=k)


def iqr_logs(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    return user_logs(spark, data_dir).filter(iqr_rule(spark, data_dir, k))


def std_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_logs(spark, data_dir).filter(_fence(spark, data_dir, cleaning.std_bounds, rule="std"))


def log_stage(spark: SparkSession, data_dir: str, stage: str = "raw") -> DataFrame:
    """Log rows at one cleaning stage: 'raw', 'invalid_removed' or 'iqr'."""
    if stage == "raw":
        return user_logs(spark, data_dir)
    if stage == "invalid_removed":
        return valid_logs(spark, data_dir)
    if stage == "iqr":
        return iqr_logs(spark, data_dir)
    raise ValueError(f"unknown log stage {stage!r}")


# DuckDB statements of the shared inputs, used to state several jobs' results
# in plain SQL over the raw tables (views named after the tables).
INGESTED_TRANSACTIONS_SQL = """
ingested_transactions AS (
  SELECT txn_id, msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
         is_auto_renew,
         CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS transaction_date,
         CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS membership_expire_date,
         is_cancel
  FROM (SELECT DISTINCT * FROM transactions)
  WHERE txn_id IS NOT NULL AND msno IS NOT NULL AND payment_method_id IS NOT NULL
    AND payment_plan_days IS NOT NULL AND plan_list_price IS NOT NULL AND actual_amount_paid IS NOT NULL
    AND is_auto_renew IS NOT NULL AND is_cancel IS NOT NULL
    AND try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND length(CAST(transaction_date AS VARCHAR)) = 8 AND length(CAST(membership_expire_date AS VARCHAR)) = 8)"""

INGESTED_USER_LOGS_SQL = """
ingested_user_logs AS (
  SELECT msno, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         num_25, num_50, num_75, num_985, num_100, num_unq, total_secs, ingested_at
  FROM (SELECT DISTINCT * FROM user_logs)
  WHERE msno IS NOT NULL AND num_25 IS NOT NULL AND num_50 IS NOT NULL AND num_75 IS NOT NULL
    AND num_985 IS NOT NULL AND num_100 IS NOT NULL AND num_unq IS NOT NULL AND total_secs IS NOT NULL
    AND ingested_at IS NOT NULL AND length(CAST(date AS VARCHAR)) = 8
    AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL)"""

INGESTED_MEMBERS_SQL = """
valid_members AS (
  SELECT msno, city, bd, gender, registered_via,
         CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) AS registration_init_time
  FROM (SELECT DISTINCT * FROM members)
  WHERE msno IS NOT NULL AND city IS NOT NULL AND bd IS NOT NULL AND registered_via IS NOT NULL
    AND length(CAST(registration_init_time AS VARCHAR)) = 8
    AND try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') IS NOT NULL),
ingested_members AS (
  SELECT * FROM valid_members WHERE msno IN (SELECT msno FROM valid_members GROUP BY msno HAVING count(*) = 1))"""

INGESTED_LABELS_SQL = """
ingested_labels AS (
  SELECT msno, label_month, min(is_churn) AS is_churn
  FROM (SELECT DISTINCT * FROM churn_labels)
  WHERE msno IS NOT NULL AND label_month IS NOT NULL
  GROUP BY msno, label_month
  HAVING count(*) FILTER (WHERE is_churn IS NULL OR is_churn NOT IN (0, 1)) = 0
     AND min(is_churn) = max(is_churn)
     AND label_month BETWEEN 100001 AND 999912 AND label_month % 100 BETWEEN 1 AND 12)"""


def with_inputs(*ctes: str, body: str) -> str:
    """A complete statement: the named input CTEs followed by a final query."""
    return "WITH " + ",".join(ctes) + "\n" + body
