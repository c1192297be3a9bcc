"""Cleaning and ordered-row jobs over transactions and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.ranking import rank_within_groups
from churnlake.operators import cleaning, periods
from churnlake.plans import inputs
from churnlake.plans.inputs import INGESTED_TRANSACTIONS_SQL, INGESTED_USER_LOGS_SQL, with_inputs


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without double charges, repeated cancels or impossible dates."""
    return inputs.clean_transactions(spark, data_dir)


def clean_transactions_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier rule set: cancel copies on all columns, expire up to 2018-04-01."""
    return cleaning.clean_transactions_early(inputs.transactions(spark, data_dir))


def plan_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose span is positive and under three plan lengths."""
    return cleaning.plan_length_filter(inputs.transactions(spark, data_dir))


def remove_invalid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs without negative values or more than a day of listening."""
    return inputs.valid_logs(spark, data_dir)


def clean_logs_iqr(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Logs after sequential interquartile fences on the six play counts."""
    return inputs.iqr_logs(spark, data_dir, k=k)


def clean_logs_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs after sequential mean +- 2 std bounds on the six play counts."""
    return inputs.std_logs(spark, data_dir)


def normal_log_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary listening days, the input of the seconds regressions."""
    return cleaning.normal_log_band(inputs.user_logs(spark, data_dir))


def outlier_inspect(spark: SparkSession, data_dir: str, price_limit: int = 1000) -> DataFrame:
    """Logs over one day of listening and transactions above a price limit."""
    return cleaning.outlier_inspect(inputs.user_logs(spark, data_dir),
                                    inputs.transactions(spark, data_dir), price_limit)


def subscribe_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed days added by each transaction."""
    return periods.subscribe_period(inputs.transactions(spark, data_dir))


def subscribe_period_by_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed days on plan-length-filtered rows, ordered by expire date."""
    filtered = cleaning.plan_length_filter(inputs.transactions(spark, data_dir))
    return periods.subscribe_period_by_expire(filtered)


def churn_label(spark: SparkSession, data_dir: str, as_of: str = "2017-03-31",
                horizon: str | None = None) -> DataFrame:
    """Churn label per user as of a cut-off date, derived from transactions."""
    return periods.churn_label(inputs.transactions(spark, data_dir), as_of, horizon)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction sharing user and day with another, with group size and position.

    Group sizes are a grouped count joined back (combined map-side, and a
    hot group is split by AQE in the join); positions come from a ranked
    range partitioning, so no group is sorted in one task.
    """
    txn = inputs.transactions(spark, data_dir)
    keys = ["msno", "transaction_date"]
    sizes = txn.groupBy(*keys).agg(F.count("*").alias("group_size")).filter(F.col("group_size") >= 2)
    repeated = txn.select("txn_id", "msno", "transaction_date", "payment_method_id", "actual_amount_paid",
                          "is_cancel").join(sizes, on=keys, how="inner")
    ranked = rank_within_groups(repeated, keys, ["txn_id"], "position")
    return ranked.select("txn_id", "msno", "transaction_date", "payment_method_id", "actual_amount_paid",
                         "is_cancel", "group_size", "position")


# DuckDB statements of what the cleaning jobs return.
_T = INGESTED_TRANSACTIONS_SQL
_L = INGESTED_USER_LOGS_SQL

CLEAN_TRANSACTIONS_SQL = with_inputs(_T, body="""
, flagged AS (
  SELECT *,
    txn_id > min(txn_id) OVER (PARTITION BY msno, transaction_date) AS later_same_day,
    txn_id > min(txn_id) OVER (PARTITION BY msno, payment_method_id, payment_plan_days, plan_list_price,
      actual_amount_paid, is_auto_renew, transaction_date, is_cancel) AS later_cancel_copy
  FROM ingested_transactions)
SELECT txn_id, msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, transaction_date, membership_expire_date, is_cancel
FROM flagged
WHERE NOT (later_same_day AND is_cancel = 0) AND NOT (later_cancel_copy AND is_cancel = 1)
  AND transaction_date < membership_expire_date
  AND membership_expire_date BETWEEN DATE '2005-01-01' AND DATE '2018-04-30'""")

CLEAN_TRANSACTIONS_EARLY_SQL = with_inputs(_T, body="""
, flagged AS (
  SELECT *,
    txn_id > min(txn_id) OVER (PARTITION BY msno, transaction_date) AS later_same_day,
    txn_id > min(txn_id) OVER (PARTITION BY msno, payment_method_id, payment_plan_days, plan_list_price,
      actual_amount_paid, is_auto_renew, transaction_date, membership_expire_date, is_cancel) AS later_cancel_copy
  FROM ingested_transactions)
SELECT txn_id, msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, transaction_date, membership_expire_date, is_cancel
FROM flagged
WHERE NOT (later_same_day AND is_cancel = 0) AND NOT (later_cancel_copy AND is_cancel = 1)
  AND transaction_date < membership_expire_date
  AND membership_expire_date BETWEEN DATE '2005-01-01' AND DATE '2018-04-01'""")

PLAN_LENGTH_FILTER_SQL = with_inputs(_T, body="""
SELECT txn_id, msno, payment_plan_days, transaction_date, membership_expire_date, is_cancel,
       CAST(datediff('day', transaction_date, membership_expire_date) AS INTEGER) AS span_days
FROM ingested_transactions
WHERE transaction_date < membership_expire_date
  AND datediff('day', transaction_date, membership_expire_date) < 3 * payment_plan_days""")

REMOVE_INVALID_LOGS_SQL = with_inputs(_L, body="""
SELECT * FROM ingested_user_logs
WHERE total_secs >= 0 AND total_secs <= 86400 AND num_25 >= 0 AND num_50 >= 0 AND num_75 >= 0
  AND num_985 >= 0 AND num_100 >= 0 AND num_unq >= 0""")

NORMAL_LOG_BAND_SQL = with_inputs(_L, body="""
SELECT * FROM ingested_user_logs
WHERE total_secs > 0 AND total_secs <= 86400 AND num_100 BETWEEN 7 AND 38 AND num_unq BETWEEN 1 AND 40""")

OUTLIER_INSPECT_SQL = with_inputs(_T, _L, body="""
SELECT 'log_over_day' AS kind, msno, date AS day, CAST(NULL AS BIGINT) AS ref, total_secs AS value
FROM ingested_user_logs WHERE total_secs > 86400
UNION ALL
SELECT 'price_over_limit', msno, transaction_date, txn_id, CAST(actual_amount_paid AS DOUBLE)
FROM ingested_transactions WHERE actual_amount_paid > 1000 OR plan_list_price > 1000""")

SUBSCRIBE_PERIOD_SQL = with_inputs(_T, body="""
, ordered AS (
  SELECT *, lag(membership_expire_date) OVER (PARTITION BY msno
           ORDER BY transaction_date, membership_expire_date, txn_id) AS prev_expire
  FROM ingested_transactions)
SELECT txn_id, msno, transaction_date, membership_expire_date, is_cancel, prev_expire,
       CAST(CASE WHEN is_cancel = 0 THEN datediff('day', transaction_date, membership_expire_date)
                 ELSE datediff('day', prev_expire, membership_expire_date) END AS INTEGER) AS periods
FROM ordered""")

SUBSCRIBE_PERIOD_BY_EXPIRE_SQL = with_inputs(_T, body="""
, filtered AS (
  SELECT * FROM ingested_transactions
  WHERE transaction_date < membership_expire_date
    AND datediff('day', transaction_date, membership_expire_date) < 3 * payment_plan_days),
ordered AS (
  SELECT *, lag(membership_expire_date) OVER (PARTITION BY msno ORDER BY membership_expire_date, txn_id)
           AS prev_expire
  FROM filtered)
SELECT txn_id, msno, transaction_date, membership_expire_date, is_cancel, prev_expire,
       CAST(CASE WHEN is_cancel = 0 THEN datediff('day', transaction_date, membership_expire_date)
                 ELSE datediff('day', membership_expire_date, prev_expire) END AS INTEGER) AS periods
FROM ordered""")

CHURN_LABEL_SQL = with_inputs(_T, body="""
, last_before AS (
  SELECT msno, arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id))
         AS last_expire
  FROM ingested_transactions WHERE transaction_date <= DATE '2017-03-31' GROUP BY msno),
renewal AS (
  SELECT msno, min(transaction_date) AS next_renewal FROM ingested_transactions
  WHERE transaction_date > DATE '2017-03-31' AND is_cancel = 0 GROUP BY msno),
horizon AS (SELECT max(transaction_date) AS h FROM ingested_transactions)
SELECT msno, last_expire, next_renewal,
  CAST(CASE WHEN next_renewal IS NOT NULL THEN
              CASE WHEN datediff('day', last_expire, next_renewal) <= 30 THEN 0 ELSE 1 END
            WHEN last_expire + 30 <= (SELECT h FROM horizon) THEN 1 END AS INTEGER) AS is_churn
FROM last_before LEFT JOIN renewal USING (msno)""")

DUPLICATE_GROUPS_SQL = with_inputs(_T, body="""
SELECT * FROM (
  SELECT txn_id, msno, transaction_date, payment_method_id, actual_amount_paid, is_cancel,
         count(*) OVER (PARTITION BY msno, transaction_date) AS group_size,
         CAST(row_number() OVER (PARTITION BY msno, transaction_date ORDER BY txn_id) AS INTEGER) AS position
  FROM ingested_transactions)
WHERE group_size >= 2""")
