"""Profiling jobs: the exploratory reports over the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import activity, profiling
from churnlake.plans import inputs
from churnlake.sources.schemas import DATE_COLUMNS, LOG_METRICS, PLAY_COUNTS
from churnlake.sources.tables import read_all_raw, read_raw

RAW_ORDER = ["members", "transactions", "user_logs", "churn_labels", "scoring_users"]


def row_vs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct users of each raw table."""
    raw = read_all_raw(spark, data_dir)
    return profiling.row_vs_distinct({k: raw[k] for k in RAW_ORDER})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of every raw table."""
    raw = read_all_raw(spark, data_dir)
    return profiling.null_profile({k: raw[k] for k in RAW_ORDER})


def class_balance(spark: SparkSession, data_dir: str, month: int = inputs.MAIN_LABEL_MONTH) -> DataFrame:
    """Churned and retained users of a label month, with percentages."""
    return profiling.class_balance(inputs.labels(spark, data_dir, month))


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with placeholder ages, unknown channel or no gender."""
    return profiling.sentinel_profile(read_raw(spark, data_dir, "members"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the categorical member and transaction columns."""
    members = read_raw(spark, data_dir, "members")
    txn = read_raw(spark, data_dir, "transactions")
    from churnlake.sources.ingest import validate_transactions
    clean_txn = validate_transactions(txn)[0]
    m = profiling.value_counts(members, "members",
                               ["city", "bd", "gender", "registered_via", "registration_init_time"])
    t = profiling.value_counts(clean_txn, "transactions",
                               ["payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel"])
    return m.unionByName(t)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest date of every date column."""
    out = None
    for table in ("members", "transactions", "user_logs"):
        part = profiling.date_range(read_raw(spark, data_dir, table), table, DATE_COLUMNS[table])
        out = part if out is None else out.unionByName(part)
    return out


def describe_log_metrics(spark: SparkSession, data_dir: str, stage: str = "raw") -> DataFrame:
    """count, mean, std, min, quartiles, max of each log metric at a cleaning stage."""
    return profiling.describe(inputs.log_stage(spark, data_dir, stage), LOG_METRICS)


def box_stats(spark: SparkSession, data_dir: str, stage: str = "raw") -> DataFrame:
    """Box-plot statistics of each log metric."""
    return profiling.box_stats(inputs.log_stage(spark, data_dir, stage), LOG_METRICS)


def approx_log_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles and fences of the valid log rows."""
    return profiling.approx_quantiles(inputs.valid_logs(spark, data_dir), LOG_METRICS)


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the play-count columns."""
    logs = inputs.user_logs(spark, data_dir)
    return logs.agg(F.count("*").alias("rows"),
                    *[F.sum(c).cast("bigint").alias(f"sum_{c}") for c in PLAY_COUNTS])


def log_avg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean metrics per user over all ingested logs."""
    return activity.log_avg_per_user(inputs.user_logs(spark, data_dir))


def class_mean_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max per churn class of per-user log rows and average seconds."""
    per_user = activity.log_avg_per_user(inputs.user_logs(spark, data_dir))
    joined = inputs.labels(spark, data_dir).join(per_user, on="msno", how="inner")
    return joined.groupBy("is_churn").agg(
        F.count("*").alias("users"), F.avg("log_rows").alias("mean_log_rows"),
        F.max("log_rows").cast("bigint").alias("max_log_rows"),
        F.avg("avg_total_secs").alias("mean_avg_secs"), F.max("avg_total_secs").alias("max_avg_secs"))


def histogram_by_class(spark: SparkSession, data_dir: str, lo: float = 0.0, width: float = 5.0) -> DataFrame:
    """Labelled members per age bin and churn class."""
    joined = inputs.members(spark, data_dir).join(inputs.labels(spark, data_dir), on="msno", how="inner")
    return profiling.histogram(joined, "bd", "is_churn", lo, width)


def density_by_class(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Kernel density of per-user log rows for each churn class."""
    per_user = activity.log_avg_per_user(inputs.user_logs(spark, data_dir))
    joined = inputs.labels(spark, data_dir).join(per_user, on="msno", how="inner")
    return profiling.kernel_density(joined, "log_rows", "is_churn", grid)


def scatter_bins(spark: SparkSession, data_dir: str, wx: float = 10, wy: float = 600) -> DataFrame:
    """2-D counts of daily plays against seconds over valid logs."""
    return profiling.scatter_bins(inputs.valid_logs(spark, data_dir), activity.total_plays(),
                                  F.col("total_secs"), wx, wy)


def join_coverage(spark: SparkSession, data_dir: str, month: int = inputs.MAIN_LABEL_MONTH) -> DataFrame:
    """How many labelled users each side table covers."""
    raw = read_all_raw(spark, data_dir)
    labelled = raw["churn_labels"].filter(F.col("label_month") == month)
    return profiling.join_coverage(labelled, {k: raw[k] for k in ("members", "transactions", "user_logs")})


def top_listeners(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The n users with the most valid listening seconds."""
    per_user = inputs.valid_logs(spark, data_dir).groupBy("msno").agg(
        F.sum("total_secs").alias("secs"), F.count("*").alias("log_rows"))
    return profiling.top_k(per_user, n, [F.col("secs").desc(), F.col("msno").asc()]) \
        .select("rank", "msno", "secs", "log_rows")


def daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per day over std-cleaned logs."""
    return activity.daily_active(inputs.std_logs(spark, data_dir))


def daily_active_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose log rows fell against the previous day, largest drops first."""
    return activity.daily_active_drops(daily_active(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day with exact row counts."""
    return activity.approx_daily_users(inputs.user_logs(spark, data_dir))


# DuckDB statements of what the profiling jobs return.
ROW_VS_DISTINCT_SQL = """
SELECT 'members' AS table_name, count(*) AS row_count, count(DISTINCT msno) AS distinct_users FROM members
UNION ALL SELECT 'transactions', count(*), count(DISTINCT msno) FROM transactions
UNION ALL SELECT 'user_logs', count(*), count(DISTINCT msno) FROM user_logs
UNION ALL SELECT 'churn_labels', count(*), count(DISTINCT msno) FROM churn_labels
UNION ALL SELECT 'scoring_users', count(*), count(DISTINCT msno) FROM scoring_users"""

SENTINEL_PROFILE_SQL = """
SELECT count(*) AS members, count(*) FILTER (WHERE bd = 0) AS bd_zero,
       count(*) FILTER (WHERE bd < 0 OR bd >= 100) AS bd_out_of_range,
       count(*) FILTER (WHERE registered_via = -1) AS via_unknown,
       count(*) FILTER (WHERE gender IS NULL) AS gender_null
FROM members"""

CLASS_BALANCE_SQL = inputs.with_inputs(inputs.INGESTED_LABELS_SQL, body="""
, c AS (SELECT is_churn, count(*) AS users FROM ingested_labels WHERE label_month = 201703 GROUP BY is_churn)
SELECT is_churn, users, round(100.0 * users / sum(users) OVER (), 2) AS pct FROM c""")

COLUMN_TOTALS_SQL = inputs.with_inputs(inputs.INGESTED_USER_LOGS_SQL, body="""
SELECT count(*) AS rows, CAST(sum(num_25) AS BIGINT) AS sum_num_25, CAST(sum(num_50) AS BIGINT) AS sum_num_50,
       CAST(sum(num_75) AS BIGINT) AS sum_num_75, CAST(sum(num_985) AS BIGINT) AS sum_num_985,
       CAST(sum(num_100) AS BIGINT) AS sum_num_100, CAST(sum(num_unq) AS BIGINT) AS sum_num_unq
FROM ingested_user_logs""")

LOG_AVG_PER_USER_SQL = inputs.with_inputs(inputs.INGESTED_USER_LOGS_SQL, body="""
SELECT msno, count(*) AS log_rows, avg(num_25) AS avg_num_25, avg(num_50) AS avg_num_50,
       avg(num_75) AS avg_num_75, avg(num_985) AS avg_num_985, avg(num_100) AS avg_num_100,
       avg(num_unq) AS avg_num_unq, avg(total_secs) AS avg_total_secs
FROM ingested_user_logs GROUP BY msno""")

SCATTER_BINS_SQL = inputs.with_inputs(inputs.INGESTED_USER_LOGS_SQL, body="""
SELECT CAST(floor((num_25 + num_50 + num_75 + num_985 + num_100) / 10.0) AS BIGINT) AS bx,
       CAST(floor(total_secs / 600.0) AS BIGINT) AS "by", count(*) AS rows
FROM ingested_user_logs
WHERE total_secs >= 0 AND total_secs <= 86400 AND num_25 >= 0 AND num_50 >= 0 AND num_75 >= 0
  AND num_985 >= 0 AND num_100 >= 0 AND num_unq >= 0
GROUP BY ALL""")

TOP_LISTENERS_SQL = inputs.with_inputs(inputs.INGESTED_USER_LOGS_SQL, body="""
, per_user AS (
  SELECT msno, sum(total_secs) AS secs, count(*) AS log_rows FROM ingested_user_logs
  WHERE total_secs >= 0 AND total_secs <= 86400 AND num_25 >= 0 AND num_50 >= 0 AND num_75 >= 0
    AND num_985 >= 0 AND num_100 >= 0 AND num_unq >= 0
  GROUP BY msno)
SELECT CAST(row_number() OVER (ORDER BY secs DESC, msno) AS INTEGER) AS rank, msno, secs, log_rows
FROM per_user ORDER BY secs DESC, msno LIMIT 60""")

JOIN_COVERAGE_SQL = """
WITH lab AS (SELECT DISTINCT msno FROM churn_labels WHERE label_month = 201703 AND msno IS NOT NULL),
sides AS (
  SELECT 'members' AS side_table, msno FROM (SELECT DISTINCT msno FROM members WHERE msno IS NOT NULL)
  UNION ALL SELECT 'transactions', msno FROM (SELECT DISTINCT msno FROM transactions WHERE msno IS NOT NULL)
  UNION ALL SELECT 'user_logs', msno FROM (SELECT DISTINCT msno FROM user_logs WHERE msno IS NOT NULL))
SELECT t.side_table, (SELECT count(*) FROM lab) AS labelled,
       (SELECT count(*) FROM lab WHERE msno IN (SELECT msno FROM sides s WHERE s.side_table = t.side_table)) AS matched,
       (SELECT count(*) FROM lab) - (SELECT count(*) FROM lab WHERE msno IN
          (SELECT msno FROM sides s WHERE s.side_table = t.side_table)) AS unmatched,
       (SELECT count(*) FROM sides s WHERE s.side_table = t.side_table AND msno NOT IN (SELECT msno FROM lab))
         AS side_only
FROM (SELECT DISTINCT side_table FROM sides) t"""

HISTOGRAM_BY_CLASS_SQL = inputs.with_inputs(inputs.INGESTED_MEMBERS_SQL, inputs.INGESTED_LABELS_SQL, body="""
SELECT CAST(floor(bd / 5.0) AS BIGINT) AS bin, floor(bd / 5.0) * 5.0 AS bin_start, is_churn, count(*) AS users
FROM ingested_members JOIN (SELECT msno, is_churn FROM ingested_labels WHERE label_month = 201703) USING (msno)
GROUP BY ALL""")
