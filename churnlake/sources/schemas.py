"""Declared schemas of the raw tables and of the clean tables built from them.

Raw tables are read with these schemas instead of inferring them, so a file
with a drifted type fails at read time rather than deep inside a job.
Dates arrive as ``yyyyMMdd`` integers and months as ``yyyyMM`` integers.
"""

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.IntegerType()),
    T.StructField("membership_expire_date", T.IntegerType()),
    T.StructField("is_cancel", T.IntegerType()),
])

USER_LOGS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CHURN_LABELS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
    T.StructField("label_month", T.IntegerType()),
])

SCORING_USERS = T.StructType([
    T.StructField("msno", T.StringType()),
])

RAW = {
    "members": MEMBERS,
    "transactions": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "churn_labels": CHURN_LABELS,
    "scoring_users": SCORING_USERS,
}

# Columns that hold yyyyMMdd dates in each raw table.
DATE_COLUMNS = {
    "members": ["registration_init_time"],
    "transactions": ["transaction_date", "membership_expire_date"],
    "user_logs": ["date"],
}

# The six play-count columns of a daily log, in the order cleaning visits them.
PLAY_COUNTS = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"]
# The five play-length buckets (distinct-song count excluded).
PLAY_BUCKETS = ["num_25", "num_50", "num_75", "num_985", "num_100"]
# Every numeric log metric.
LOG_METRICS = PLAY_COUNTS + ["total_secs"]
