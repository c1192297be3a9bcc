"""Row-level cleaning of transactions and listening logs.

Transaction cleaning judges four masks on the whole, unfiltered table, so
the duplicate checks are computed before anything is removed.  The "first"
row of a duplicate group is the one with the lowest ``txn_id``.  All duplicates of
a row lie on one day of its user, so the table is shuffled once, by user and day,
and no task holds more than whole days of users.

Log cleaning with sequential fences (interquartile or standard-deviation)
needs the statistics of each step's survivors.  A step reads its own column and those
already bounded, and counts how often each value of the column occurs: play counts are small whole
numbers.  Only the two bounds of each column are kept, and they filter the logs in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.sources.schemas import LOG_METRICS, PLAY_COUNTS

TRANSACTION_COLUMNS = ["txn_id", "msno", "payment_method_id", "payment_plan_days",
                       "plan_list_price", "actual_amount_paid", "is_auto_renew",
                       "transaction_date", "membership_expire_date", "is_cancel"]


def _is_later_duplicate(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add ``flag``: the row shares ``keys`` with a row of lower txn_id."""
    return df.withColumn(flag, F.col("txn_id") > F.min("txn_id").over(Window.partitionBy(*keys)))


def clean_transactions(txn: DataFrame, lo: str = "2005-01-01", hi: str = "2018-04-30",
                       cancel_key_excludes: tuple[str, ...] = ("txn_id", "membership_expire_date")
                       ) -> DataFrame:
    """Remove double charges, repeated cancellations and impossible dates.

    A row is dropped when any mask holds, each judged on the unfiltered input:
    (1) a later row of the same (msno, transaction_date) that is no cancel;
    (2) a later copy of a cancel, equal in all columns but ``cancel_key_excludes``;
    (3) transaction_date on or after membership_expire_date;
    (4) membership_expire_date outside [lo, hi].
    """
    cancel_key = [c for c in TRANSACTION_COLUMNS if c not in cancel_key_excludes]
    flagged = _is_later_duplicate(txn, ["msno", "transaction_date"], "_dup_day")
    flagged = _is_later_duplicate(flagged, cancel_key, "_dup_cancel")
    lo_d, hi_d = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
    keep = (
        ~(F.col("_dup_day") & (F.col("is_cancel") == 0))
        & ~(F.col("_dup_cancel") & (F.col("is_cancel") == 1))
        & (F.col("transaction_date") < F.col("membership_expire_date"))
        & F.col("membership_expire_date").between(F.lit(lo_d), F.lit(hi_d))
    )
    return flagged.filter(keep).select(*TRANSACTION_COLUMNS)


def clean_transactions_early(txn: DataFrame) -> DataFrame:
    """The earlier, stricter rule set: cancel copies judged on all columns, hi 2018-04-01."""
    return clean_transactions(txn, hi="2018-04-01", cancel_key_excludes=("txn_id",))


def plan_length_filter(txn: DataFrame) -> DataFrame:
    """Keep rows whose span is positive and shorter than three plan lengths."""
    span = F.datediff("membership_expire_date", "transaction_date")
    return (txn.filter((F.col("transaction_date") < F.col("membership_expire_date"))
                       & (span < F.col("payment_plan_days") * 3))
               .select("txn_id", "msno", "payment_plan_days", "transaction_date",
                       "membership_expire_date", "is_cancel", span.alias("span_days")))


def is_valid_log() -> Column:
    """No negative count or seconds, and at most a day of listening."""
    cond = F.col("total_secs") <= 86400
    for c in LOG_METRICS:
        cond = cond & (F.col(c) >= 0)
    return cond


def remove_invalid_logs(logs: DataFrame) -> DataFrame:
    """Drop rows with a negative count or seconds, or more than a day of listening."""
    return logs.filter(is_valid_log())


def normal_log_band(logs: DataFrame) -> DataFrame:
    """Ordinary listening days: 0 < secs <= 86400, 7..38 full plays, 1..40 songs."""
    return logs.filter((F.col("total_secs") > 0) & (F.col("total_secs") <= 86400)
                       & F.col("num_100").between(7, 38) & F.col("num_unq").between(1, 40))


Bounds = list[tuple[str, float | None, float | None]]


def within(bounds: Bounds) -> Column:
    """Whether a row lies within all bounds; a missing bound keeps nothing."""
    cond = F.lit(True)
    for column, low, high in bounds:
        cond = cond & (F.col(column).between(low, high) if low is not None else F.lit(False))
    return cond


def iqr_bounds(logs: DataFrame, k: float = 1.5, columns=PLAY_COUNTS) -> Bounds:
    """Sequential interquartile fences over the play counts.

    For each column in turn, Q1 and Q3 (linear interpolation) are computed on the rows kept so
    far; rows outside [Q1 - k IQR, Q3 + k IQR] go.  Without survivors the bounds are missing.
    """
    bounds: Bounds = []
    for c in columns:
        values = logs.filter(within(bounds)).groupBy(c).agg(F.count("*").alias("rows"))
        q1, q3 = values.agg(F.percentile(c, [0.25, 0.75], F.col("rows"))).first()[0] or (None, None)
        bounds.append((c, None, None) if q1 is None else (c, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))
    return bounds


def std_bounds(logs: DataFrame, columns=PLAY_COUNTS, width: float = 2.0) -> Bounds:
    """Sequential mean +- ``width`` sample standard deviations; missing for fewer than two survivors."""
    bounds: Bounds = []
    for c in columns:
        mean, deviation, rows = logs.filter(within(bounds)).agg(F.avg(c), F.stddev_samp(c), F.count(c)).first()
        bounds.append((c, None, None) if rows < 2 else (c, mean - width * deviation, mean + width * deviation))
    return bounds


def clean_logs_iqr(logs: DataFrame, k: float = 1.5, columns=PLAY_COUNTS) -> DataFrame:
    """Logs within the sequential interquartile fences."""
    return logs.filter(within(iqr_bounds(logs, k, columns)))


def clean_logs_std(logs: DataFrame, columns=PLAY_COUNTS, width: float = 2.0) -> DataFrame:
    """Logs within the sequential standard-deviation bounds."""
    return logs.filter(within(std_bounds(logs, columns, width)))


def outlier_inspect(logs: DataFrame, txn: DataFrame, price_limit: int = 1000) -> DataFrame:
    """Rows for review: logs over a day of listening and over-priced transactions."""
    over_day = logs.filter(F.col("total_secs") > 86400).select(
        F.lit("log_over_day").alias("kind"), "msno", F.col("date").alias("day"),
        F.lit(None).cast("bigint").alias("ref"), F.col("total_secs").cast("double").alias("value"))
    pricey = txn.filter((F.col("actual_amount_paid") > price_limit)
                        | (F.col("plan_list_price") > price_limit)).select(
        F.lit("price_over_limit").alias("kind"), "msno", F.col("transaction_date").alias("day"),
        F.col("txn_id").alias("ref"), F.col("actual_amount_paid").cast("double").alias("value"))
    return over_day.unionByName(pricey)
