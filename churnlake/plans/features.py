"""Feature jobs: per-user features and the training matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import activity, cleaning, features, matrix, periods
from churnlake.plans import inputs
from churnlake.sources import ingest, store

CATEGORY_LIMIT = 10_000


def feat_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender code per member: 1 male, 2 female, 0 unknown."""
    return features.feat_gender(inputs.members(spark, data_dir))


def feat_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped age and age kept within 15..64."""
    return features.feat_age(inputs.members(spark, data_dir))


def feat_age_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year, five-year and young bands over both cleaned ages."""
    return features.feat_age_category(inputs.members(spark, data_dir))


def feat_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City code and dominant-city flag."""
    return features.feat_city(inputs.members(spark, data_dir))


def feat_init_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration month (yyyyMM) and year."""
    return features.feat_init_registration(inputs.members(spark, data_dir))


def _txn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.transaction_features(inputs.clean_transactions(spark, data_dir))


def feat_auto_renew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-renew count and any-auto-renew flag over cleaned transactions."""
    return _txn_features(spark, data_dir).select("msno", "auto_renew_sum", "auto_renew_max")


def feat_payment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users paying with more than one method."""
    return _txn_features(spark, data_dir).select("msno", "payment_change")


def feat_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used payment method (lowest id on a tie)."""
    return _txn_features(spark, data_dir).select("msno", "payment_method")


def feat_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid more than list price in total (the flag as originally coded)."""
    return _txn_features(spark, data_dir).select("msno", "discount")


def feat_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole 30-day months from first transaction to latest expiry."""
    return _txn_features(spark, data_dir).select("msno", "duration_months")


def feat_is_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any cancellation among cleaned transactions."""
    return _txn_features(spark, data_dir).select("msno", "is_cancel")


def feat_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from registration to the first cleaned transaction."""
    return features.feat_delay(inputs.members(spark, data_dir),
                               inputs.clean_transactions(spark, data_dir))


def feat_long_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest listening break and its category, on IQR-cleaned logs."""
    return activity.long_gap(inputs.iqr_logs(spark, data_dir))


def feat_user_log_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical monthly listening and play shares, on IQR-cleaned logs."""
    return activity.user_log_group(inputs.iqr_logs(spark, data_dir))


def active_per_period_from(logs: DataFrame, txn: DataFrame) -> DataFrame:
    counts = logs.groupBy("msno").agg(F.count("*").alias("log_rows"))
    return with_active_per_period(counts, txn)


def with_active_per_period(counts: DataFrame, txn: DataFrame) -> DataFrame:
    """``counts`` (msno, log_rows and more) with the user's subscribed days and log rows per such day."""
    rows, days = F.col("log_rows").cast("double"), F.col("total_periods").cast("double")
    return (counts.join(periods.total_periods(txn), on="msno", how="left")
            .withColumn("active_per_periods", F.try_divide(rows, days)))


def active_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per subscribed day for each user with logs."""
    return active_per_period_from(inputs.user_logs(spark, data_dir), inputs.transactions(spark, data_dir))


def combined_features(members: DataFrame, txn: DataFrame, clean_txn: DataFrame, logs: DataFrame,
                      clean: Column, users: DataFrame | None = None) -> DataFrame:
    """Every matrix feature for users present in every feature source; ``clean`` tells which logs are judged.

    ``users`` (a frame with msno) restricts the result, e.g. to users to
    score; the restriction is a semi join applied to each per-user source.
    """
    sources = [
        features.member_features(members, "registration_init_time"),
        features.transaction_features(clean_txn),
        with_active_per_period(activity.log_features(logs, clean), txn),
    ]
    if users is not None:
        ids = users.select("msno").distinct()
        sources = [s.join(ids, on="msno", how="left_semi") for s in sources]
    return matrix.join_on_user(sources).select("*", features.delay_months()).drop("first_txn", "registration_init_time")


def user_features(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Every matrix feature from all rows of the tables."""
    return combined_features(inputs.members(spark, data_dir), inputs.transactions(spark, data_dir),
                             inputs.clean_transactions(spark, data_dir), inputs.user_logs(spark, data_dir),
                             inputs.iqr_rule(spark, data_dir), users)


def month_snapshot(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """The matrix of one label month with features as they stood on the month's last day.

    Later rows are left out before anything else is done, so they change neither a feature nor a
    cleaning bound.  An expire date after that day stays: it was known.
    """
    year, number = divmod(month, 100)
    end = F.lit(dt.date(year + number // 12, number % 12 + 1, 1) - dt.timedelta(days=1))
    txn = inputs.transactions(spark, data_dir).filter(F.col("transaction_date") <= end)
    logs = inputs.user_logs(spark, data_dir).filter(F.col("date") <= end)
    labels = inputs.labels(spark, data_dir, month)
    clean = cleaning.is_valid_log() & cleaning.within(cleaning.iqr_bounds(cleaning.remove_invalid_logs(logs)))
    known = combined_features(inputs.members(spark, data_dir), txn, cleaning.clean_transactions(txn), logs, clean, labels)
    return labels.join(known, "msno").select(F.lit(month).alias("label_month"), *matrix.MATRIX_COLUMNS)


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of every label month, each built from what was known at its end.

    Every month's table is written to the store.
    """
    months = [r[0] for r in ingest.ingested_labels(spark, data_dir).select("label_month").distinct().orderBy("label_month").collect()]
    parts = [store.stored(spark, store.location(spark, "feature_snapshot", data_dir, month=m),
                          lambda m=m: month_snapshot(spark, data_dir, m)) for m in months]
    if not parts:
        return feature_matrix(spark, data_dir).select(F.lit(0).alias("label_month"), "*").limit(0)
    return ingest.union_all(parts)


def matrix_location(spark: SparkSession, data_dir: str, month: int = inputs.MAIN_LABEL_MONTH) -> str:
    return store.location(spark, "feature_matrix", data_dir, month=month)


def feature_matrix(spark: SparkSession, data_dir: str, month: int = inputs.MAIN_LABEL_MONTH) -> DataFrame:
    """The wide training matrix: labelled users present in every feature.

    It is written to the store once for each state of the raw tables.
    """
    def build() -> DataFrame:
        labels = inputs.labels(spark, data_dir, month)
        return labels.join(user_features(spark, data_dir), on="msno", how="inner").select(*matrix.MATRIX_COLUMNS)

    return store.stored(spark, matrix_location(spark, data_dir, month), build)


def feature_matrix_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix plus the six age-band columns used by the variant grid."""
    bands = feat_age_category(spark, data_dir)
    return feature_matrix(spark, data_dir).join(bands, on="msno", how="inner")


def population_filter(spark: SparkSession, data_dir: str, policy: str = "both") -> DataFrame:
    """The matrix restricted to known gender and ages 15..65 (or another policy)."""
    return matrix.population_filter(feature_matrix(spark, data_dir), policy)


def one_hot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns for city, sign-up channel and gender.

    The category values of city and channel decide the output columns, so
    their distinct values are read first; these are code lists, and a list
    longer than ``CATEGORY_LIMIT`` is refused rather than pivoted.
    """
    members = inputs.members(spark, data_dir)
    sizes = members.agg(F.approx_count_distinct("city").alias("nc"),
                        F.approx_count_distinct("registered_via").alias("nr")).first()
    if max(sizes["nc"], sizes["nr"]) > CATEGORY_LIMIT:
        raise ValueError("too many category values for indicator columns")
    found = members.agg(F.collect_set("city").alias("city"),
                        F.collect_set("registered_via").alias("registered_via")).first()
    columns = {"city": sorted(found["city"]), "registered_via": sorted(found["registered_via"])}
    fixed = {"gender": {"gender_male": "male", "gender_female": "female", "gender_unknown": None}}
    return matrix.one_hot(members, "msno", columns, fixed)


# DuckDB statements of what the member and transaction feature jobs return.
_M = inputs.INGESTED_MEMBERS_SQL
CLEAN_TRANSACTIONS_CTES = inputs.INGESTED_TRANSACTIONS_SQL + """,
clean_txn AS (
  SELECT * FROM (
    SELECT *,
      txn_id > min(txn_id) OVER (PARTITION BY msno, transaction_date) AS d1,
      txn_id > min(txn_id) OVER (PARTITION BY msno, payment_method_id, payment_plan_days, plan_list_price,
        actual_amount_paid, is_auto_renew, transaction_date, is_cancel) AS d2
    FROM ingested_transactions)
  WHERE NOT (d1 AND is_cancel = 0) AND NOT (d2 AND is_cancel = 1)
    AND transaction_date < membership_expire_date
    AND membership_expire_date BETWEEN DATE '2005-01-01' AND DATE '2018-04-30')"""

FEAT_GENDER_SQL = inputs.with_inputs(_M, body="""
SELECT msno, CAST(CASE WHEN gender = 'male' THEN 1 WHEN gender = 'female' THEN 2 ELSE 0 END AS INTEGER)
       AS gender_code FROM ingested_members""")

FEAT_AGE_SQL = inputs.with_inputs(_M, body="""
SELECT msno, CAST(CASE WHEN bd < 0 THEN 0 WHEN bd >= 100 THEN 100 ELSE bd END AS INTEGER) AS age_v1,
       CAST(CASE WHEN bd BETWEEN 15 AND 64 THEN bd ELSE -1 END AS INTEGER) AS age_v2
FROM ingested_members""")

FEAT_CITY_SQL = inputs.with_inputs(_M, body="""
SELECT msno, city, CAST(city = 1 AS INTEGER) AS city_is_1 FROM ingested_members""")

FEAT_INIT_REGISTRATION_SQL = inputs.with_inputs(_M, body="""
SELECT msno, CAST(year(registration_init_time) * 100 + month(registration_init_time) AS INTEGER)
       AS registration_month, CAST(year(registration_init_time) AS INTEGER) AS registration_year
FROM ingested_members""")

FEAT_AUTO_RENEW_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(sum(is_auto_renew) AS BIGINT) AS auto_renew_sum, max(is_auto_renew) AS auto_renew_max
FROM clean_txn GROUP BY msno""")

FEAT_PAYMENT_CHANGE_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(count(DISTINCT payment_method_id) > 1 AS INTEGER) AS payment_change
FROM clean_txn GROUP BY msno""")

FEAT_PAYMENT_METHOD_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, payment_method_id AS payment_method FROM (
  SELECT msno, payment_method_id,
         row_number() OVER (PARTITION BY msno ORDER BY count(*) DESC, payment_method_id) AS rn
  FROM clean_txn GROUP BY msno, payment_method_id)
WHERE rn = 1""")

FEAT_DISCOUNT_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(sum(actual_amount_paid - plan_list_price) > 0 AS INTEGER) AS discount
FROM clean_txn GROUP BY msno""")

FEAT_DURATION_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(trunc(datediff('day', min(transaction_date), max(membership_expire_date)) / 30.0)
       AS INTEGER) AS duration_months
FROM clean_txn GROUP BY msno""")

FEAT_IS_CANCEL_SQL = inputs.with_inputs(CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(sum(is_cancel) > 0 AS INTEGER) AS is_cancel FROM clean_txn GROUP BY msno""")

FEAT_DELAY_SQL = inputs.with_inputs(_M, CLEAN_TRANSACTIONS_CTES, body="""
SELECT msno, CAST(abs(round_even(datediff('day', registration_init_time, first_txn) / 30.0, 0)) AS INTEGER)
       AS delay_months
FROM ingested_members JOIN (SELECT msno, min(transaction_date) AS first_txn FROM clean_txn GROUP BY msno)
     USING (msno)""")

ACTIVE_PER_PERIOD_SQL = inputs.with_inputs(inputs.INGESTED_TRANSACTIONS_SQL, inputs.INGESTED_USER_LOGS_SQL, body="""
, periods AS (
  SELECT msno, CASE WHEN is_cancel = 0 THEN datediff('day', transaction_date, membership_expire_date)
                    ELSE datediff('day', lag(membership_expire_date) OVER (PARTITION BY msno
                         ORDER BY transaction_date, membership_expire_date, txn_id), membership_expire_date)
               END AS periods
  FROM ingested_transactions),
totals AS (SELECT msno, CAST(sum(periods) AS BIGINT) AS total_periods FROM periods GROUP BY msno),
counts AS (SELECT msno, count(*) AS log_rows FROM ingested_user_logs GROUP BY msno)
SELECT msno, log_rows, total_periods, log_rows / nullif(CAST(total_periods AS DOUBLE), 0) AS active_per_periods
FROM counts LEFT JOIN totals USING (msno)""")
