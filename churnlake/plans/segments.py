"""Which customers leave: churn by feature value, subscription length and satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.operators import activity, features, matrix
from churnlake.plans import features as feature_jobs
from churnlake.plans import inputs
from churnlake.sources import extract

CODES = ("gender_code", "city", "payment_method")


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and churn share for each value of the member and payment features."""
    labels = inputs.labels(spark, data_dir)
    members = inputs.members(spark, data_dir)
    sources = {("gender_code", "city", "registration_year"): features.member_features(members), ("v1_band5",): features.feat_age_category(members),
               ("auto_renew_max", "payment_change", "payment_method", "is_cancel"): features.transaction_features(
                   inputs.clean_transactions(spark, data_dir))}
    found = None
    for names, frame in sources.items():
        pairs = ", ".join(f"'{n}', {n}" for n in names)
        part = (labels.join(frame.select("msno", *names), "msno").selectExpr("is_churn", f"stack({len(names)}, {pairs}) as (feature, value)")
                .groupBy("feature", "value").agg(F.count("*").alias("users"), F.sum("is_churn").alias("churners")))
        found = part if found is None else found.unionByName(part)
    whole = Window.partitionBy("feature")  # one row per value of a code
    share = F.col("churners") / F.col("users")
    return found.select("feature", "value", "users", "churners", share.alias("churn_share"),
                        F.try_divide(share, F.sum("churners").over(whole) / F.sum("users").over(whole)).alias("lift"))


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share and mean features of users by the length of their subscription."""
    cohorts = extract.subscription_cohorts(inputs.transactions(spark, data_dir)).select("msno", "cohort")
    known = feature_jobs.feature_matrix(spark, data_dir).drop("is_churn")
    names = [c for c in matrix.FEATURE_COLUMNS if c not in CODES]
    means = [a for c in names for a in (F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"))]
    wide = (cohorts.join(inputs.labels(spark, data_dir), "msno").join(known, "msno", "left").groupBy("cohort")
            .agg(F.count("*").alias("users"), F.sum("is_churn").alias("churners"), *means))
    rows = ", ".join(f"'{c}', n_{c}, mean_{c}" for c in names)
    return wide.selectExpr("cohort", "users", "churners", "churners / users as churn_share",
                           f"stack({len(names)}, {rows}) as (feature, n, mean_value)") \
        .select("cohort", "feature", "users", "churners", "churn_share", "n", "mean_value")


def satisfaction_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction levels of churned and retained users, measured from their first and from their second log."""
    logs, labels = inputs.std_logs(spark, data_dir), inputs.labels(spark, data_dir)
    both = activity.user_satisfaction(logs, 1).withColumn("nth", F.lit(1)).unionByName(
        activity.user_satisfaction(logs, 2).withColumn("nth", F.lit(2)))
    counts = both.join(labels, "msno").groupBy("nth", "category", "is_churn").agg(F.count("*").alias("users"))
    return counts.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("nth", "is_churn")))


CHURN_BY_SEGMENT_SQL = inputs.with_inputs(inputs.INGESTED_LABELS_SQL, inputs.INGESTED_MEMBERS_SQL, feature_jobs.CLEAN_TRANSACTIONS_CTES, body="""
, ages AS (SELECT msno, CASE WHEN bd < 0 THEN 0 WHEN bd >= 100 THEN 100 ELSE bd END AS age FROM ingested_members),
methods AS (
  SELECT msno, payment_method_id, row_number() OVER (PARTITION BY msno ORDER BY count(*) DESC, payment_method_id) AS place
  FROM clean_txn GROUP BY msno, payment_method_id),
found AS (
  SELECT msno, 'gender_code' AS feature, CASE gender WHEN 'male' THEN 1 WHEN 'female' THEN 2 ELSE 0 END AS value FROM ingested_members
  UNION ALL SELECT msno, 'city', city FROM ingested_members
  UNION ALL SELECT msno, 'registration_year', year(registration_init_time) FROM ingested_members
  UNION ALL SELECT msno, 'v1_band5', CASE WHEN age <= 15 OR age > 64 THEN 10 ELSE least((age - 16) // 5, 9) END FROM ages
  UNION ALL SELECT msno, 'auto_renew_max', max(is_auto_renew) FROM clean_txn GROUP BY msno
  UNION ALL SELECT msno, 'payment_change', CAST(count(DISTINCT payment_method_id) > 1 AS INTEGER) FROM clean_txn GROUP BY msno
  UNION ALL SELECT msno, 'payment_method', payment_method_id FROM methods WHERE place = 1
  UNION ALL SELECT msno, 'is_cancel', max(is_cancel) FROM clean_txn GROUP BY msno),
counts AS (
  SELECT feature, value, count(*) AS users, sum(is_churn) AS churners
  FROM found JOIN ingested_labels USING (msno) WHERE label_month = 201703 GROUP BY feature, value)
SELECT feature, CAST(value AS INTEGER) AS value, users, CAST(churners AS BIGINT) AS churners, churners / users AS churn_share,
       churners / users / nullif(sum(churners) OVER (PARTITION BY feature) / sum(users) OVER (PARTITION BY feature), 0) AS lift
FROM counts""")
