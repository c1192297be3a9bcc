"""Membership over time: monthly churn, retention by join month and renewal habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import membership
from churnlake.plans import features, inputs
from churnlake.plans.inputs import INGESTED_TRANSACTIONS_SQL, INGESTED_USER_LOGS_SQL, with_inputs
from churnlake.sources import store

AS_OF = "2017-03-31"
RENEWAL_COLUMNS = ["renewals", "days_to_renewal", "renewals_per_year"]


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of the memberships that ended in each month."""
    return membership.monthly_churn(inputs.transactions(spark, data_dir))


def listening_before_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether listening fades in the twelve weeks before a membership ends, for churned and renewing users."""
    return membership.listening_before_end(inputs.transactions(spark, data_dir), inputs.valid_logs(spark, data_dir))


def retention_by_join_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users still subscribed at each month's end after the month they joined in."""
    return membership.retention(inputs.transactions(spark, data_dir))


def renewal_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Number and pace of each user's renewals, as known on ``as_of``."""
    return membership.renewal_habits(inputs.clean_transactions(spark, data_dir), as_of)


def matrix_with_renewals(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The training matrix with ``RENEWAL_COLUMNS`` as further features."""
    habits = renewal_features(spark, data_dir, as_of).select("msno", *RENEWAL_COLUMNS)
    return features.feature_matrix(spark, data_dir).join(habits, "msno", "left")


def _horizon(spark: SparkSession, data_dir: str):
    return inputs.transactions(spark, data_dir).agg(F.max("transaction_date")).first()[0]


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's unbroken memberships: when they began and ended, and who came back; kept in the store."""
    return store.stored(spark, store.location(spark, "membership_spells", data_dir, ("transactions",)), lambda: membership.spells(
        inputs.clean_transactions(spark, data_dir), _horizon(spark, data_dir)))


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of memberships that outlast each month, with and without automatic renewal."""
    return membership.survival(membership_spells(spark, data_dir), _horizon(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each month's recurring revenue."""
    return membership.revenue_bridge(inputs.clean_transactions(spark, data_dir))


# Plain statements of the results: they judge every month or user anew instead of using spans.
_STATE = """
, bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM ingested_transactions)"""

_DUE = _STATE + """
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH, date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)
         AS month, hi FROM bounds),
ends AS (
  SELECT month, hi, msno, arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id)) AS e
  FROM months JOIN ingested_transactions ON transaction_date < month GROUP BY ALL),
outcomes AS (
  SELECT month, hi, ends.msno, e, min(t.transaction_date) AS n
  FROM ends LEFT JOIN ingested_transactions t ON t.msno = ends.msno AND t.is_cancel = 0 AND t.transaction_date >= month
  WHERE date_trunc('month', e) = month GROUP BY month, hi, e, ends.msno),
labelled AS (
  SELECT month, msno, e, CASE WHEN n IS NOT NULL THEN CAST(n - e > 30 AS INTEGER) WHEN hi >= e + 30 THEN 1 END AS churn FROM outcomes)"""

MONTHLY_CHURN_TREND_SQL = with_inputs(INGESTED_TRANSACTIONS_SQL, body=_DUE + """
SELECT month, count(*) AS due, count(*) FILTER (WHERE churn = 1) AS churned, count(*) FILTER (WHERE churn = 0) AS renewed,
       count(*) FILTER (WHERE churn IS NULL) AS undecided,
       CASE WHEN count(*) = count(churn) THEN count(*) FILTER (WHERE churn = 1) / count(*) END AS churn_share
FROM labelled GROUP BY month""")

LISTENING_BEFORE_END_SQL = with_inputs(INGESTED_TRANSACTIONS_SQL, INGESTED_USER_LOGS_SQL, body=_DUE + """
, valid AS (SELECT * FROM ingested_user_logs
            WHERE least(num_25, num_50, num_75, num_985, num_100, num_unq, total_secs) >= 0 AND total_secs <= 86400),
counted AS (
  SELECT month, msno, e, churn FROM labelled, (SELECT min(date) AS a, max(date) AS b FROM valid)
  WHERE churn IS NOT NULL AND e - 84 >= a AND e - 1 <= b
    AND e - 84 >= (SELECT min(transaction_date) FROM ingested_transactions t WHERE t.msno = labelled.msno)),
weeks AS (SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS week FROM counted),
heard AS (
  SELECT w.month, w.msno, churn, week, count(DISTINCT date) AS days, coalesce(sum(total_secs), 0) AS secs
  FROM weeks w LEFT JOIN valid v ON v.msno = w.msno AND date BETWEEN e - 7 * week AND e - 7 * week + 6 GROUP BY ALL)
SELECT churn AS is_churn, week, count(*) AS ends, avg(CAST(days > 0 AS INTEGER)) AS active_share, avg(days) AS mean_days, avg(secs) AS mean_secs
FROM heard GROUP BY churn, week""")

RETENTION_BY_JOIN_MONTH_SQL = with_inputs(INGESTED_TRANSACTIONS_SQL, body=_STATE + """
, joined AS (SELECT msno, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS join_month FROM ingested_transactions GROUP BY msno),
dates AS (
  SELECT msno, join_month, unnest(range(0, 12 * 30)) AS months_since FROM joined),
asked AS (
  SELECT msno, join_month, months_since, last_day(join_month + to_months(CAST(months_since AS INTEGER))) AS d
  FROM dates, bounds WHERE last_day(join_month + to_months(CAST(months_since AS INTEGER))) <= hi),
states AS (
  SELECT join_month, months_since, d, a.msno,
         arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id)) AS e
  FROM asked a JOIN ingested_transactions t ON t.msno = a.msno AND transaction_date <= d GROUP BY ALL)
SELECT join_month, CAST(months_since AS INTEGER) AS months_since, count(*) AS users, count(*) FILTER (WHERE e >= d) AS subscribed,
       count(*) FILTER (WHERE e >= d) / count(*) AS retention
FROM states GROUP BY join_month, months_since""")

RENEWAL_FEATURES_SQL = with_inputs(features.CLEAN_TRANSACTIONS_CTES, body=f"""
, rows_known AS (SELECT * FROM clean_txn WHERE transaction_date <= DATE '{AS_OF}'),
firsts AS (SELECT msno, min(transaction_date) AS f FROM rows_known GROUP BY msno),
renewed AS (
  SELECT msno, count(DISTINCT transaction_date) AS renewals, max(transaction_date) AS r
  FROM rows_known JOIN firsts USING (msno) WHERE is_cancel = 0 AND transaction_date > f GROUP BY msno),
ended AS (
  SELECT msno, arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id)) AS e
  FROM rows_known JOIN renewed USING (msno) WHERE transaction_date < r GROUP BY msno)
SELECT msno, coalesce(renewals, 0) AS renewals, r AS last_renewal, CAST(r - e AS INTEGER) AS days_to_renewal,
       365 * coalesce(renewals, 0) / nullif(DATE '{AS_OF}' - f, 0) AS renewals_per_year
FROM firsts LEFT JOIN renewed USING (msno) LEFT JOIN ended USING (msno)""")

MEMBERSHIP_SPELLS_CTES = """
, ordered AS (
  SELECT *, lag(membership_expire_date) OVER (PARTITION BY msno ORDER BY transaction_date, membership_expire_date, txn_id) AS before,
         transaction_date = lag(transaction_date) OVER (PARTITION BY msno ORDER BY transaction_date, membership_expire_date, txn_id) AS same_day
  FROM clean_txn),
days AS (
  SELECT msno, transaction_date, arg_min(before, (membership_expire_date, txn_id)) FILTER (WHERE same_day IS DISTINCT FROM true) AS e, min(is_cancel) AS c
  FROM ordered GROUP BY ALL),
numbered AS (
  SELECT msno, transaction_date, sum(CAST(e IS NULL OR (c = 0 AND transaction_date - e > 30) AS INTEGER))
         OVER (PARTITION BY msno ORDER BY transaction_date) AS spell FROM days),
spells AS (
  SELECT msno, CAST(spell AS INTEGER) AS spell, min(transaction_date) AS start_date,
         arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id)) AS end_date,
         arg_min(is_auto_renew, (transaction_date, membership_expire_date, txn_id)) AS auto_renew,
         count(*) FILTER (WHERE is_cancel = 0) AS payments, coalesce(sum(actual_amount_paid) FILTER (WHERE is_cancel = 0), 0) AS paid
  FROM clean_txn JOIN numbered USING (msno, transaction_date) GROUP BY msno, spell),
horizon AS (SELECT max(transaction_date) AS h FROM ingested_transactions),
closed AS (SELECT spells.*, h >= end_date + 30 AS ended, h FROM spells, horizon)"""

MEMBERSHIP_SPELLS_SQL = with_inputs(features.CLEAN_TRANSACTIONS_CTES, body=MEMBERSHIP_SPELLS_CTES + """
SELECT msno, spell, start_date, end_date, auto_renew, payments, CAST(paid AS BIGINT) AS paid, ended,
       CAST(lead(start_date) OVER (PARTITION BY msno ORDER BY spell) - end_date AS INTEGER) AS away_days FROM closed""")

MEMBERSHIP_SURVIVAL_SQL = with_inputs(features.CLEAN_TRANSACTIONS_CTES, body=MEMBERSHIP_SPELLS_CTES + """
, lengths AS (SELECT auto_renew, ended, CASE WHEN ended THEN end_date ELSE least(end_date, h) END - start_date AS t FROM closed),
months AS (SELECT auto_renew, CAST(unnest(range(0, max(t) // 30 + 1)) AS INTEGER) AS month FROM lengths GROUP BY auto_renew),
steps AS (
  SELECT a.auto_renew, a.t, 1 - a.e / count(*) AS stays
  FROM (SELECT auto_renew, t, count(*) AS e FROM lengths WHERE ended GROUP BY ALL) a
  JOIN lengths b ON b.auto_renew = a.auto_renew AND b.t >= a.t GROUP BY a.auto_renew, a.t, a.e)
SELECT auto_renew, month,
       (SELECT count(*) FROM lengths l WHERE l.auto_renew = m.auto_renew AND t >= 30 * month) AS at_risk,
       (SELECT count(*) FROM lengths l WHERE l.auto_renew = m.auto_renew AND ended AND t <= 30 * month) AS endings,
       coalesce((SELECT product(stays) FROM steps s WHERE s.auto_renew = m.auto_renew AND t <= 30 * month), 1) AS survival
FROM months m""")

REVENUE_BRIDGE_SQL = with_inputs(features.CLEAN_TRANSACTIONS_CTES, body="""
, bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM clean_txn),
months AS (
  SELECT month, last_day(month) AS d FROM (
    SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS month, hi FROM bounds)
  WHERE last_day(month) <= hi),
states AS (
  SELECT month, msno, arg_max(membership_expire_date, (transaction_date, membership_expire_date, txn_id)) >= d AS subscribed,
         coalesce(arg_max(CASE WHEN payment_plan_days = 0 THEN 0 ELSE 30.0 * actual_amount_paid / payment_plan_days END,
                          (transaction_date, membership_expire_date, txn_id)) FILTER (WHERE is_cancel = 0), 0) AS w
  FROM months JOIN clean_txn ON transaction_date <= d GROUP BY month, d, msno),
worths AS (
  SELECT month, msno, subscribed, CASE WHEN subscribed THEN w ELSE 0 END AS w,
         coalesce(lag(subscribed) OVER u, false) AS was, coalesce(lag(CASE WHEN subscribed THEN w ELSE 0 END) OVER u, 0) AS before,
         coalesce(max(subscribed) OVER (PARTITION BY msno ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
  FROM states WINDOW u AS (PARTITION BY msno ORDER BY month)),
sums AS (
  SELECT month, count(*) FILTER (WHERE subscribed) AS subscribers, sum(w) AS closing,
         sum(CASE WHEN subscribed AND NOT ever THEN w ELSE 0 END) AS gained, sum(CASE WHEN subscribed AND ever AND NOT was THEN w ELSE 0 END) AS returned,
         sum(CASE WHEN subscribed AND was THEN greatest(w - before, 0) ELSE 0 END) AS raised,
         sum(CASE WHEN subscribed AND was THEN greatest(before - w, 0) ELSE 0 END) AS lowered, sum(CASE WHEN was AND NOT subscribed THEN before ELSE 0 END) AS lost
  FROM worths GROUP BY month)
SELECT month, coalesce(subscribers, 0) AS subscribers, coalesce(lag(closing) OVER (ORDER BY month), 0) AS opening, coalesce(gained, 0) AS gained,
       coalesce(returned, 0) AS returned, coalesce(raised, 0) AS raised, coalesce(lowered, 0) AS lowered, coalesce(lost, 0) AS lost, coalesce(closing, 0) AS closing
FROM months LEFT JOIN sums USING (month)""")
