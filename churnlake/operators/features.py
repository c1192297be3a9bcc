"""Per-user features from members and cleaned transactions.

Member features are one projection over the member table.  Transaction
features come from one ``groupBy(msno)`` over cleaned transactions, so the
whole family shares a single scan and a single shuffle of partial
aggregates; each named feature selects its columns and Catalyst prunes the
aggregates it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.binning import cut
from churnlake.functions.dates import month_key


def gender_code(col: str = "gender") -> F.Column:
    """1 for exactly 'male', 2 for exactly 'female', 0 for anything else or NULL."""
    return (F.when(F.col(col) == "male", 1).when(F.col(col) == "female", 2)
             .otherwise(0).cast("int"))


def feat_gender(members: DataFrame) -> DataFrame:
    return members.select("msno", gender_code().alias("gender_code"))


def age_v1(bd: str = "bd") -> F.Column:
    """Age clamped to 0..100."""
    return (F.when(F.col(bd) < 0, 0).when(F.col(bd) >= 100, 100)
             .otherwise(F.col(bd)).cast("int"))


def age_v2(bd: str = "bd") -> F.Column:
    """Age kept only within 15..64, else -1."""
    return F.when(F.col(bd).between(15, 64), F.col(bd)).otherwise(-1).cast("int")


def feat_age(members: DataFrame) -> DataFrame:
    return members.select("msno", age_v1().alias("age_v1"), age_v2().alias("age_v2"))


# Ten-year bands (left open, right closed) and their codes; outside -> 5.
BAND10_EDGES = [15, 26, 36, 46, 56, 64]
# Five-year bands (left open, right closed); outside -> 10.
BAND5_EDGES = [15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 64]


def age_bands(age) -> dict[str, F.Column]:
    c = F.col(age) if isinstance(age, str) else age
    return {
        "band10": cut(c, BAND10_EDGES, list(range(5)), other=5).cast("int"),
        "band5": cut(c, BAND5_EDGES, list(range(10)), other=10).cast("int"),
        # As the original feature is coded: the ">= 25 -> 0" step is undone by
        # a later "<= 25 -> 1" step, so only -1 and 1 remain.
        "young": F.when((c < 16) | (c > 64), -1).otherwise(1).cast("int"),
    }


def age_young_fixed(age) -> F.Column:
    """Corrected young flag: -1 outside 16..64, 0 from 25, 1 for 16..24."""
    c = F.col(age) if isinstance(age, str) else age
    return F.when((c < 16) | (c > 64), -1).when(c >= 25, 0).otherwise(1).cast("int")


def feat_age_category(members: DataFrame) -> DataFrame:
    v1, v2 = age_bands(age_v1()), age_bands(age_v2())
    return members.select("msno",
                          *[v1[k].alias(f"v1_{k}") for k in ("band10", "band5", "young")],
                          *[v2[k].alias(f"v2_{k}") for k in ("band10", "band5", "young")])


def feat_city(members: DataFrame) -> DataFrame:
    return members.select("msno", F.col("city").cast("int"),
                          (F.col("city") == 1).cast("int").alias("city_is_1"))


def feat_init_registration(members: DataFrame) -> DataFrame:
    return members.select("msno",
                          month_key("registration_init_time").alias("registration_month"),
                          F.year("registration_init_time").cast("int").alias("registration_year"))


def member_features(members: DataFrame, *kept: str) -> DataFrame:
    """All member features in one projection, with the columns ``kept``."""
    return members.select(
        "msno", *kept, gender_code().alias("gender_code"),
        age_v1().alias("age_v1"), age_v2().alias("age_v2"),
        F.col("city").cast("int").alias("city"), (F.col("city") == 1).cast("int").alias("city_is_1"),
        month_key("registration_init_time").alias("registration_month"),
        F.year("registration_init_time").cast("int").alias("registration_year"))


def transaction_aggregates(clean_txn: DataFrame) -> DataFrame:
    """One row per user with every transaction-derived feature input."""
    return clean_txn.groupBy("msno").agg(
        F.sum("is_auto_renew").cast("bigint").alias("auto_renew_sum"),
        F.max("is_auto_renew").cast("int").alias("auto_renew_max"),
        (F.min("payment_method_id") != F.max("payment_method_id")).alias("_methods_differ"),
        F.mode("payment_method_id", True).cast("int").alias("payment_method"),
        F.sum(F.col("actual_amount_paid").cast("bigint")
              - F.col("plan_list_price").cast("bigint")).alias("_net_paid"),
        F.sum("is_cancel").alias("_cancels"),
        F.min("transaction_date").alias("first_txn"),
        F.max("membership_expire_date").alias("last_expire"))


def transaction_features(clean_txn: DataFrame) -> DataFrame:
    """Auto-renew, payment change, payment method, discount, duration and cancel flags."""
    agg = transaction_aggregates(clean_txn)
    return agg.select(
        "msno", "auto_renew_sum", "auto_renew_max",
        F.coalesce("_methods_differ", F.lit(False)).cast("int").alias("payment_change"),
        "payment_method",
        (F.col("_net_paid") > 0).cast("int").alias("discount"),
        (F.datediff("last_expire", "first_txn") / 30).cast("int").alias("duration_months"),
        (F.col("_cancels") > 0).cast("int").alias("is_cancel"),
        "first_txn")


def feat_delay(members: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """Months from registration to first cleaned transaction, half-even, non-negative."""
    first = clean_txn.groupBy("msno").agg(F.min("transaction_date").alias("first_txn"))
    return delay_from_first(members, first)


def delay_months() -> F.Column:
    return F.abs(F.bround(F.datediff("first_txn", "registration_init_time") / 30.0, 0)).cast("int").alias("delay_months")


def delay_from_first(members: DataFrame, first: DataFrame) -> DataFrame:
    return (members.select("msno", "registration_init_time")
            .join(first.select("msno", "first_txn"), on="msno", how="inner")
            .select("msno", delay_months()))
