"""Per-user ordered operators on transactions: subscribed days and churn labels.

``lag_by_day`` gives each row the value of the previous row of the same user
in a total order whose leading column is a date.  A plain window over the
user would put all rows of a hot user (a shared or automated account) into
one task.  Instead the window runs over (user, day) - groups bounded by
what one user does in a day - and the first row of each day takes the last
value of the user's previous active day from a small per-(user, day)
aggregate, whose window holds at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_by_day(df: DataFrame, key: str, day_col: str, order_cols: list[str],
               value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the previous row per ``key``.

    Rows are ordered by ``day_col`` then ``order_cols`` (which must make the
    order total).  NULL on a key's first row.
    """
    in_day = Window.partitionBy(key, day_col).orderBy(*order_cols)
    ordered = F.struct(*[F.col(c) for c in order_cols])
    per_day = (df.groupBy(key, day_col)
                 .agg(F.max_by(value_col, ordered).alias("_day_last")))
    by_day = Window.partitionBy(key).orderBy(day_col)
    per_day = per_day.select(key, day_col, F.lag("_day_last").over(by_day).alias("_prev_day_last"))
    tagged = (df.withColumn("_rn", F.row_number().over(in_day))
                .withColumn("_prev_in_day", F.lag(value_col).over(in_day)))
    return (tagged.join(per_day, on=[key, day_col], how="inner")
                  .withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_prev_day_last"))
                                        .otherwise(F.col("_prev_in_day")))
                  .drop("_rn", "_prev_in_day", "_prev_day_last"))


PERIOD_COLUMNS = ["txn_id", "msno", "transaction_date", "membership_expire_date",
                  "is_cancel", "prev_expire", "periods"]


def subscribe_period(txn: DataFrame) -> DataFrame:
    """Days of paid membership each transaction adds.

    Per user, rows are ordered by transaction_date, membership_expire_date,
    txn_id.  A payment adds expire - transaction_date days; a cancellation
    adds expire - previous expire (usually negative), NULL on the first row.
    """
    with_prev = lag_by_day(txn, "msno", "transaction_date",
                           ["membership_expire_date", "txn_id"],
                           "membership_expire_date", "prev_expire")
    periods = (F.when(F.col("is_cancel") == 0,
                      F.datediff("membership_expire_date", "transaction_date"))
                .otherwise(F.datediff("membership_expire_date", "prev_expire")))
    return with_prev.withColumn("periods", periods.cast("int")).select(*PERIOD_COLUMNS)


def total_periods(txn: DataFrame) -> DataFrame:
    """Per user, the sum of the days that ``subscribe_period`` gives each transaction.

    Only a day's first row looks at an earlier day, for the latest expire date there.  So rows are
    shuffled by user and day, and just one row for each day goes on to its user.
    """
    in_day = Window.partitionBy("msno", "transaction_date").orderBy("membership_expire_date", "txn_id")
    by_day = Window.partitionBy("msno").orderBy("transaction_date")
    first_cancel = (F.col("_rn") == 1) & (F.col("is_cancel") != 0)
    added = (F.when(F.col("is_cancel") == 0, F.datediff("membership_expire_date", "transaction_date"))
              .otherwise(F.datediff("membership_expire_date", "_prev")))
    days = (txn.select("msno", "transaction_date", "membership_expire_date", "is_cancel", F.row_number().over(in_day).alias("_rn"),
                       F.lag("membership_expire_date").over(in_day).alias("_prev"))
            .groupBy("msno", "transaction_date")
            .agg(F.sum(added).alias("_in_day"), F.max("membership_expire_date").alias("_last"),
                 F.max(F.when(first_cancel, F.col("membership_expire_date"))).alias("_first_cancel")))
    days = days.select("msno", "_in_day", F.datediff("_first_cancel", F.lag("_last").over(by_day)).alias("_from_before"))
    both = F.coalesce(F.col("_in_day") + F.col("_from_before"), "_in_day", "_from_before")
    return days.groupBy("msno").agg(F.sum(both).cast("bigint").alias("total_periods"))


def subscribe_period_by_expire(filtered_txn: DataFrame) -> DataFrame:
    """Variant ordered by expire date with the cancel difference reversed.

    Per user, rows ordered by membership_expire_date, txn_id; a cancellation
    adds previous expire - expire.  Meant for plan-length-filtered rows.
    """
    with_prev = lag_by_day(filtered_txn, "msno", "membership_expire_date", ["txn_id"],
                           "membership_expire_date", "prev_expire")
    periods = (F.when(F.col("is_cancel") == 0,
                      F.datediff("membership_expire_date", "transaction_date"))
                .otherwise(F.datediff("prev_expire", "membership_expire_date")))
    return with_prev.withColumn("periods", periods.cast("int")).select(*PERIOD_COLUMNS)


def churn_label(txn: DataFrame, as_of: str = "2017-03-31", horizon: str | None = None) -> DataFrame:
    """Churn as of a cut-off: no renewal within 30 days after membership ends.

    E = expire date of the user's last transaction on or before ``as_of``
    (order: transaction_date, expire, txn_id), so a cancellation moves the
    end.  N = first non-cancel transaction after ``as_of``.  Label 0 when
    N - E <= 30 days, 1 when later or when no N exists although the data
    reach 30 days past E (``horizon``, default the latest transaction date),
    NULL while the outcome cannot be seen yet.  One aggregate per user:
    both values are partial aggregates, so a hot user costs no more than any
    other group.
    """
    a = dt.date.fromisoformat(as_of)
    if horizon is None:
        h = txn.agg(F.max("transaction_date")).first()[0]
    else:
        h = dt.date.fromisoformat(horizon)
    before = F.col("transaction_date") <= F.lit(a)
    order = F.when(before, F.struct("transaction_date", "membership_expire_date", "txn_id"))
    per_user = (txn.groupBy("msno")
                   .agg(F.max_by("membership_expire_date", order).alias("last_expire"),
                        F.count_if(before).alias("_n_before"),
                        F.min(F.when((F.col("transaction_date") > F.lit(a))
                                     & (F.col("is_cancel") == 0),
                                     F.col("transaction_date"))).alias("next_renewal"))
                   .filter(F.col("_n_before") > 0))
    gap = F.datediff("next_renewal", "last_expire")
    label = (F.when(F.col("next_renewal").isNotNull(), F.when(gap <= 30, 0).otherwise(1))
              .when(F.date_add("last_expire", 30) <= F.lit(h), 1))
    return per_user.select("msno", "last_expire", "next_renewal", label.cast("int").alias("is_churn"))
