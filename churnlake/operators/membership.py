"""A user's membership on any date, from the spans in which each of their transactions is the last.

``spans`` holds one row per user and day with transactions: from that day until the next one, the
user's membership ends on ``last_expire``.  A question about one date, or about every month's end, then
is a filter on spans instead of one pass over all transactions per date.  The windows run
over a user's days, so their length is bounded by the calendar, however many rows a shared account has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRACE_DAYS = 30


def spans(txn: DataFrame) -> DataFrame:
    """Per user and transaction day: the state until ``until`` (exclusive, null for the last one).

    The day's last row decides: the one with the latest expire date.  ``paid`` tells whether the day has a
    row that is no cancellation, ``next_payment`` is the next such day, ``previous_expire`` the state before.
    """
    days = txn.groupBy("msno", F.col("transaction_date").alias("day")).agg(
        F.max("membership_expire_date").alias("last_expire"), (F.min("is_cancel") == 0).alias("paid"))
    order = Window.partitionBy("msno").orderBy("day")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return days.select("msno", "day", "last_expire", "paid", F.lead("day").over(order).alias("until"),
                       F.lag("last_expire").over(order).alias("previous_expire"),
                       F.min(F.when(F.col("paid"), F.col("day"))).over(later).alias("next_payment"),
                       F.min("day").over(Window.partitionBy("msno")).alias("first_day"))


def due_users(txn: DataFrame) -> DataFrame:
    """(month, msno, last_expire, first_day, is_churn): users whose membership ended in a month, and whether they left.

    Who is due in a month is judged on the day before it begins, so each span decides one month at most: the
    one in which its membership ends.  ``is_churn`` is null where the outcome cannot be seen yet.
    """
    horizon = txn.agg(F.max("transaction_date")).first()[0]
    month = F.trunc("last_expire", "month")
    due = (spans(txn).withColumn("month", month)
           .filter((F.col("day") < F.col("month")) & (F.col("until").isNull() | (F.col("until") >= F.col("month")))
                   & (F.col("month") <= F.lit(horizon))))
    late = F.datediff("next_payment", "last_expire") > GRACE_DAYS
    left = F.when(F.col("next_payment").isNotNull(), late.cast("int")).when(F.date_add("last_expire", GRACE_DAYS) <= F.lit(horizon), 1)
    return due.select("month", "msno", "last_expire", "first_day", left.alias("is_churn"))


def monthly_churn(txn: DataFrame) -> DataFrame:
    """Of the users whose membership ended in a month, how many did not renew within 30 days."""
    counts = due_users(txn).groupBy("month").agg(
        F.count("*").alias("due"), F.count_if(F.col("is_churn") == 1).alias("churned"),
        F.count_if(F.col("is_churn") == 0).alias("renewed"), F.count_if(F.col("is_churn").isNull()).alias("undecided"))
    return counts.withColumn("churn_share", F.when(F.col("undecided") == 0, F.col("churned") / F.col("due")))


def listening_before_end(txn: DataFrame, logs: DataFrame, weeks: int = 12) -> DataFrame:
    """Listening of churned and renewing users in each week before their membership ended.

    Ends without logs in a week count as zero.  Left out are ends whose weeks the logs or the user's
    own history do not cover.
    """
    first, last = logs.agg(F.min("date"), F.max("date")).first()
    start = F.date_sub("last_expire", 7 * weeks)
    ends = due_users(txn).filter(F.col("is_churn").isNotNull() & (start >= F.lit(first)) & (start >= F.col("first_day"))
                                 & (F.date_sub("last_expire", 1) <= F.lit(last)))
    days = logs.groupBy("msno", "date").agg(F.sum("total_secs").alias("secs"))
    before = F.datediff("last_expire", "date")
    heard = (ends.join(days, "msno").filter(before.between(1, 7 * weeks))
             .groupBy("msno", "month", "is_churn", F.ceil(before / 7).cast("int").alias("week"))
             .agg(F.count("*").alias("days"), F.sum("secs").alias("secs"))
             .groupBy("is_churn", "week").agg(F.count("*").alias("active"), F.sum("days").alias("days"), F.sum("secs").alias("secs")))
    classes = ends.groupBy("is_churn").agg(F.count("*").alias("ends")).withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    per_end = lambda c: F.coalesce(F.col(c), F.lit(0)) / F.col("ends")
    return classes.join(heard, ["is_churn", "week"], "left").select(
        "is_churn", "week", "ends", per_end("active").alias("active_share"), per_end("days").alias("mean_days"), per_end("secs").alias("mean_secs"))


def retention(txn: DataFrame) -> DataFrame:
    """Share of each join month's users who are subscribed at each later month's end, up to the latest transaction."""
    horizon = txn.agg(F.max("transaction_date")).first()[0]
    joined = F.trunc("first_day", "month").alias("join_month")
    ends = lambda first, last: F.transform(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")),
                                           F.last_day)
    since = F.months_between("month_end", F.last_day("join_month")).cast("int").alias("months_since")

    known = (spans(txn).withColumn("last", F.least("last_expire", F.date_sub("until", 1), F.lit(horizon)))
             .filter("last >= day").select(joined, "day", "last", F.explode(ends("day", "last")).alias("month_end"))
             .filter("month_end between day and last"))
    subscribed = known.groupBy("join_month", since).agg(F.count("*").alias("subscribed"))
    users = txn.groupBy("msno").agg(F.min("transaction_date").alias("first_day")).groupBy(joined).agg(F.count("*").alias("users"))
    months = (users.select("join_month", "users", F.explode(ends("join_month", F.lit(horizon))).alias("month_end"))
              .filter(F.col("month_end") <= F.lit(horizon)).select("join_month", since, "users"))
    return (months.join(subscribed, ["join_month", "months_since"], "left")
            .withColumn("subscribed", F.coalesce("subscribed", F.lit(0)))
            .select("join_month", "months_since", "users", "subscribed", (F.col("subscribed") / F.col("users")).alias("retention")))


def renewal_habits(clean_txn: DataFrame, as_of: str) -> DataFrame:
    """Renewals per user up to ``as_of``, and how long after the end of the membership the last one came.

    A renewal is a day, later than the user's first, with a row that is no cancellation.
    """
    end = dt.date.fromisoformat(as_of)
    days = spans(clean_txn.filter(F.col("transaction_date") <= F.lit(end)))
    renewal = F.col("paid") & (F.col("day") > F.col("first_day"))
    users = days.groupBy("msno").agg(
        F.count_if(renewal).alias("renewals"), F.max(F.when(renewal, F.col("day"))).alias("last_renewal"),
        F.max_by("previous_expire", F.when(renewal, F.col("day"))).alias("ended"), F.min("day").alias("first_day"))
    known = F.datediff(F.lit(end), "first_day")
    return users.select("msno", "renewals", "last_renewal", F.datediff("last_renewal", "ended").alias("days_to_renewal"),
                        F.when(known > 0, 365.0 * F.col("renewals") / known).alias("renewals_per_year"))


def spells(clean_txn: DataFrame, horizon: dt.date) -> DataFrame:
    """Unbroken memberships: a payment more than 30 days after the last end starts a new one."""
    order = ["membership_expire_date", "txn_id"]
    payment = F.col("is_cancel") == 0
    days = clean_txn.groupBy("msno", F.col("transaction_date").alias("day")).agg(
        F.min_by("is_auto_renew", F.struct(*order)).alias("auto_renew"), F.count_if(payment).alias("payments"),
        F.sum(F.when(payment, F.col("actual_amount_paid")).otherwise(0).cast("bigint")).alias("paid"))
    states = spans(clean_txn).select("msno", "day", "last_expire", (
        F.col("previous_expire").isNull() | (F.col("paid") & (F.datediff("day", "previous_expire") > GRACE_DAYS))).alias("starts"))
    by_day, by_spell = Window.partitionBy("msno").orderBy("day"), Window.partitionBy("msno").orderBy("spell")
    numbered = states.withColumn("spell", F.sum(F.col("starts").cast("int")).over(by_day).cast("int")).join(days, ["msno", "day"])
    found = numbered.groupBy("msno", "spell").agg(
        F.min("day").alias("start_date"), F.max_by("last_expire", "day").alias("end_date"), F.min_by("auto_renew", "day").alias("auto_renew"),
        F.sum("payments").alias("payments"), F.sum("paid").alias("paid"))
    return found.select("*", (F.date_add("end_date", GRACE_DAYS) <= F.lit(horizon)).alias("ended"),
                        F.datediff(F.lead("start_date").over(by_spell), "end_date").alias("away_days"))


def survival(found: DataFrame, horizon: dt.date, month: int = 30) -> DataFrame:
    """Kaplan-Meier estimate of how long spells last, with and without automatic renewal.

    Spells are counted by length first, so what is ordered has at most one row per day of the calendar.
    """
    days = F.when(F.col("ended"), F.datediff("end_date", "start_date")).otherwise(
        F.datediff(F.least("end_date", F.lit(horizon)), "start_date"))
    lengths = found.groupBy("auto_renew", days.alias("days")).agg(F.count("*").alias("spells"), F.count_if("ended").alias("endings"))
    longer = Window.partitionBy("auto_renew").orderBy(F.desc("days"))
    stays = 1 - F.col("endings") / F.sum("spells").over(longer)
    lengths = lengths.withColumn("stays", stays)
    # By the month from which a length counts as over, and by the last one that it reaches.
    over = lengths.groupBy("auto_renew", F.ceil(F.col("days") / month).cast("int").alias("month")).agg(
        F.sum("endings").alias("endings"), F.product("stays").alias("stays"))
    reached = lengths.groupBy("auto_renew", F.floor(F.col("days") / month).cast("int").alias("month")).agg(F.sum("spells").alias("spells"))
    months = reached.groupBy("auto_renew").agg(F.explode(F.sequence(F.lit(0), F.max("month"))).alias("month"))
    so_far, from_here = (Window.partitionBy("auto_renew").orderBy(o) for o in (F.asc("month"), F.desc("month")))
    rows = months.join(over, ["auto_renew", "month"], "left").join(reached, ["auto_renew", "month"], "left")
    return rows.select("auto_renew", "month", F.sum(F.coalesce("spells", F.lit(0))).over(from_here).alias("at_risk"),
                       F.sum(F.coalesce("endings", F.lit(0))).over(so_far).alias("endings"),
                       F.product(F.coalesce("stays", F.lit(1.0))).over(so_far).alias("survival"))


def revenue_bridge(clean_txn: DataFrame) -> DataFrame:
    """Monthly change in recurring revenue: new, returning and lost users, and rises and falls of the others."""
    first, horizon = clean_txn.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    payment = F.col("is_cancel") == 0
    worth = F.when(F.col("payment_plan_days") != 0, 30.0 * F.col("actual_amount_paid") / F.col("payment_plan_days")).otherwise(0.0)
    paid = clean_txn.filter(payment).groupBy("msno", F.col("transaction_date").alias("day")).agg(
        F.max_by(worth, F.struct("membership_expire_date", "txn_id")).alias("worth"))
    by_day, by_month = Window.partitionBy("msno").orderBy("day"), Window.partitionBy("msno").orderBy("month")
    states = spans(clean_txn).join(paid, ["msno", "day"], "left").withColumn(
        "worth", F.coalesce(F.last("worth", ignorenulls=True).over(by_day), F.lit(0.0)))
    until = F.least("last_expire", F.date_sub("until", 1), F.lit(horizon))
    subscribed = (states.withColumn("last", until).filter("last >= day")
                  .select("msno", "day", "last", "worth", F.explode(F.sequence(
                      F.trunc("day", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"))
                  .filter("last_day(month) between day and last"))
    next_month = F.add_months("month", 1)
    moves = subscribed.select(
        "month", "worth", F.lag("worth").over(by_month).alias("before"), F.lag("month").over(by_month).alias("previous"),
        (F.lead("month").over(by_month).eqNullSafe(next_month)).alias("stays"))
    same = F.add_months("previous", 1) == F.col("month")
    zero = lambda condition, value: F.sum(F.when(condition, value).otherwise(0.0))
    here = moves.groupBy("month").agg(
        F.count("*").alias("subscribers"), F.sum("worth").alias("closing"), zero(F.col("previous").isNull(), F.col("worth")).alias("gained"),
        zero(~same, F.col("worth")).alias("returned"), zero(same & (F.col("worth") > F.col("before")), F.col("worth") - F.col("before")).alias("raised"),
        zero(same & (F.col("worth") < F.col("before")), F.col("before") - F.col("worth")).alias("lowered"))
    gone = moves.filter("not stays").groupBy(next_month.alias("month")).agg(F.sum("worth").alias("lost"))
    months = clean_txn.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(first), "month"), F.trunc(F.lit(horizon), "month"), F.expr("interval 1 month"))).alias("month")) \
        .filter(F.last_day("month") <= F.lit(horizon))
    rows = months.join(here, "month", "left").join(gone, "month", "left").fillna(0)
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), F.lit(0.0))  # one row per month
    return rows.select("month", "subscribers", opening.alias("opening"), "gained", "returned", "raised", "lowered", "lost", "closing")
