"""Listening-log operators: row shares, per-user profiles, gaps and streaks.

Everything here keys on the user, and one shared device account may hold a
large share of all rows.  The per-user work is therefore expressed as
aggregates (combined map-side before the shuffle) or first collapses a
user's rows to one row per listening day, which bounds every window by the
number of calendar days in the data rather than by the user's row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.arith import row_sum, safe_ratio
from churnlake.functions.binning import cut
from churnlake.functions.dates import month_key
from churnlake.sources.schemas import LOG_METRICS, PLAY_BUCKETS, PLAY_COUNTS

def total_plays():
    """Sum of the five play-length buckets of a row."""
    return row_sum([F.col(c).cast("bigint") for c in PLAY_BUCKETS])


def share_columns(prefix: str = "") -> dict[str, F.Column]:
    """Row-level play shares: skipped, partial and full plays, plays per song."""
    t = row_sum([F.col(f"{prefix}{c}").cast("double") for c in PLAY_BUCKETS])
    return {
        "per_25": safe_ratio(F.col(f"{prefix}num_25"), t),
        "per_25_75": safe_ratio(F.col(f"{prefix}num_50") + F.col(f"{prefix}num_75"), t),
        "per_100": safe_ratio(F.col(f"{prefix}num_985") + F.col(f"{prefix}num_100"), t),
        "plays_per_unique": safe_ratio(t, F.col(f"{prefix}num_unq")),
    }


def play_length_share(logs: DataFrame) -> DataFrame:
    """Per log row: total plays, the three play-length shares and plays per song."""
    shares = share_columns()
    return logs.select("msno", "date", "ingested_at",
                       total_plays().cast("bigint").alias("total_plays"),
                       *[v.alias(k) for k, v in shares.items()])


def unique_allocation(logs: DataFrame) -> DataFrame:
    """Split each row's distinct songs over the play buckets in proportion to plays."""
    t = total_plays()
    unq = {b: safe_ratio(F.col(f"num_{b}"), t) * F.col("num_unq")
           for b in ["25", "50", "75", "985", "100"]}
    with_unq = logs.select("msno", "date", "ingested_at",
                           *[v.alias(f"unq_{b}") for b, v in unq.items()])
    u = row_sum([f"unq_{b}" for b in unq])
    return with_unq.select("*", *[safe_ratio(F.col(f"unq_{b}"), u).alias(f"unq_pct_{b}")
                                  for b in unq])


def log_avg_per_user(logs: DataFrame) -> DataFrame:
    """Per user: log rows and the mean of each play count and seconds."""
    return logs.groupBy("msno").agg(
        F.count("*").alias("log_rows"),
        *[F.avg(c).alias(f"avg_{c}") for c in LOG_METRICS])


def user_log_profile(clean_logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled user: means and sums of every metric and mean play shares."""
    shares = share_columns()
    rows = clean_logs.select("msno", *LOG_METRICS, *[v.alias(k) for k, v in shares.items()])
    aggs = [F.count("*").alias("log_days")]
    for c in LOG_METRICS:
        total_type = "double" if c == "total_secs" else "bigint"
        aggs += [F.avg(c).alias(f"mean_{c}"), F.sum(c).cast(total_type).alias(f"sum_{c}")]
    aggs += [F.avg(k).alias(f"mean_{k}") for k in shares]
    profile = rows.groupBy("msno").agg(*aggs)
    return labels.select("msno", "is_churn").join(profile, on="msno", how="inner")


def user_log_group(clean_logs: DataFrame) -> DataFrame:
    """Typical monthly listening: means over a user's active months.

    First per (user, month): rows, mean of each play count and summed
    seconds; then per user the mean over months, and play shares of the
    monthly means.
    """
    monthly = (clean_logs.groupBy("msno", month_key("date").alias("month"))
               .agg(F.count("*").alias("rows"),
                    *[F.avg(c).alias(c) for c in PLAY_COUNTS],
                    F.sum("total_secs").alias("secs")))
    per_user = monthly.groupBy("msno").agg(
        F.avg("rows").alias("log_count"), F.avg("secs").alias("total_secs"),
        *[F.avg(c).alias(f"m_{c}") for c in PLAY_COUNTS])
    shares = share_columns("m_")
    return per_user.select("msno", "log_count", "total_secs",
                           *[v.alias(k) for k, v in shares.items()])


def listening_days(logs: DataFrame) -> DataFrame:
    """(msno, date, rows): one row per user and listening day."""
    return logs.groupBy("msno", "date").agg(F.count("*").alias("rows"))


def max_login_gap(logs: DataFrame) -> DataFrame:
    """(msno, max_gap): the longest break in days between a user's listening days.

    Repeated dates add a gap of 0 and a single day gives 0, so the result only
    depends on the distinct days, which is what the window runs over.
    """
    days = logs.select("msno", "date").distinct()
    w = Window.partitionBy("msno").orderBy("date")
    gaps = days.select("msno", F.datediff("date", F.lag("date").over(w)).alias("gap"))
    return gaps.groupBy("msno").agg(
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap"))


GAP_EDGES = [0, 8, 16, 31, 121, 366, None]


def gap_category() -> F.Column:
    return cut("max_gap", GAP_EDGES, [0, 1, 2, 3, 4, 5], right=False).cast("int").alias("gap_category")


def long_gap(logs: DataFrame) -> DataFrame:
    """Longest break and its six-level category ([0,8), [8,16), ..., 366+)."""
    return max_login_gap(logs).select("*", gap_category())


def log_features(logs: DataFrame, clean: F.Column) -> DataFrame:
    """``long_gap`` and ``user_log_group`` of the rows that are ``clean``, with each user's count of all rows.

    The logs are shuffled once, as one row for each user and month, which holds its listening days as bits.
    """
    kept = lambda c: F.when(clean, F.col(c))
    days = F.bit_or(F.when(clean, F.expr("shiftleft(1, day(date) - 1)")))
    monthly = logs.groupBy("msno", month_key("date").alias("month")).agg(
        F.count("*").alias("all_rows"), F.count_if(clean).alias("rows"), F.sum(kept("total_secs")).alias("secs"),
        *[F.sum(kept(c)).alias(c) for c in PLAY_COUNTS], days.alias("days"))
    month_start = F.make_date(F.floor(F.col("month") / 100).cast("int"), F.col("month") % 100, F.lit(1))
    active = monthly.withColumn("day", F.expr("filter(sequence(0, 30), d -> (days & shiftleft(1, d)) != 0)")).withColumns({
        "first": F.date_add(month_start, F.array_min("day")), "last": F.date_add(month_start, F.array_max("day")),
        "inner": F.expr("array_max(zip_with(slice(day, 2, 31), day, (a, b) -> a - b))")})
    earlier = Window.partitionBy("msno").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    per_user = (active.withColumn("gap", F.greatest("inner", F.datediff("first", F.max("last").over(earlier))))
                .groupBy("msno").agg(
                    F.sum("all_rows").alias("log_rows"), F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap"),
                    F.avg(F.when(F.col("rows") > 0, F.col("rows"))).alias("log_count"), F.avg("secs").alias("total_secs"),
                    *[F.avg(F.try_divide(F.col(c), F.col("rows"))).alias(f"m_{c}") for c in PLAY_COUNTS])
                .filter(F.col("log_count").isNotNull()))
    return per_user.select("msno", "log_rows", "max_gap", gap_category(), "log_count", "total_secs",
                           *[v.alias(k) for k, v in share_columns("m_").items()])


def inactivity_flags(logs: DataFrame) -> DataFrame:
    """Flags for longest breaks of at least 7, 15, 30 and 90 days."""
    g = max_login_gap(logs)
    flags = {"seven_days": 7, "days15": 15, "a_month": 30, "days90": 90}
    return g.select("msno", "max_gap",
                    *[(F.col("max_gap") >= d).cast("int").alias(k) for k, d in flags.items()])


def longest_streak(logs: DataFrame) -> DataFrame:
    """Longest run of rows on consecutive or repeated days, counted in rows.

    Days are collapsed to (user, date, rows); consecutive days share the
    anchor date - dense index, so each island is one group.
    """
    days = listening_days(logs)
    w = Window.partitionBy("msno").orderBy("date")
    islands = days.withColumn("_anchor", F.date_sub("date", F.row_number().over(w)))
    runs = islands.groupBy("msno", "_anchor").agg(F.sum("rows").alias("run"))
    return runs.groupBy("msno").agg(F.max("run").cast("bigint").alias("max_streak"))


SATISFACTION_EDGES = [None, -1.5, -0.5, 0.5, 1.5, None]
SATISFACTION_LABELS = ["Very Dissatisfied", "Dissatisfied", "Neutral", "Satisfied", "Very Satisfied"]


def user_satisfaction(logs: DataFrame, nth: int = 2) -> DataFrame:
    """Relative change of seconds from a user's ``nth`` row to the last row.

    Rows are ordered by date, ingested_at, total_secs.  satis = 2 (l - f) /
    (l + f); one row gives 0; l + f = 0 gives NULL.  The early row comes
    from a ``row_number <= nth`` filter, which Spark evaluates as a group limit
    before the shuffle; the last row and the count are plain aggregates.
    """
    order = ["date", "ingested_at", "total_secs"]
    w = Window.partitionBy("msno").orderBy(*order)
    early = (logs.select("msno", "total_secs", F.row_number().over(w).alias("_rn"))
                 .filter(F.col("_rn") <= nth).filter(F.col("_rn") == nth)
                 .select("msno", F.col("total_secs").alias("f")))
    last = logs.groupBy("msno").agg(
        F.count("*").alias("_n"),
        F.max_by("total_secs", F.struct(*order)).alias("l"))
    joined = last.join(early, on="msno", how="left")
    satis = (F.when(F.col("_n") == 1, F.lit(0.0))
              .otherwise(F.try_divide(2.0 * (F.col("l") - F.col("f")), F.col("l") + F.col("f"))))
    out = joined.select("msno", satis.alias("satis"))
    return out.withColumn("category", cut("satis", SATISFACTION_EDGES, SATISFACTION_LABELS))


def hazard_flags(logs: DataFrame, d1: str = "2016-09-27", d2: str = "2017-01-28",
                 d3: str = "2017-03-25") -> DataFrame:
    """Activity on service-wide drop days: on D1, and on all of D1, D2 and D3."""
    days = [dt.date.fromisoformat(d) for d in (d1, d2, d3)]
    on = [F.max((F.col("date") == F.lit(d)).cast("int")) for d in days]
    per_user = logs.groupBy("msno").agg(*[o.alias(f"_on{i}") for i, o in enumerate(on)])
    return per_user.select("msno", F.col("_on0").alias("hazard"),
                           F.least("_on0", "_on1", "_on2").alias("hazard3"))


def share_flags(profile: DataFrame) -> DataFrame:
    """Frequent skippers (mean skip share >= 0.15) and rare repeaters (<= 1.5 plays per song)."""
    return profile.select(
        "msno",
        F.coalesce((F.col("mean_per_25") >= 0.15).cast("int"), F.lit(0)).alias("skip15"),
        F.coalesce((F.col("mean_plays_per_unique") <= 1.5).cast("int"), F.lit(0)).alias("stranger"))


def recency_score(logs: DataFrame, start: str = "2015-01-01", end: str = "2017-03-31") -> DataFrame:
    """Mean linear and squared recency weight of a user's log rows in [start, end]."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    span = (e - s).days
    w = F.datediff("date", F.lit(s)) / F.lit(float(span))
    inside = logs.filter(F.col("date").between(F.lit(s), F.lit(e))).select("msno", w.alias("w"))
    return inside.groupBy("msno").agg(F.avg("w").alias("recency"),
                                      F.avg(F.col("w") * F.col("w")).alias("recency_sq"))


def daily_active(logs: DataFrame) -> DataFrame:
    """Per listening day: log rows and distinct users."""
    return logs.groupBy("date").agg(F.count("*").alias("rows"),
                                    F.countDistinct("msno").alias("users"))


def daily_active_drops(daily: DataFrame) -> DataFrame:
    """Days whose row count fell against the previous day present, largest drop first.

    The input holds one row per calendar day, so the ordered windows here run
    over a table bounded by the length of the calendar, not by the data.
    """
    w = Window.orderBy("date")
    diffs = daily.select("date", "rows", (F.col("rows") - F.lag("rows").over(w)).alias("diff"))
    drops = diffs.filter(F.col("diff") < 0)
    r = Window.orderBy(F.col("diff").asc(), F.col("date").asc())
    return drops.select("date", "rows", F.col("diff").cast("bigint").alias("diff"),
                        F.row_number().over(r).cast("int").alias("rank"))


def approx_daily_users(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and HyperLogLog++ distinct users, capped by rows."""
    agg = logs.groupBy("date").agg(F.count("*").alias("rows"),
                                   F.approx_count_distinct("msno", rsd).alias("u"))
    return agg.select("date", "rows", F.least("u", "rows").cast("bigint").alias("users_approx"))
