"""Ingestion: declared-schema reads, typing, de-duplication and quarantine.

Each ``validate_*`` function splits a raw table into the clean table and a
quarantine table that carries a ``reason`` column.  Both come from one tagged
frame, so the validation rules are written once.  Exact repeats (rows equal
in every column) are collapsed first; together, the clean and the quarantine
outputs hold every distinct input row exactly once.

The ``ingested_*`` helpers write both sides to the store, once for each state of the raw
table, and return the clean one, which the analytical jobs read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.dates import is_valid_yyyymm, parse_yyyymmdd
from churnlake.functions.repeats import distinct_rows
from churnlake.sources import schemas, store
from churnlake.sources.tables import read_raw

Distinct = Callable[[DataFrame], DataFrame]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _null_checks(columns: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"null {c}") for c in columns]


def _date_checks(columns: list[str]) -> list[tuple[Column, str]]:
    return [(parse_yyyymmdd(c).isNull(), f"invalid date {c}") for c in columns]


def _split(tagged: DataFrame, clean_cols: list[Column]) -> tuple[DataFrame, DataFrame]:
    clean = tagged.filter(F.col("reason").isNull()).select(*clean_cols)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def validate_transactions(raw: DataFrame, distinct: Distinct = DataFrame.distinct) -> tuple[DataFrame, DataFrame]:
    """Clean transactions: distinct rows, every column set, both dates real."""
    cols = [f.name for f in schemas.TRANSACTIONS]
    dates = schemas.DATE_COLUMNS["transactions"]
    tagged = distinct(raw).withColumn(
        "reason", _first_reason(_null_checks(cols) + _date_checks(dates)))
    out = [parse_yyyymmdd(c).alias(c) if c in dates else F.col(c) for c in cols]
    return _split(tagged, out)


def validate_user_logs(raw: DataFrame, distinct: Distinct = DataFrame.distinct) -> tuple[DataFrame, DataFrame]:
    """Clean logs: distinct rows over all ten columns, every column set, real date.

    Negative or huge values, spikes and repeated (user, date) sessions stay:
    they are judged later by the cleaning operators, not at ingestion.
    """
    cols = [f.name for f in schemas.USER_LOGS]
    tagged = distinct(raw).withColumn(
        "reason", _first_reason(_null_checks(cols) + _date_checks(["date"])))
    out = [parse_yyyymmdd("date").alias("date") if c == "date" else F.col(c) for c in cols]
    return _split(tagged, out)


def validate_members(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean members: one valid row per msno; conflicting rows go to quarantine.

    Only the identifying and required columns must be set; gender may be NULL
    and sentinel values stay as delivered.  Two distinct valid rows for the
    same msno are both quarantined, since neither can be trusted.
    """
    cols = [f.name for f in schemas.MEMBERS]
    required = ["msno", "city", "bd", "registered_via", "registration_init_time"]
    base = raw.distinct().withColumn(
        "reason", _first_reason(_null_checks(required) + _date_checks(["registration_init_time"])))
    # Valid rows per msno as a grouped count joined back: combined map-side,
    # and a hot msno is split by AQE in the join rather than held by one task.
    valid_rows = base.filter(F.col("reason").isNull() & F.col("msno").isNotNull()) \
        .groupBy("msno").agg(F.count("*").alias("_valid_rows"))
    tagged = base.join(valid_rows, on="msno", how="left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("_valid_rows") > 1), F.lit("conflicting rows for msno"))
        .otherwise(F.col("reason"))).drop("_valid_rows")
    out = [parse_yyyymmdd(c).alias(c) if c == "registration_init_time" else F.col(c) for c in cols]
    return _split(tagged, out)


def validate_churn_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One label per (msno, label_month); contradictory or invalid pairs quarantined.

    Repeated deliveries of the same label collapse.  A pair is rejected as a
    whole when any of its rows is invalid (label not 0/1, month not a real
    yyyyMM) or when its rows disagree.  The quarantine holds the distinct
    offending rows with the reason.
    """
    rows = raw.distinct()
    row_bad = _first_reason(
        _null_checks(["msno", "label_month", "is_churn"])
        + [(~F.col("is_churn").isin(0, 1), "is_churn not 0/1"),
           (~is_valid_yyyymm("label_month"), "invalid label_month")])
    pairs = (rows.withColumn("row_reason", row_bad)
             .groupBy("msno", "label_month")
             .agg(F.min("row_reason").alias("row_reason"),
                  F.min("is_churn").alias("lo"), F.max("is_churn").alias("hi")))
    pairs = pairs.withColumn(
        "reason",
        F.when(F.col("row_reason").isNotNull(), F.col("row_reason"))
        .when(F.col("msno").isNull() | F.col("label_month").isNull(), F.lit("null key"))
        .when(F.col("lo") != F.col("hi"), F.lit("contradictory labels")))
    clean = (pairs.filter(F.col("reason").isNull())
             .select("msno", "label_month", F.col("lo").alias("is_churn")))
    bad_pairs = pairs.filter(F.col("reason").isNotNull()).select("msno", "label_month", "reason")
    quarantine = rows.join(bad_pairs, on=["msno", "label_month"], how="inner")
    # Rows with a NULL key cannot be matched by an equi-join; tag them directly.
    null_keyed = rows.filter(F.col("msno").isNull() | F.col("label_month").isNull()) \
        .withColumn("reason", F.lit("null key"))
    quarantine = quarantine.unionByName(null_keyed)
    return clean, quarantine


VALIDATORS = {
    "transactions": partial(validate_transactions, distinct=distinct_rows),
    "user_logs": partial(validate_user_logs, distinct=distinct_rows),
    "members": validate_members,
    "churn_labels": validate_churn_labels,
}


def clean_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return store.location(spark, f"clean_{name}", data_dir, (name,))


def ingested(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The clean side of one raw table, written once and then read by every job."""
    path = clean_location(spark, data_dir, name)
    if store.is_complete(spark, path):
        return spark.read.parquet(path)
    clean, quarantine = VALIDATORS[name](read_raw(spark, data_dir, name))
    store.stored(spark, f"{path}_quarantine", lambda: quarantine)
    return store.stored(spark, path, lambda: clean)


def quarantined(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The distinct rejected rows of one raw table with the reason of each."""
    ingested(spark, data_dir, name)
    return spark.read.parquet(clean_location(spark, data_dir, name) + "_quarantine")


def ingested_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir, "transactions")


def ingested_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir, "user_logs")


def ingested_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir, "members")


def ingested_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir, "churn_labels")


def labels_for_month(spark: SparkSession, data_dir: str, month: int = 201703) -> DataFrame:
    """(msno, is_churn) of one label month, from the clean label table."""
    return (ingested_labels(spark, data_dir)
            .filter(F.col("label_month") == month)
            .select("msno", "is_churn"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
