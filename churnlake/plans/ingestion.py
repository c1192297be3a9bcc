"""Ingestion jobs: the clean tables every other job reads.

Each job writes its clean table and its quarantine to the store and returns the clean
table.  As long as the raw table does not change, later jobs and sessions read what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.plans.inputs import (INGESTED_LABELS_SQL, INGESTED_MEMBERS_SQL,
                                    INGESTED_TRANSACTIONS_SQL, INGESTED_USER_LOGS_SQL, with_inputs)
from churnlake.sources import ingest


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated transactions; invalid rows are quarantined."""
    return ingest.ingested_transactions(spark, data_dir)


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid member row per msno with a typed registration date."""
    return ingest.ingested_members(spark, data_dir)


def ingest_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated daily listening logs."""
    return ingest.ingested_user_logs(spark, data_dir)


def ingest_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed 0/1 label per user and month."""
    return ingest.ingested_labels(spark, data_dir).select("msno", "label_month", "is_churn")


def quarantined_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Rows of a raw table that ingestion rejected, with the reason."""
    return ingest.quarantined(spark, data_dir, table)


# DuckDB statements of what the ingestion jobs return.

INGEST_TRANSACTIONS_SQL = with_inputs(INGESTED_TRANSACTIONS_SQL, body="SELECT * FROM ingested_transactions")
INGEST_USER_LOGS_SQL = with_inputs(INGESTED_USER_LOGS_SQL, body="SELECT * FROM ingested_user_logs")
INGEST_MEMBERS_SQL = with_inputs(INGESTED_MEMBERS_SQL, body="SELECT * FROM ingested_members")
INGEST_CHURN_LABELS_SQL = with_inputs(INGESTED_LABELS_SQL,
                                      body="SELECT msno, label_month, is_churn FROM ingested_labels")
