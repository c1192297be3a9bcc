"""Structured Streaming ingestion of daily listening logs.

Log files land in a folder in any order, however late.  Each micro-batch is
handed to ``foreachBatch``, which drops exact repeats within the batch and
against the clean rows that other batches wrote for the months it touches:

* valid rows go to ``<out>/clean/batch_id=<n>/log_month=<m>``, invalid rows
  to ``<out>/quarantine/batch_id=<n>``; a batch's folder is overwritten
  when the batch is replayed after a restart, so every batch lands exactly
  once;
* optionally the per-day totals of every listening day the batch touched
  are recomputed from the clean table and written to ``<out>/daily/batch_id=<n>``;
  a day's latest row counts, so late and restated rows update the day they belong to;
* optionally every user the batch touched gets a new row in ``<out>/activity/batch_id=<n>``, merged from
  their latest earlier row and the batch.  It holds the user's listening days, at most one for each
  day of the calendar, so a late row can still split a break.

Progress lives in the query's checkpoint folder; stopping at any point and restarting resumes without loss or
repeats.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from churnlake.functions.dates import month_key
from churnlake.session import path_exists
from churnlake.sources import schemas
from churnlake.sources.ingest import validate_user_logs

LOG_COLUMNS = [f.name for f in schemas.USER_LOGS]
DAILY_SCHEMA = "date date, rows bigint, users bigint, plays bigint, secs double"


def log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw log rows as a stream."""
    return (spark.readStream.schema(schemas.USER_LOGS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def without_landed(clean: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows of ``clean`` that no other batch has written yet.

    The batch's own folder is left out, so a replay after a restart gives the same rows.
    """
    spark = clean.sparkSession
    if not path_exists(spark, path):
        return clean
    months = [r["log_month"] for r in clean.select("log_month").distinct().collect()]
    landed = (spark.read.schema(StructType([*clean.schema.fields, StructField("batch_id", LongType())]))
              .option("basePath", path).parquet(path)
              .filter(F.col("log_month").isin(months) & (F.col("batch_id") != batch_id)))
    new, old = clean.alias("new"), landed.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in clean.columns]
    return new.join(old, reduce(and_, same), "left_anti")


def daily_totals(clean_logs: DataFrame) -> DataFrame:
    """Per day: distinct rows, distinct users, plays and seconds within 0..86400."""
    plays = sum((F.col(c).cast("bigint") for c in schemas.PLAY_BUCKETS), F.lit(0))
    secs_ok = F.col("total_secs").between(0, 86400)
    return clean_logs.groupBy("date").agg(
        F.count("*").alias("rows"), F.countDistinct("msno").alias("users"),
        F.sum(plays).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(secs_ok, F.col("total_secs"))), F.lit(0.0)).alias("secs"))


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean log table written by the stream (bookkeeping columns dropped)."""
    path = os.path.join(out_dir, "clean")
    return spark.read.option("basePath", path).parquet(path).drop("batch_id", "log_month")


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each day's totals as the latest batch that touched the day left them."""
    path = os.path.join(out_dir, "daily")
    rows = spark.read.schema(f"{DAILY_SCHEMA}, batch_id bigint").option("basePath", path).parquet(path)
    latest = rows.groupBy("date").agg(F.max_by(F.struct("rows", "users", "plays", "secs"), "batch_id").alias("totals"))
    return latest.select("date", "totals.*")


def merged_activity(new_logs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Listening days and row count of each user in ``new_logs``, together with what is ``known`` of them."""
    new = new_logs.groupBy("msno").agg(F.collect_set("date").alias("days"), F.count("*").alias("log_rows"))
    if known is None:
        return new.withColumn("days", F.array_sort("days"))
    old = known.select("msno", F.col("days").alias("old_days"), F.col("log_rows").alias("old_rows"))
    none = F.array().cast("array<date>")
    return new.join(old, "msno", "left").select(
        "msno", F.array_sort(F.array_union("days", F.coalesce("old_days", none))).alias("days"),
        (F.col("log_rows") + F.coalesce("old_rows", F.lit(0))).alias("log_rows"))


def latest_activity(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """Each user's latest days and row count, from batches before ``before`` if given; None without any."""
    path = os.path.join(out_dir, "activity")
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema("msno string, days array<date>, log_rows long, batch_id long").option("basePath", path).parquet(path)
    rows = rows if before is None else rows.filter(F.col("batch_id") < before)
    return rows.groupBy("msno").agg(F.max_by(F.struct("days", "log_rows"), "batch_id").alias("state")).select("msno", "state.*")


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per user: first and last listening day, active days, log rows and the longest break between active days."""
    breaks = F.zip_with(F.expr("slice(days, 2, size(days))"), F.expr("slice(days, 1, size(days) - 1)"), F.datediff)
    return latest_activity(spark, out_dir).select(
        "msno", F.array_min("days").alias("first_day"), F.array_max("days").alias("last_day"),
        F.size("days").cast("long").alias("active_days"), "log_rows", F.coalesce(F.array_max(breaks), F.lit(0)).alias("longest_break"))


def _batch_writer(out_dir: str, with_daily: bool, with_activity: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(LOG_COLUMNS).persist()
        clean, quarantine = validate_user_logs(batch)
        clean = clean.withColumn("log_month", month_key("date"))
        clean = without_landed(clean, os.path.join(out_dir, "clean"), batch_id).persist()
        try:
            clean.write.mode("overwrite").partitionBy("log_month").parquet(
                os.path.join(out_dir, "clean", f"batch_id={batch_id}"))
            quarantine.write.mode("overwrite").parquet(
                os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))
            if with_activity:
                merged_activity(clean, latest_activity(spark, out_dir, batch_id)).write.mode("overwrite").parquet(
                    os.path.join(out_dir, "activity", f"batch_id={batch_id}"))
            if with_daily:
                touched = clean.select("date", "log_month").distinct().collect()
                if touched:
                    days = [r["date"] for r in touched]
                    months = sorted({r["log_month"] for r in touched})
                    path = os.path.join(out_dir, "clean")
                    table = (spark.read.option("basePath", path).parquet(path)
                             .filter(F.col("log_month").isin(months) & F.col("date").isin(days)))
                    daily_totals(table).write.mode("overwrite").parquet(
                        os.path.join(out_dir, "daily", f"batch_id={batch_id}"))
        finally:
            clean.unpersist()
            batch.unpersist()
    return write


def start_log_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     with_daily: bool = False, files_per_batch: int = 1,
                     available_now: bool = True, interval: str = "0 seconds",
                     with_activity: bool = False) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once caught up."""
    writer = (log_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(_batch_writer(out_dir, with_daily, with_activity))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
