"""Removal of exact repeats from tables in which few rows come twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.session import work_dir

MOST_REPEATED = 4_000_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The rows of ``rows.distinct()``; a row that occurs once is not shuffled.

    Equal rows have equal hashes, so only the hashes are counted first, and only rows whose hash comes
    again are compared.  With more than ``MOST_REPEATED`` such hashes, too many to send to every task,
    all rows are compared.
    """
    work_dir(rows.sparkSession)
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("n")).filter("n > 1").select("_hash").checkpoint()
    if again.count() > MOST_REPEATED:
        return rows.distinct()
    again = F.broadcast(again)
    once, more = (hashed.join(again, "_hash", how) for how in ("left_anti", "left_semi"))
    return once.unionByName(more.distinct()).drop("_hash")
