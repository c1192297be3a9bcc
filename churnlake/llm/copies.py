"""Exact copies of documents, with frequent texts settled before any shuffle.

Texts are equal when they agree after every run of ASCII white space became one space.  A
Misra-Gries summary of ``COUNTERS`` digests per task finds every digest that more than one row
in ``COUNTERS`` + 1 carries.  Exact counts confirm them, and the confirmed ones, at most
``COUNTERS``, are broadcast: their copies are answered where they lie.  All other digests are
grouped by an ordinary shuffle, in which no key is hot.

A missing text counts as empty.  Of equal texts the row with the smallest doc_id stays, rows without
one last; if that doc_id repeats, the first such row stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.session import work_dir

COUNTERS = 1024


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries: take the largest count that finds no counter off all others."""
    if len(counts) <= counters:
        return counts
    counts = counts - counts.nlargest(counters + 1).iloc[-1]
    return counts[counts > 0]


def frequent_values(rows: DataFrame, column: str, counters: int = COUNTERS) -> pd.Series:
    """At most ``counters`` values, among them all that more than one row in ``counters`` + 1 holds."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = _reduce(held.add(batch[column].value_counts(), fill_value=0), counters)
        yield pd.DataFrame({column: held.index, "held": held.to_numpy("int64")})

    kind = rows.schema[column].dataType.simpleString()
    merged = rows.select(column).mapInPandas(summarise, f"{column} {kind}, held long").groupBy(column).agg(F.sum("held").alias("held"))
    top = merged.orderBy(F.desc("held"), column).limit(counters + 1).toPandas()
    return _reduce(top.set_index(column)["held"], counters)


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row the doc_id that stays of its group, the group's size, and whether this row stays."""
    spark = docs.sparkSession
    work_dir(spark)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = [F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("stays"),
              F.count("*").alias("group_size")]

    names = [(bytes(d),) for d in frequent_values(rows, "digest", counters).index]
    candidates = F.broadcast(spark.createDataFrame(names, "digest binary"))  # at most ``counters`` rows
    total = rows.count()
    frequent = F.broadcast(rows.join(candidates, "digest").groupBy("digest").agg(*groups)
                           .filter(F.col("group_size") * (counters + 1) > total))
    rest = rows.join(frequent, "digest", "left_anti")
    answered = rows.join(frequent, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*groups), "digest"))
    return answered.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                           (F.col("row") == F.col("stays.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of exact copies of every document."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
