"""Exact repeats are removed without moving the rows that occur once."""

from pyspark.sql import functions as F

from churnlake.functions import repeats

ROWS = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", 0.0), (1, None, 0.5), (1, None, 0.5), (None, None, None),
        (None, None, None), (2, "a", float("nan")), (2, "a", float("nan")), (2, "b", 1.0), (3, "b", 1.0)]


def test_rows_are_those_of_distinct(spark, monkeypatch):
    rows = spark.createDataFrame(ROWS, "a int, b string, c double").repartition(3)
    expected = sorted(map(str, rows.distinct().collect()))
    found = lambda: sorted(str(r).replace("-0.0", "0.0") for r in repeats.distinct_rows(rows).collect())
    assert len(expected) == 6 and found() == [r.replace("-0.0", "0.0") for r in expected]
    monkeypatch.setattr(repeats, "MOST_REPEATED", 1)
    assert found() == [r.replace("-0.0", "0.0") for r in expected]


def test_single_rows_stay_in_their_task(spark):
    rows = spark.range(0, 4000, 1, 4).withColumn("task", F.spark_partition_id()).checkpoint()
    kept = repeats.distinct_rows(rows.unionByName(rows.filter("id < 10")))
    moved = kept.filter((F.col("task") != F.spark_partition_id()) & (F.col("id") >= 10))
    assert kept.count() == 4000 and moved.count() == 0
