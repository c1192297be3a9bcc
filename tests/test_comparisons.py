"""Models judged on later months, several preparations, populations and parameter grids."""

import os
import threading
import time

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlake.operators import modeling
from churnlake.plans import  features
from churnlake.plans import modeling as model_jobs
from churnlake.plans.modeling import FEATURES


def test_shorter_boosted_model_is_the_beginning_of_a_longer_one(spark):
    rows = spark.range(300).select((F.rand(1) > 0.4).cast("double").alias("label"), *[F.rand(i).alias(f"c{i}") for i in range(2, 5)])
    rows = VectorAssembler(inputCols=["c2", "c3", "c4"], outputCol="features").transform(rows).checkpoint()
    fit = lambda n: GBTClassifier(maxIter=n, maxDepth=2, seed=13).setThresholds([0.6, 0.4]).fit(rows)
    cut, short = modeling.first_trees(fit(8), 3), fit(3)
    assert cut.getNumTrees == 3 and cut.getThresholds() == [0.6, 0.4]
    answers = lambda m: [(r.probability, r.prediction) for r in m.transform(rows).select("probability", "prediction").collect()]
    assert answers(cut) == answers(short)


@pytest.fixture
def flipped_labels(small_dir, tmp_path, spark):
    """The same tables with every label of the tested month turned round."""
    for name in ("members", "transactions", "user_logs"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    labels = spark.read.parquet(os.path.join(small_dir, "churn_labels.parquet"))
    labels.withColumn("is_churn", F.when(F.col("label_month") == 201703, 1 - F.col("is_churn")).otherwise(F.col("is_churn"))) \
        .write.parquet(str(tmp_path / "churn_labels.parquet"))
    return str(tmp_path)


def test_alerts_are_added_once_per_membership_end(spark, small_dir, tmp_path):
    out = str(tmp_path / "alerts")
    few = model_jobs.churn_alerts(spark, small_dir, 0.6, out_dir=out)
    stored = lambda: spark.read.parquet(out).count()
    first = few.count()
    assert stored() == first and few.filter("churn_probability <= 0.6 or membership_end is null").count() == 0
    model_jobs.churn_alerts(spark, small_dir, 0.6, out_dir=out)
    assert stored() == first
    more = model_jobs.churn_alerts(spark, small_dir, 0.1, out_dir=out)
    assert stored() == more.count() > first
