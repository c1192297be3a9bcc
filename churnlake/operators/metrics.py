"""Classification and regression quality as aggregates.

Counts are one pass of conditional counts; the ratios follow in the same
projection, with a zero denominator giving 0 (the usual convention for
precision and recall of an empty class).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _zero_div(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, fn, tn with class 1 positive."""
    y, p = F.col(label).cast("int"), F.col(pred).cast("int")
    return df.agg(F.count("*").alias("n"),
                  F.count_if((y == 1) & (p == 1)).alias("tp"),
                  F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"),
                  F.count_if((y == 0) & (p == 0)).alias("tn"))


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    precision = _zero_div(tp, tp + fp)
    recall = _zero_div(tp, tp + fn)
    return counts.select("*", _zero_div(tp + tn, n).alias("accuracy"), precision.alias("precision"),
                         recall.alias("recall")) \
        .withColumn("f1", _zero_div(2 * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall")))


def binary_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """n, the four confusion counts, accuracy, precision, recall and F1."""
    return with_rates(confusion_counts(df, label, pred))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """All four (actual, predicted) cells, empty cells with count 0."""
    c = confusion_counts(df, label, pred)
    return c.selectExpr("stack(4, 1, 1, tp, 0, 1, fp, 1, 0, fn, 0, 0, tn) as (actual, predicted, count)") \
        .select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint"))


def roc_auc(df: DataFrame, score: str, label: str, buckets: int = 256) -> DataFrame:
    """Exact area under the ROC curve with ties counted as one half.

    Rows are collapsed to (score, positives, negatives) per distinct score.
    The distinct scores are cut into value ranges at approximate quantiles;
    negatives below a score are the negatives of all lower ranges (one sum
    per range, ``buckets`` numbers in all) plus a running sum within the
    score's own range.  No window spans more than one range, so the ordered
    work is spread over as many tasks as there are ranges.
    """
    data = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = data.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    cut_row = per_score.agg(F.percentile_approx("s", probs, 10_000).alias("c")).first()
    cuts = sorted(set(cut_row["c"] or []))
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    ranged = per_score.withColumn("b", F.size(F.filter(cut_array, lambda c: c <= F.col("s"))))
    per_range = sorted((r["b"], r["neg"]) for r in
                       ranged.groupBy("b").agg(F.sum("neg").alias("neg")).collect())
    offsets, acc = [], 0
    for b, neg in per_range:
        offsets.append((b, acc))
        acc += neg
    # One row per value range (at most ``buckets``), so the table is broadcast.
    offset_table = df.sparkSession.createDataFrame(offsets, "b int, _offset bigint")
    w = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranged.join(F.broadcast(offset_table), on="b", how="inner")
                    .withColumn("neg_below", F.col("_offset") + F.coalesce(F.sum("neg").over(w), F.lit(0))))
    agg = ranked.agg(F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"),
                     F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"), auc.alias("auc"))


def regression_quality(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, MSE and R^2 about the frame's own mean of the label."""
    m = df.agg(F.avg(label)).first()[0]
    r = F.col(label) - F.col(pred)
    t = F.col(label) - F.lit(m if m is not None else 0.0)
    return df.agg(F.count("*").alias("n"), F.avg(r * r).alias("mse"),
                  (1 - F.sum(r * r) / F.sum(t * t)).alias("r2"))
