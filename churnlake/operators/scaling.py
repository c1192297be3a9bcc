"""Feature scalers fitted on the training part and applied to every row.

A fitted scaler is a small table, one row per feature: ``center`` and
``scale`` such that scaled = (value - center) / scale, plus ``degenerate``
for a zero spread.  Its size is bounded by the number of features, so it is
kept on the Spark driver and turned into column expressions; it is saved as
a Parquet table next to the model.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.quantiles import exact_quantile_table

KINDS = ("minmax", "standard", "robust")


def fit_scaler(train: DataFrame, features: list[str], kind: str = "minmax") -> dict[str, dict]:
    """Statistics of each feature over the training rows, NULLs ignored."""
    if kind not in KINDS:
        raise ValueError(f"unknown scaler {kind!r}")
    params: dict[str, dict] = {}
    if kind == "minmax":
        row = train.agg(*[a for i, c in enumerate(features) for a in (
            F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}"))]).first()
        for i, c in enumerate(features):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            spread = None if lo is None else hi - lo
            params[c] = {"center": lo, "scale": spread, "degenerate": "zero" if spread == 0 else None}
    elif kind == "standard":
        row = train.agg(*[a for i, c in enumerate(features) for a in (
            F.avg(F.col(c).cast("double")).alias(f"m{i}"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"))]).first()
        for i, c in enumerate(features):
            m, s = row[f"m{i}"], row[f"s{i}"]
            params[c] = {"center": m, "scale": s, "degenerate": "zero" if s == 0 else None}
    else:
        q = exact_quantile_table(train, features, [0.25, 0.5, 0.75])
        for c in features:
            q1, md, q3 = q[c]
            spread = None if q1 is None else q3 - q1
            params[c] = {"center": md, "scale": spread, "degenerate": "shift" if spread == 0 else None}
    return params


def scaled_column(c: str, p: dict) -> Column:
    v = F.col(c).cast("double")
    if p["center"] is None:
        return F.lit(None).cast("double")
    if p["degenerate"] == "zero":
        return F.when(v.isNotNull(), F.lit(0.0))
    if p["degenerate"] == "shift":
        return v - F.lit(p["center"])
    return (v - F.lit(p["center"])) / F.lit(p["scale"])


def apply_scaler(df: DataFrame, params: dict[str, dict]) -> DataFrame:
    """Replace each fitted feature column by its scaled value."""
    return df.withColumns({c: scaled_column(c, p) for c, p in params.items()})


def scaled_long(df: DataFrame, params: dict[str, dict], key: str = "msno") -> DataFrame:
    """(key, feature, value, scaled) for every row and fitted feature."""
    feats = list(params)
    wide = df.select(key, *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(feats)],
                     *[scaled_column(c, params[c]).alias(f"s{i}") for i, c in enumerate(feats)])
    pairs = ", ".join(f"'{c}', v{i}, s{i}" for i, c in enumerate(feats))
    return wide.selectExpr(key, f"stack({len(feats)}, {pairs}) as (feature, value, scaled)")


def save_scaler(spark: SparkSession, params: dict[str, dict], kind: str, path: str) -> None:
    rows = [(c, kind, p["center"], p["scale"], p["degenerate"]) for c, p in params.items()]
    (spark.createDataFrame(rows, "feature string, kind string, center double, scale double, degenerate string")
          .coalesce(1).write.mode("overwrite").parquet(path))


def load_scaler(spark: SparkSession, path: str) -> tuple[str, dict[str, dict]]:
    rows = spark.read.parquet(path).collect()
    kind = rows[0]["kind"] if rows else "minmax"
    return kind, {r["feature"]: {"center": r["center"], "scale": r["scale"], "degenerate": r["degenerate"]}
                  for r in rows}


def scaler_path(model_dir: str) -> str:
    return os.path.join(model_dir, "scaler")
