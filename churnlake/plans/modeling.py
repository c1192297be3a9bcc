"""Modelling jobs: splits, rebalancing, scaling, selection, training, scoring.

All jobs start from the wide training matrix.  Parameters default to the
values the churn study used (seed 13, 20 % test, k = 5 neighbours, min-max
scaling, gradient-boosted trees).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.ranking import global_rank
from churnlake.operators import matrix, metrics, modeling, sampling, scaling, smote, tree_reasons
from churnlake.plans import features as feature_jobs
from churnlake.plans import inputs
from churnlake.session import work_dir
from churnlake.sources import ingest, store

SEED = 13
FEATURES = matrix.FEATURE_COLUMNS


def split_matrix(spark: SparkSession, data_dir: str, seed: int = SEED, stratify: bool = True) -> DataFrame:
    split = sampling.stratified_split(feature_jobs.feature_matrix(spark, data_dir), 0.2, seed, stratify)
    return split


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED, stratify: bool = True) -> DataFrame:
    """Seeded 80/20 split of the matrix keeping the churn share per part."""
    return split_matrix(spark, data_dir, seed, stratify).select("msno", "is_churn", "split")


def _train_part(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return split_matrix(spark, data_dir, seed).filter(F.col("split") == "train")


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """All churners of the training part and as many seeded-random non-churners."""
    train = _train_part(spark, data_dir).select("msno", "is_churn")
    return sampling.undersample_majority(train, seed)


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Training part plus synthetic churners interpolated between near churners."""
    train = modeling.fill_features(_train_part(spark, data_dir), FEATURES)
    arr = modeling.to_array(train, FEATURES, ["msno", "is_churn"])
    return smote.smote(arr, k=k, seed=seed)


def _scaled(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    split = split_matrix(spark, data_dir)
    params = scaling.fit_scaler(split.filter(F.col("split") == "train"), FEATURES, kind)
    return scaling.scaled_long(split, params)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix feature scaled to 0..1 by the training part's range."""
    return _scaled(spark, data_dir, "minmax")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix feature standardised by the training mean and population std."""
    return _scaled(spark, data_dir, "standard")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix feature centred on the training median, divided by the IQR."""
    return _scaled(spark, data_dir, "robust")


def _scaled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_matrix(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    params = scaling.fit_scaler(train, FEATURES, "minmax")
    return scaling.apply_scaler(train, params)


def chi2_scores(scaled_train: DataFrame, features: list[str], label: str = "is_churn") -> DataFrame:
    """Chi-squared score per feature of non-negative values against the label."""
    x = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features}
    aggs = [F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n1")]
    for i, c in enumerate(features):
        aggs += [F.sum(x[c]).alias(f"t{i}"), F.sum(F.when(F.col(label) == 1, x[c]).otherwise(0.0)).alias(f"o{i}")]
    wide = scaled_train.agg(*aggs)
    pairs = ", ".join(f"'{c}', t{i}, o{i}" for i, c in enumerate(features))
    long = wide.selectExpr("n", "n1", f"stack({len(features)}, {pairs}) as (feature, total, o1)")
    n, n1 = F.col("n").cast("double"), F.col("n1").cast("double")
    e1 = n1 / n * F.col("total")
    e0 = (n - n1) / n * F.col("total")
    o0 = F.col("total") - F.col("o1")
    score = (F.when(e1 > 0, (F.col("o1") - e1) ** 2 / e1).otherwise(0.0)
             + F.when(e0 > 0, (o0 - e0) ** 2 / e0).otherwise(0.0))
    return long.select("feature", F.when(F.col("total") != 0, score).alias("score"))


def select_k_best_chi2(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Matrix features ranked by chi-squared score; the top k selected."""
    scores = chi2_scores(_scaled_train(spark, data_dir), FEATURES)
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature").asc())
    return scores.select("feature", "score", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("selected", F.col("rank") <= k)


def gaussian_nb_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-class means and population variances of scaled features."""
    train = _scaled_train(spark, data_dir)
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in FEATURES)
    long = train.selectExpr("is_churn", f"stack({len(FEATURES)}, {pairs}) as (feature, v)")
    per = long.groupBy("is_churn", "feature").agg(F.avg("v").alias("mean"), F.var_pop("v").alias("var"))
    priors = train.groupBy("is_churn").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    priors = priors.select("is_churn", (F.col("rows") / total).alias("prior"))
    return per.join(priors, on="is_churn").select("is_churn", "feature", "prior", "mean", "var")


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feature_jobs.feature_matrix(spark, data_dir)
    return m.select(F.col("is_churn").alias("label"),
                    F.when(F.col("auto_renew_max") == 0, 1).otherwise(0).alias("prediction"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the stand-in rule "no auto-renew means churn" over the matrix."""
    return metrics.binary_metrics(_stand_in(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2 x 2 table of the stand-in rule."""
    return metrics.confusion_matrix(_stand_in(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the longest listening break as a churn score."""
    m = feature_jobs.feature_matrix(spark, data_dir)
    return metrics.roc_auc(m, "max_gap", "is_churn")


def default_model_dir(spark: SparkSession, data_dir: str, model: str = "gbt", **params) -> str:
    """Where the model of these raw tables and parameters is kept."""
    return store.location(spark, f"churn_{model}", data_dir, **params)


def prepared_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The split matrix with NULL features set to -1, checkpointed for reuse."""
    work_dir(spark)
    split = modeling.fill_features(split_matrix(spark, data_dir, seed), FEATURES)
    return split.checkpoint(eager=True)


def train_churn_classifier(spark: SparkSession, data_dir: str, model: str = "gbt",
                           rebalance: str = "smote", scaler: str = "minmax", seed: int = SEED,
                           model_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Train, save and evaluate one churn classifier; train and test quality rows.

    The model, its scaler and the quality rows lie in ``model_dir``, by default in the store.
    There, a model that an earlier session trained on the same tables and parameters is kept.
    """
    changed = {k: v for k, v in {"rebalance": rebalance, "scaler": scaler, "seed": seed, "params": params}.items()
               if v != {"rebalance": "smote", "scaler": "minmax", "seed": SEED, "params": None}[k]}
    path = model_dir or default_model_dir(spark, data_dir, model, **changed)
    quality = os.path.join(path, "quality")
    if model_dir or not store.is_complete(spark, quality):
        fitted, sparams, rows = modeling.train_and_evaluate(
            prepared_split(spark, data_dir, seed), FEATURES, model, rebalance, scaler, seed, params)
        modeling.save(spark, fitted, sparams, scaler, path)
        rows.coalesce(1).write.mode("overwrite").parquet(quality)  # last: it says that the model is complete
    return spark.read.parquet(quality)


def trained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, model: str = "gbt") -> tuple:
    """The saved model, its kind of scaler and the scaler's values; trained first if there is none."""
    path = model_dir or default_model_dir(spark, data_dir, model)
    if not store.is_complete(spark, os.path.join(path, "quality")):
        train_churn_classifier(spark, data_dir, model, model_dir=model_dir)
    return modeling.load(spark, path)


def feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Feature importances of the boosted-tree churn model, ranked."""
    fitted, _, _ = trained_model(spark, data_dir, model_dir)
    rows = modeling.feature_importance(fitted, FEATURES)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def scoring_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The users to score, and the features of those who have all of them."""
    users = spark.read.schema("msno string").parquet(os.path.join(data_dir, "scoring_users.parquet")) \
        .select("msno").filter(F.col("msno").isNotNull()).distinct()
    return users, modeling.fill_features(feature_jobs.user_features(spark, data_dir, users), FEATURES)


def risk_reasons(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How far each feature pushes the churn score of each user to score up or down."""
    fitted, _, params = trained_model(spark, data_dir, model_dir)
    path = os.path.join(model_dir or default_model_dir(spark, data_dir), "model", "stages", "*GBT*", "data")
    trees = tree_reasons.saved_trees(spark, path, list(fitted.stages[-1].treeWeights))
    feats = scoring_features(spark, data_dir)[1]
    values = lambda columns: F.array(*[c.cast("double") for c in columns])
    rows = feats.select("msno", values(F.col(c) for c in FEATURES).alias("shown"),
                        values(scaling.scaled_column(c, params[c]) for c in FEATURES).alias("used"))
    return tree_reasons.reasons(rows, FEATURES, trees)


def score_churn_risk(spark: SparkSession, data_dir: str, k: int | None = None,
                     model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Rank unlabelled users by churn probability from the saved model.

    The ranking is written to ``scores`` and the users without a complete feature set to
    ``unscored``, with the first missing source as the reason; both lie in ``out_dir``, by
    default in the store beside the model.
    """
    fitted, _, params = trained_model(spark, data_dir, model_dir)
    users, feats = scoring_features(spark, data_dir)
    scored = modeling.churn_probability(fitted, feats, FEATURES, params)
    order = [F.col("churn_probability").desc(), F.col("msno").asc()]
    if k is not None:
        ranked = scored.orderBy(*order).limit(k)
        ranked = ranked.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias("risk_rank"))
    else:
        ranked = global_rank(scored, order, "risk_rank")
    out = ranked.select("msno", "churn_probability", "risk_rank")
    target = out_dir or store.location(spark, "churn_risk", data_dir, (*store.RAW_TABLES, "scoring_users"), k=k, model=model_dir)
    out.write.mode("overwrite").parquet(os.path.join(target, "scores"))
    unscored_users(spark, data_dir, users).write.mode("overwrite").parquet(os.path.join(target, "unscored"))
    return spark.read.parquet(os.path.join(target, "scores"))


def unscored_users(spark: SparkSession, data_dir: str, users: DataFrame) -> DataFrame:
    """Users lacking a feature source, with the first missing one as the reason."""
    members = inputs.members(spark, data_dir).select("msno").withColumn("_m", F.lit(1))
    txn = inputs.clean_transactions(spark, data_dir).select("msno").distinct().withColumn("_t", F.lit(1))
    logs = inputs.iqr_logs(spark, data_dir).select("msno").distinct().withColumn("_l", F.lit(1))
    j = users.join(members, "msno", "left").join(txn, "msno", "left").join(logs, "msno", "left")
    reason = (F.when(F.col("_m").isNull(), "no member row")
              .when(F.col("_t").isNull(), "no cleaned transactions")
              .when(F.col("_l").isNull(), "no cleaned logs"))
    return j.select("msno", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _gaussian(seed_cols, seed: int) -> F.Column:
    """Standard normal from two seeded uniforms (Box-Muller)."""
    from churnlake.functions.ranking import seeded_uniform
    key = F.concat_ws("#", *seed_cols)
    u1 = seeded_uniform(key, seed)
    u2 = seeded_uniform(key, seed + 1)
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def _local_fits(features: list[str], kernel_width: float, samples: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Weights of each user whose ``samples`` rows follow one another, many users at once."""
    names = ["intercept", *features]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows[features].to_numpy(dtype=float).reshape(-1, samples, len(features))
        y, d = (rows[c].to_numpy(dtype=float).reshape(-1, samples) for c in ("p", "dist"))
        w = np.sqrt(np.exp(-(d ** 2) / kernel_width ** 2))
        xw = np.concatenate([np.ones((*y.shape, 1)), x], axis=2) * w[:, :, None]
        # Weighted ridge least squares: a small, well-posed system per user.
        a = xw.transpose(0, 2, 1) @ xw + 1e-3 * np.eye(len(names))
        b = xw.transpose(0, 2, 1) @ (y * w)[:, :, None]
        return pd.DataFrame({"msno": np.repeat(rows["msno"].to_numpy()[::samples], len(names)),
                             "feature": names * len(y), "weight": np.linalg.solve(a, b).ravel()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun = None  # the rows of a user that go on in the next batch
        for batch in batches:
            rows = batch if begun is None else pd.concat([begun, batch], ignore_index=True)
            whole = len(rows) // samples * samples
            begun = rows.iloc[whole:]
            if whole:
                yield fit(rows.iloc[:whole])
    return run


def local_explanations(spark: SparkSession, data_dir: str, samples: int = 64, seed: int = SEED,
                       model_dir: str | None = None) -> DataFrame:
    """Per user of the matrix, a local linear explanation of the churn model around the user.

    Each user's scaled point is perturbed ``samples`` times with seeded
    Gaussian noise of the training spread, the saved model scores every
    perturbation in one distributed ``transform``, and a kernel-weighted
    least-squares fit per user (NumPy inside ``mapInPandas``) gives each feature's local
    weight.  A user's perturbations are made and fitted in the same task, so none is shuffled.
    """
    fitted, _, params = trained_model(spark, data_dir, model_dir)
    split = prepared_split(spark, data_dir, seed)
    scaled = scaling.apply_scaler(split, params)
    spread = scaled.filter(F.col("split") == "train").agg(
        *[F.stddev_pop(c).alias(c) for c in FEATURES]).first()
    draws = scaled.select("msno", *FEATURES, F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("_j"))
    noisy = {c: F.col(c) + F.lit(float(spread[c] or 0.0)) *
             _gaussian(["msno", F.col("_j").cast("string"), F.lit(c)], seed) for c in FEATURES}
    dist2 = sum(((noisy[c] - F.col(c)) / F.lit(float(spread[c] or 1.0) or 1.0)) ** 2 for c in FEATURES)
    perturbed = draws.select("msno", *[noisy[c].alias(c) for c in FEATURES], F.sqrt(dist2).alias("dist"))
    from pyspark.ml.functions import vector_to_array
    pred = fitted.transform(modeling.model_input(perturbed, FEATURES, {}, "gbt"))
    rows = pred.select("msno", *FEATURES, "dist", vector_to_array("probability")[1].alias("p"))
    width = 0.75 * (len(FEATURES) ** 0.5)
    return rows.mapInPandas(_local_fits(FEATURES, width, samples), "msno string, feature string, weight double")


def refresh_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring clean tables, matrix and model up to date; tells what was built anew and what was reused."""
    matrix_path, model_path = feature_jobs.matrix_location(spark, data_dir), os.path.join(default_model_dir(spark, data_dir), "quality")
    stages = [(t, ingest.clean_location(spark, data_dir, t), lambda t=t: ingest.ingested(spark, data_dir, t).count())
              for t in ("transactions", "members", "user_logs", "churn_labels")]
    stages += [("feature_matrix", matrix_path, lambda: feature_jobs.feature_matrix(spark, data_dir).count()),
               ("churn_model", model_path, lambda: train_churn_classifier(spark, data_dir).agg(F.sum("n")).first()[0])]
    rows = []
    for name, path, count in stages:
        reused = store.is_complete(spark, path)
        rows.append((name, count(), reused))
    return spark.createDataFrame(rows, "stage string, rows bigint, reused boolean")


def churn_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5, model_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Customers at high risk, with the facts needed to win them back.

    The alerts table in ``out_dir``, by default one for each data folder in the store, keeps the alerts of all
    runs.  A user is added once per membership end, so a repeated run adds nothing.
    """
    risky = score_churn_risk(spark, data_dir, model_dir=model_dir).filter(F.col("churn_probability") > threshold).drop("risk_rank")
    order = F.struct("transaction_date", "membership_expire_date", "txn_id")
    txn = inputs.transactions(spark, data_dir).join(risky.select("msno"), "msno", "left_semi").groupBy("msno").agg(
        F.max_by("membership_expire_date", order).alias("membership_end"), (F.max_by("is_cancel", order) == 1).alias("cancelled"),
        (F.max_by("is_auto_renew", order) == 1).alias("auto_renew"),
        F.max_by("actual_amount_paid", F.when(F.col("is_cancel") == 0, order)).alias("last_paid"))
    heard = inputs.user_logs(spark, data_dir).join(risky.select("msno"), "msno", "left_semi").groupBy("msno").agg(F.max("date").alias("last_listened"))
    alerts = risky.join(txn, "msno").join(heard, "msno").checkpoint()
    path = out_dir or store.location(spark, "churn_alerts", data_dir, ())
    new = alerts
    if store.is_complete(spark, path):
        new = alerts.join(spark.read.parquet(path).select("msno", "membership_end"), ["msno", "membership_end"], "left_anti")
    new.select(*alerts.columns).write.mode("append").parquet(path)
    return alerts
