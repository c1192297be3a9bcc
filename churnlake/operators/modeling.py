"""Churn classifiers on MLlib: preparation, training, evaluation, persistence.

The flow for one model: matrix rows with NULL features set to -1 -> seeded
stratified split -> rebalance the training part (SMOTE, undersampling or
none) -> scaler fitted on the training rows -> MLlib estimator -> predictions
on the original training rows and the test rows -> confusion counts.

The fitted pipeline (vector assembly plus estimator) is saved with MLlib's
writer; the scaler is saved as a small Parquet table beside it.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassificationModel, GBTClassifier,
                                       LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import Binarizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import metrics, sampling, scaling, smote

MODELS = ("decision_tree", "random_forest", "gbt", "logistic_regression", "linear_svc",
          "gaussian_nb", "bernoulli_nb", "multinomial_nb")

# Depth limit of MLlib trees; deeper requests are an error.
MAX_TREE_DEPTH = 30

# Churn is the costly miss, so probabilistic models call a user a churner from
# this probability on (class thresholds 0.6 / 0.4), trading precision for recall.
CHURN_THRESHOLD = 0.4

# Defaults per model where MLlib's own defaults overfit the small churn class.
MODEL_DEFAULTS = {"gbt": {"maxDepth": 3}}


def make_estimator(name: str, seed: int = 13, params: dict | None = None):
    """The MLlib estimator stage(s) for a model name, reading ``features``/``label``."""
    p = {**MODEL_DEFAULTS.get(name, {}), **(params or {})}
    thresholds = p.pop("thresholds", [1.0 - CHURN_THRESHOLD, CHURN_THRESHOLD])
    if p.get("maxDepth", 0) > MAX_TREE_DEPTH:
        raise ValueError(f"maxDepth {p['maxDepth']} is above {MAX_TREE_DEPTH}, the deepest tree that MLlib can grow")
    common = {"featuresCol": "features", "labelCol": "label"}
    pre = []
    if name == "decision_tree":
        est = DecisionTreeClassifier(seed=seed, **common, **p)
    elif name == "random_forest":
        est = RandomForestClassifier(seed=seed, **common, **p)
    elif name == "gbt":
        est = GBTClassifier(seed=seed, **common, **p)
    elif name == "logistic_regression":
        est = LogisticRegression(**common, **p)
    elif name == "linear_svc":
        est = LinearSVC(**common, **p)
    elif name == "gaussian_nb":
        est = NaiveBayes(modelType="gaussian", **common, **p)
    elif name == "bernoulli_nb":
        pre = [Binarizer(threshold=0.0, inputCol="features", outputCol="bin_features")]
        est = NaiveBayes(modelType="bernoulli", featuresCol="bin_features", labelCol="label", **p)
    elif name == "multinomial_nb":
        est = NaiveBayes(modelType="multinomial", **common, **p)
    else:
        raise ValueError(f"unknown model {name!r}")
    if name != "linear_svc" and thresholds is not None:
        est.setThresholds(thresholds)
    return [*pre, est]


def fill_features(df: DataFrame, features: list[str], value: float = -1.0) -> DataFrame:
    """NULL features set to ``value`` (as the matrix is prepared for models)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(value)) for c in features})


def to_array(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def from_array(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(features)]).drop("features")


def rebalance(train: DataFrame, features: list[str], how: str = "smote", seed: int = 13,
              k: int = 5, label: str = "is_churn") -> DataFrame:
    """The training part rebalanced; columns msno, label, features (as columns)."""
    if how == "none":
        return train.select("msno", label, *features)
    if how == "undersample":
        return sampling.undersample_majority(train.select("msno", label, *features), seed)
    if how == "smote":
        arr = to_array(train, features, ["msno", label])
        out = smote.smote(arr, k=k, seed=seed, label=label)
        return from_array(out.drop("is_synthetic"), features)
    raise ValueError(f"unknown rebalance {how!r}")


def model_input(df: DataFrame, features: list[str], params: dict, model: str,
                label: str = "is_churn") -> DataFrame:
    scaled = scaling.apply_scaler(df, params) if params else df
    if model == "multinomial_nb":
        # Multinomial naive Bayes needs non-negative inputs; test rows may fall below 0.
        scaled = scaled.withColumns({c: F.greatest(F.col(c), F.lit(0.0)) for c in features})
    cols = [F.col(label).cast("double").alias("label")] if label in df.columns else []
    return scaled.select("*", *cols)


def pipeline(features: list[str], model: str, seed: int = 13, params: dict | None = None) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, *make_estimator(model, seed, params)])


def split_quality(pred: DataFrame) -> DataFrame:
    """Confusion counts and rates per split of a prediction frame, both from one pass."""
    y, p = F.col("label") == 1, F.col("prediction") == 1
    cells = {"n": F.lit(True), "tp": y & p, "fp": ~y & p, "fn": y & ~p, "tn": ~y & ~p}
    counts = pred.agg(*[F.count_if((F.col("split") == split) & cell).alias(f"{split}_{name}")
                        for split in ("train", "test") for name, cell in cells.items()])
    rows = ", ".join(f"'{split}', " + ", ".join(f"{split}_{name}" for name in cells) for split in ("train", "test"))
    return metrics.with_rates(counts.selectExpr(f"stack(2, {rows}) as (split, {', '.join(cells)})"))


def train_and_evaluate(split_df: DataFrame, features: list[str], model: str = "gbt",
                       rebalance_how: str = "smote", scaler: str = "minmax", seed: int = 13,
                       model_params: dict | None = None, balanced: DataFrame | None = None):
    """Fit one model on the split matrix; return (pipeline model, scaler params, quality rows).

    ``split_df`` holds msno, is_churn, the feature columns (NULL-free) and
    split.  ``balanced`` may pass an already rebalanced training part.
    """
    train = split_df.filter(F.col("split") == "train")
    if balanced is None:
        balanced = rebalance(train, features, rebalance_how, seed)
    params = scaling.fit_scaler(train, features, scaler)
    fitted = pipeline(features, model, seed, model_params).fit(
        model_input(balanced.select("msno", "is_churn", *features), features, params, model))
    pred = fitted.transform(model_input(split_df.select("msno", "is_churn", "split", *features),
                                        features, params, model))
    return fitted, params, split_quality(pred)


def save(spark, fitted: PipelineModel, params: dict, scaler_kind: str, model_dir: str) -> None:
    """Write the fitted pipeline and its scaler under ``model_dir`` (replacing both)."""
    fitted.write().overwrite().save(os.path.join(model_dir, "model"))
    scaling.save_scaler(spark, params, scaler_kind, scaling.scaler_path(model_dir))


def load(spark, model_dir: str) -> tuple[PipelineModel, str, dict]:
    fitted = PipelineModel.load(os.path.join(model_dir, "model"))
    kind, params = scaling.load_scaler(spark, scaling.scaler_path(model_dir))
    return fitted, kind, params


def churn_probability(fitted: PipelineModel, df: DataFrame, features: list[str], params: dict,
                      model: str = "gbt") -> DataFrame:
    """Probability of class 1 for every row of ``df`` (msno plus features)."""
    pred = fitted.transform(model_input(df, features, params, model))
    if "probability" in pred.columns:
        prob = vector_to_array("probability")[1]
    else:
        raw = vector_to_array("rawPrediction")
        prob = 1.0 / (1.0 + F.exp(-(raw[1] - raw[0])))
    return pred.select("msno", prob.alias("churn_probability"), "prediction")


def first_trees(fitted: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The boosted model as it stood after ``count`` iterations; boosting only ever adds trees."""
    spark = SparkSession.active()
    java, jvm = fitted._java_obj, spark.sparkContext._jvm
    trees = spark.sparkContext._gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, count)
    weights = spark.sparkContext._gateway.new_array(jvm.double, count)
    for i, (tree, weight) in enumerate(zip(list(java.trees())[:count], fitted.treeWeights)):
        trees[i], weights[i] = tree, weight
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        fitted.uid, trees, weights, fitted.numFeatures, fitted.numClasses)
    model = GBTClassificationModel(java.copyValues(cut, jvm.org.apache.spark.ml.param.ParamMap()))
    model._resetUid(fitted.uid)
    model._transfer_params_from_java()
    return model


def feature_importance(fitted: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) from a tree-ensemble stage, importances summing to 1."""
    model = fitted.stages[-1]
    imp = model.featureImportances.toArray()
    return list(zip(features, [float(v) for v in imp]))
