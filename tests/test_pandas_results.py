"""Jobs against the same figures worked out in pandas over the whole small tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlake.operators import modeling, scaling
from churnlake.plans import  features, modeling as model_jobs, profiles
from churnlake.sources.schemas import LOG_METRICS, PLAY_BUCKETS, PLAY_COUNTS


@pytest.fixture(scope="module")
def raw(small_dir):
    return {t: pd.read_parquet(f"{small_dir}/{t}.parquet") for t in ("members", "transactions", "user_logs", "churn_labels", "scoring_users")}


@pytest.fixture(scope="module")
def plays(raw):
    """Valid logs, and what two rules of sequential bounds leave of them."""
    rows = raw["user_logs"].drop_duplicates()
    rows = rows.assign(date=pd.to_datetime(rows["date"].astype(str)))
    valid = rows[(rows[LOG_METRICS] >= 0).all(axis=1) & (rows["total_secs"] <= 86400)]
    iqr, std = valid, valid
    for c in PLAY_COUNTS:
        q1, q3 = iqr[c].quantile([0.25, 0.75])
        iqr = iqr[iqr[c].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        std = std[std[c].between(std[c].mean() - 2 * std[c].std(), std[c].mean() + 2 * std[c].std())]
    return {"rows": rows, "iqr": iqr, "std": std}


@pytest.fixture(scope="module")
def labels(raw):
    rows = raw["churn_labels"].drop_duplicates()
    return rows[rows["label_month"] == 201703].set_index("msno")["is_churn"]


def result(df, key="msno"):
    return df.toPandas().set_index(key).sort_index()


def shares(rows, prefix=""):
    get = lambda c: rows[f"{prefix}{c}"].astype(float)
    total = sum(get(c) for c in PLAY_BUCKETS).replace(0, np.nan)
    return pd.DataFrame({"per_25": get("num_25") / total, "per_25_75": (get("num_50") + get("num_75")) / total,
                         "per_100": (get("num_985") + get("num_100")) / total,
                         "plays_per_unique": total.fillna(0) / get("num_unq").replace(0, np.nan)})


def gaps(rows):
    days = rows[["msno", "date"]].drop_duplicates().sort_values(["msno", "date"])
    return days.groupby("msno")["date"].diff().dt.days.groupby(days["msno"]).max().fillna(0).astype(int)


def same(got, want):
    want = want.reindex(got.index)
    assert len(got) == len(want) > 0
    assert np.allclose(got.astype(float), want.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_table_reports(spark, small_dir, raw):
    nulls = profiles.null_profile(spark, small_dir).toPandas()
    assert {(r.table_name, r.column_name): r.null_count for r in nulls.itertuples()} == {
        (t, c): n for t, rows in raw.items() for c, n in rows.isna().sum().items()}
    counts = profiles.value_counts(spark, small_dir).toPandas()
    city = counts[(counts["table_name"] == "members") & (counts["column_name"] == "city")]
    assert dict(zip(city["value"].astype(int), city["rows"])) == raw["members"]["city"].value_counts().to_dict()
    dates = profiles.date_range(spark, small_dir).toPandas().set_index("column_name")
    assert str(dates.loc["transaction_date", "min_date"]).replace("-", "")[:8] == str(raw["transactions"]["transaction_date"].min())


def test_metric_summaries(spark, small_dir, plays):
    found = result(profiles.describe_log_metrics(spark, small_dir), "metric")
    want = plays["rows"][LOG_METRICS].astype(float).describe().T
    for name, column in {"n": "count", "mean": "mean", "std": "std", "min": "min", "q1": "25%", "median": "50%", "q3": "75%", "max": "max"}.items():
        same(found[name], want[column])
    box = result(profiles.box_stats(spark, small_dir), "metric")
    for c in LOG_METRICS:
        values, (q1, q3) = plays["rows"][c], plays["rows"][c].quantile([0.25, 0.75])
        out = (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
        assert box.loc[c, "outliers"] == out.sum() and box.loc[c, "whisker_high"] == values[values <= q3 + 1.5 * (q3 - q1)].max()


def test_class_reports(spark, small_dir, plays, labels):
    users = plays["rows"].groupby("msno")["total_secs"].agg(["size", "mean"]).join(labels, how="inner")
    found = result(profiles.class_mean_max(spark, small_dir), "is_churn")
    grouped = users.groupby("is_churn")
    same(found["mean_log_rows"], grouped["size"].mean())
    same(found["max_avg_secs"], grouped["mean"].max())
    density = profiles.density_by_class(spark, small_dir).toPandas()
    for name, curve in density.groupby("is_churn"):
        own, curve = users[users["is_churn"] == name]["size"].astype(float), curve.sort_values("x")
        width = own.std() * len(own) ** -0.2
        want = np.exp(-0.5 * ((curve["x"].to_numpy()[:, None] - own.to_numpy()) / width) ** 2).mean(1) / (width * np.sqrt(2 * np.pi))
        assert np.allclose(curve["density"], want)


def test_matrix_joins_its_features(spark, small_dir, labels):
    matrix = result(features.feature_matrix(spark, small_dir))
    jobs = (features.feat_gender, features.feat_age, features.feat_city, features.feat_auto_renew, features.feat_payment_change,
            features.feat_payment_method, features.feat_discount, features.feat_init_registration, features.feat_delay, features.feat_duration,
            features.feat_is_cancel, features.feat_long_gap, features.feat_user_log_group, features.active_per_period)
    want = labels.to_frame()
    for job in jobs:
        want = want.join(result(job(spark, small_dir)), how="inner")
    assert set(matrix.index) == set(want.index) and set(matrix.columns) == set(want.columns)
    for c in matrix.columns:
        same(matrix[c], want[c])
    both = result(features.population_filter(spark, small_dir, "both"))
    assert set(both.index) == set(matrix.index[(matrix["gender_code"] != 0) & matrix["age_v1"].between(15, 65)])


def test_member_indicators(spark, small_dir, raw):
    found, members = result(features.one_hot_members(spark, small_dir)), raw["members"].set_index("msno")
    same(found["city_1"], (members["city"] == 1).astype(int))
    same(found["registered_via_m1"], (members["registered_via"] == -1).astype(int))
    same(found["gender_unknown"], members["gender"].isna().astype(int))


@pytest.mark.parametrize("job,centre,spread", [
    (model_jobs.minmax_scale, np.nanmin, lambda v: np.nanmax(v) - np.nanmin(v)), (model_jobs.standard_scale, np.nanmean, np.nanstd),
    (model_jobs.robust_scale, np.nanmedian, lambda v: np.subtract(*np.nanquantile(v, [0.75, 0.25])))])
def test_scalers_are_fitted_on_the_training_part(spark, small_dir, job, centre, spread):
    rows = job(spark, small_dir).toPandas()
    train = set(model_jobs.stratified_split(spark, small_dir).filter("split = 'train'").toPandas()["msno"])
    for name in ("log_rows", "max_gap", "total_secs"):
        own = rows[rows["feature"] == name]
        fit = own[own["msno"].isin(train)]["value"].to_numpy(float)
        assert np.allclose(own["scaled"].to_numpy(float), (own["value"] - centre(fit)) / spread(fit), equal_nan=True)


@pytest.mark.parametrize("model", modeling.MODELS)
def test_every_classifier_learns_parted_classes(spark, model):
    rng = np.random.default_rng(9)  # made-up users: churners have only the first feature, the others only the second
    rows = [(f"u{i}", i % 2, *((1 + rng.random(), 0.0) if i % 2 else (0.0, 1 + rng.random())), "test" if i % 5 == 0 else "train") for i in range(200)]
    split = spark.createDataFrame(rows, "msno string, is_churn int, a double, b double, split string")
    fitted, params, quality = modeling.train_and_evaluate(split, ["a", "b"], model, "none", "minmax")
    assert all(r["recall"] > 0.9 and r["precision"] > 0.9 for r in quality.collect())
    chance = modeling.churn_probability(fitted, split.select("msno", "a", "b"), ["a", "b"], params, model).join(split, "msno")
    means = {r.is_churn: r.p for r in chance.groupBy("is_churn").agg(F.avg("churn_probability").alias("p")).collect()}
    assert 0 <= means[0] < means[1] <= 1


def test_naive_bayes_parameters_and_importances(spark, small_dir):
    found = model_jobs.gaussian_nb_params(spark, small_dir).toPandas().set_index(["is_churn", "feature"])
    split = model_jobs.split_matrix(spark, small_dir).filter("split = 'train'")
    train = scaling.apply_scaler(split, scaling.fit_scaler(split, ["log_rows"])).toPandas()
    for c, own in train.groupby("is_churn"):
        row = found.loc[(c, "log_rows")]
        assert np.allclose([row["mean"], row["var"], row["prior"]], [own["log_rows"].mean(), own["log_rows"].var(ddof=0), len(own) / len(train)])
    importance = model_jobs.feature_importance(spark, small_dir).toPandas()
    assert importance["importance"].sum() == pytest.approx(1) and len(importance) == len(model_jobs.FEATURES)
