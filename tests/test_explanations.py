"""Local explanations cover every user of the training matrix."""

import numpy as np
import pandas as pd

from churnlake.plans import features, modeling


def test_every_user_is_explained(spark, tiny_dir, tmp_path, capsys):
    rows = modeling.local_explanations(spark, tiny_dir, samples=8, model_dir=str(tmp_path / "model"))
    users = {r.msno for r in features.feature_matrix(spark, tiny_dir).select("msno").collect()}
    counts = {r.msno: r["count"] for r in rows.groupBy("msno").count().collect()}
    assert set(counts) == users and set(counts.values()) == {len(modeling.FEATURES) + 1}
    capsys.readouterr()
    rows.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "Exchange" not in plan  # perturbations stay where they are made


def test_users_cut_by_a_batch_are_fitted_whole():
    rng, samples, names = np.random.default_rng(3), 6, ["a", "b"]
    rows = pd.DataFrame(rng.random((5 * samples, 4)), columns=[*names, "dist", "p"])
    rows.insert(0, "msno", np.repeat(list("vwxyz"), samples))
    batches = [rows[:4], rows[4:17], rows[17:18], rows[18:]]
    found = pd.concat(modeling._local_fits(names, 1.5, samples)(iter(batches)))
    assert found["msno"].tolist() == [u for u in "vwxyz" for _ in range(3)]
    for user, own in rows.groupby("msno"):
        x = np.column_stack([np.ones(samples), own[names]])
        weight = np.diag(np.exp(-own["dist"].to_numpy() ** 2 / 1.5 ** 2))
        want = np.linalg.solve(x.T @ weight @ x + 1e-3 * np.eye(3), x.T @ weight @ own["p"])
        assert np.allclose(found.loc[found["msno"] == user, "weight"], want)
