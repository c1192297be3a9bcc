"""Late files, tied values, deep trees and dependent columns: cases beyond the usual limits."""

import datetime as dt

import numpy as np
import pytest

from churnlake.functions.quantiles import exact_quantiles
from churnlake.operators.modeling import make_estimator
from churnlake.plans.modeling import default_model_dir
from churnlake.sources import schemas
from churnlake.streaming import logs


def land(spark, folder, number, rows):
    """Write made-up listening days (user, day, arrival) as one file."""
    full = [(user, day, 1, 0, 0, 0, 5, 6, 900.0, arrived) for user, day, arrived in rows]
    spark.createDataFrame(full, schemas.USER_LOGS).coalesce(1).write.parquet(f"{folder}/{number}")


def test_stream_keeps_a_file_that_lands_late_and_drops_repeats(spark, tmp_path):
    at = lambda day: dt.datetime(2016, 3, day, 12)
    batches = [[("a", 20160301, at(2)), ("b", 20160301, at(2)), ("b", 20160301, at(2))], [("a", 20160318, at(19))],
               [("c", 20160301, at(2)), ("a", 20160301, at(2))]]  # 17 days behind, with one row known
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for number, rows in enumerate(batches):
        land(spark, landing, number, rows)
        query = logs.start_log_ingest(spark, f"{landing}/*", out, str(tmp_path / "progress"), with_daily=True)
        query.awaitTermination()
    assert sorted((r.msno, r.date.day) for r in logs.read_clean(spark, out).collect()) == [("a", 1), ("a", 18), ("b", 1), ("c", 1)]
    assert {r.date.day: r.rows for r in logs.read_daily(spark, out).collect()} == {1: 3, 18: 1}


def test_daily_totals_of_a_batch_lie_in_one_folder_however_many_days_it_touches(spark, tmp_path):
    arrived = dt.datetime(2016, 4, 1, 12)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for number, rows in enumerate([[("a", 20160301 + d, arrived) for d in range(25)], [("b", 20160303, arrived)]]):
        land(spark, landing, number, rows)
        logs.start_log_ingest(spark, f"{landing}/*", out, str(tmp_path / "progress"), with_daily=True).awaitTermination()
    assert sorted(p.name for p in (tmp_path / "out" / "daily").iterdir()) == ["batch_id=0", "batch_id=1"]
    assert {r.date.day: (r.rows, r.users, r.secs) for r in logs.read_daily(spark, out).collect()} == {
        d: (2, 2, 1800.0) if d == 3 else (1, 1, 900.0) for d in range(1, 26)}


def test_late_rows_split_a_users_longest_break(spark, tmp_path):
    at = lambda day: dt.datetime(2016, 3, day, 12)
    batches = [[("a", 20160301, at(2)), ("a", 20160320, at(21)), ("b", 20160305, at(6))], [("a", 20160320, at(22)), ("a", 20160320, at(21))],
               [("a", 20160311, at(25)), ("a", 20160220, at(25))]]
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    seen = []
    for number, rows in enumerate(batches):
        land(spark, landing, number, rows)
        logs.start_log_ingest(spark, f"{landing}/*", out, str(tmp_path / "progress"), with_activity=True).awaitTermination()
        found = {r.msno: r for r in logs.read_activity(spark, out).collect()}
        seen.append((found["a"].active_days, found["a"].log_rows, found["a"].longest_break))
    assert seen == [(2, 2, 19), (2, 3, 19), (4, 5, 10)]
    assert (found["a"].first_day, found["b"].longest_break, found["b"].log_rows) == (dt.date(2016, 2, 20), 0, 1)


def test_quantiles_between_two_tied_values(spark):
    values = [1.0] * 2000 + [1.5, 1.6, 1.7] + [2.0] * 2000
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.2, 0.5, 0.9]
    got = exact_quantiles(df, "x", probs, distinct_limit=1, collect_limit=100, accuracy=50)
    assert np.allclose(got, np.quantile(values, probs))


def test_too_deep_a_tree_is_an_error():
    with pytest.raises(ValueError, match="40"):
        make_estimator("decision_tree", params={"maxDepth": 40})


def test_each_data_folder_has_its_own_model(spark):
    assert default_model_dir(spark, "/data/one") != default_model_dir(spark, "/data/two")
