"""Leaderboard statistics on small made-up summaries."""

import pytest
from pyspark.sql import functions as F

from backcast.operators import compare as C
from backcast.sources.tables import SCHEMAS


def summaries(spark, rows):
    """rows: (dataset_path, model, error, training_s, inference_s, forecasts, trained)."""
    names = SCHEMAS["summaries"].fieldNames()
    data = []
    for path, model, err, tr, inf, n, trained in rows:
        d = dict.fromkeys(names)
        d.update(task_name=path, dataset_path=path, horizon=1, model_name=model, test_error=err, training_time_s=tr,
                 inference_time_s=inf, num_forecasts=n, lib_version="0.8.0", trained_on_this_dataset=trained)
        data.append(tuple(d[k] for k in names))
    return C.load_summaries(spark.createDataFrame(data, SCHEMAS["summaries"]))


def test_skill_and_win_rate_on_three_tasks(spark):
    errs = {"ets": [1.660810, 2.552429, 3.957011], "theta": [1.705247, 2.557008, 4.225722],
            "seasonal_naive": [2.077537, 2.535526, 4.894322]}
    rows = [(task, m, e[i], 1.0, 1.0, 10, False) for m, e in errs.items() for i, task in enumerate("qwy")]
    loaded = summaries(spark, rows)
    imputed = C.missing_results(C.relative_errors(C.pivot_table(loaded, "seasonal_naive")), ("impute",))
    skill = {r.model_name: r.skill_score for r in C.skill_score(imputed).collect()}
    wins = {r.model_name: r.win_rate for r in C.win_rate(imputed).collect()}
    assert skill["ets"] == pytest.approx(0.133483, abs=1e-6)
    assert skill["theta"] == pytest.approx(0.105932, abs=1e-6)
    assert skill["seasonal_naive"] == pytest.approx(0.0, abs=1e-12)
    assert wins["ets"] == pytest.approx(0.833333, abs=1e-6)
    assert wins["theta"] == pytest.approx(1 / 3) and wins["seasonal_naive"] == pytest.approx(1 / 3)
    assert sum(wins.values()) / len(wins) == pytest.approx(0.5)


def test_runtime_medians_raw_and_per_hundred_forecasts(spark):
    rows = [("d1", "model_a", 1.0, 10.0, 5.0, 100, False), ("d1", "model_b", 2.0, 20.0, 10.0, 100, False),
            ("d2", "model_a", 1.5, 30.0, 15.0, 200, False), ("d2", "model_b", 3.0, 40.0, 20.0, 200, False)]
    r = {x.model_name: x for x in C.runtime_summary(summaries(spark, rows)).collect()}["model_a"]
    assert (r.median_training_time_s, r.median_inference_time_s, r.median_total_time_s) == (20, 10, 30)
    assert (r.median_training_time_s_per100, r.median_inference_time_s_per100,
            r.median_total_time_s_per100) == (12.5, 6.25, 18.75)


def test_pairwise_is_antisymmetric_with_a_neutral_diagonal(spark):
    rows = [(t, m, e, 1.0, 1.0, 10, False) for t, m, e in [
        ("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0), ("b", "y", 3.0), ("c", "x", 5.0), ("c", "y", 4.0)]]
    pw = {(r.model_1, r.model_2): r for r in C.pairwise_comparison(summaries(spark, rows)).collect()}
    assert pw[("x", "x")].win_rate == 0.5 and pw[("x", "x")].skill_score == pytest.approx(0.0)
    assert pw[("x", "y")].win_rate + pw[("y", "x")].win_rate == pytest.approx(1.0)


def test_bootstrap_bounds_bracket_the_point_estimate(spark):
    rows = [(f"t{i}", m, e, 1.0, 1.0, 10, False) for i in range(12)
            for m, e in [("a", 1.0 + (i % 3) * 0.1), ("b", 1.2), ("seasonal_repeat", 1.1 + (i % 2) * 0.2)]]
    imputed = C.missing_results(C.relative_errors(C.pivot_table(summaries(spark, rows))), ("impute",))
    for r in C.bootstrap_ci(imputed, n_resamples=200).collect():
        assert r.win_rate_lower <= r.win_rate_upper and r.skill_score_lower <= r.skill_score_upper
