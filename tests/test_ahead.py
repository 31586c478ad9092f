"""Forecasts beyond the last observation, on made-up series."""
import datetime as dt

from backcast.operators.forecasters import best_baselines
from backcast.operators.grid import series_grid
from backcast.operators.windows import windows_with_spec
from backcast.plans.backtest import Backtest, continued
from backcast.sources.tables import SCHEMAS
from tests.helpers import DAY, T0, panel, task


def forecast(spark, rows, tasks):
    spec = series_grid(rows).checkpoint()
    found = continued(Backtest(rows, spec, tasks, windows_with_spec(tasks, spec).checkpoint())).collect()
    return {(r.task_id, r.series_key, r.step): r for r in found}


def test_the_best_baseline_continues_every_series(spark):
    week = [1, 5, 2, 8, 3, 9, 4]
    weekly = {"w": week * 4, "short": [6, 7], "single": [1], "unknown": [None] * 3}
    rows = panel(spark, weekly).unionByName(panel(spark, {"line": [2 * i for i in range(30)]}, dataset_id=2)).checkpoint()
    tasks = task(spark, 3, 2, seasonality=7).unionByName(task(spark, 3, 2, seasonality=7, dataset_id=2, task_id=2))
    found = forecast(spark, rows, tasks)
    assert {k[1] for k in found} == {"w", "short", "unknown", "line"}  # one instant does not make a grid
    assert [(r.model_name, r.prediction, r.ts) for _, r in sorted(found.items()) if r.series_key == "w"] == [
        ("seasonal_naive", week[i], T0 + (28 + i) * DAY) for i in range(3)]
    assert [(r.model_name, r.prediction) for _, r in sorted(found.items()) if r.series_key == "line"] == [("drift", 60 + 2 * i) for i in range(3)]
    assert [found[1, "short", s].prediction for s in (1, 2, 3)] == [7, 7, 7]  # too short for a season
    assert all(found[1, "unknown", s].prediction is None for s in (1, 2, 3))


def test_month_ends_stay_month_ends(spark):
    ends = [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 31)]
    rows = spark.createDataFrame([("m", 1, t, 1.0, None, None, None, None, None, "made_up.csv", T0) for t in ends], SCHEMAS["observations"]).checkpoint()
    found = forecast(spark, rows, task(spark, 2))
    assert [found[1, "m", s].ts for s in (1, 2)] == [dt.datetime(2024, 4, 30), dt.datetime(2024, 5, 31)]


def test_equal_errors_go_to_the_first_and_null_loses(spark):
    errors = spark.createDataFrame([(1, "drift", 2.0), (1, "seasonal_naive", 2.0 + 1e-10), (1, "naive", None), (2, "naive", None)],
                                   "task_id bigint, model_name string, test_error double")
    tasks = spark.range(1, 4).withColumnRenamed("id", "task_id")
    assert {tuple(r) for r in best_baselines(errors, tasks).collect()} == {(i, "seasonal_naive") for i in (1, 2, 3)}
