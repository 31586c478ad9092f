"""Cutoffs, context limits and the leakage guarantee of the window jobs."""

import pytest
from pyspark.sql import functions as F

from backcast.operators.context import target_track
from backcast.operators.forecasters import baseline_forecasts
from backcast.operators.grid import series_grid
from backcast.operators.windows import past_future_split, windows_with_spec
from tests.helpers import panel, task


@pytest.mark.parametrize("length,initial,horizon,max_ctx,past,future", [
    (10, -5, 3, None, (0, 4), (5, 7)),
    (10, -3, 2, None, (0, 6), (7, 8)),
    (10, -2, 2, None, (0, 7), (8, 9)),
    (10, -5, 5, None, (0, 4), (5, 9)),
    (20, -5, 3, 5, (10, 14), (15, 17)),
    (10, -5, 3, 100, (0, 4), (5, 7)),
])
def test_split_ranges(spark, length, initial, horizon, max_ctx, past, future):
    p = panel(spark, {"A": list(range(length))})
    t = task(spark, horizon=horizon, initial=initial, max_ctx=max_ctx)
    spec = series_grid(p)
    rows = past_future_split(windows_with_spec(t, spec), p, spec).collect()
    got_past = sorted(int(r.value) for r in rows if r.segment == "past")
    got_future = sorted(int(r.value) for r in rows if r.segment == "future")
    assert got_past == list(range(past[0], past[1] + 1))
    assert got_future == list(range(future[0], future[1] + 1))


def test_default_schedule_places_windows_one_horizon_apart(spark):
    p = panel(spark, {"A": list(range(100))})
    t = task(spark, horizon=12, num_windows=3)
    spec = series_grid(p)
    cuts = sorted(r.cutoff_pos for r in windows_with_spec(t, spec).collect())
    assert cuts == [64, 76, 88]


def test_monthly_grid_keeps_month_ends_and_fills_gaps(spark):
    import datetime as dt
    from backcast.operators.grid import dense_grid
    ends = [dt.datetime(2024, m, 1) for m in (2, 3, 4, 6, 7)]
    ends = [(d - dt.timedelta(days=1)) for d in ends]  # Jan 31, Feb 29, Mar 31, May 31, Jun 30
    from backcast.sources.tables import SCHEMAS
    rows = [("M", 1, d, 1.0, None, None, None, None, None, "made_up.csv", d) for d in ends]
    p = spark.createDataFrame(rows, SCHEMAS["observations"])
    spec = series_grid(p)
    grid = [r.ts for r in dense_grid(spec).orderBy("pos").collect()]
    assert [g.day for g in grid] == [31, 29, 31, 30, 31, 30]


def test_changing_values_after_the_cutoff_never_changes_baselines(spark):
    base = list(range(1, 31))
    changed = base[:24] + [999] * 6
    out = []
    for values in (base, changed):
        p = panel(spark, {"A": values})
        t = task(spark, horizon=6, seasonality=7)
        spec = series_grid(p)
        w = windows_with_spec(t, spec)
        fc = baseline_forecasts(w, target_track(p, spec), p, spec)
        out.append(sorted((r.model_name, r.step, r.prediction) for r in fc.collect()))
    assert out[0] == out[1]


def test_baselines_on_a_known_series(spark):
    p = panel(spark, {"A": [1, 2, 3, None, 5, 6, 7, 8]})
    t = task(spark, horizon=2, seasonality=3)
    spec = series_grid(p)
    w = windows_with_spec(t, spec)
    fc = {(r.model_name, r.step): r.prediction for r in baseline_forecasts(w, target_track(p, spec), p, spec).collect()}
    # Context 1, 2, 3, null, 5, 6: last 6; season positions 3 (null, so last value) and 4.
    assert fc[("naive", 1)] == 6 and fc[("naive", 2)] == 6
    assert fc[("seasonal_naive", 1)] == 6 and fc[("seasonal_naive", 2)] == 5
    # Drift over 5 non-null values from 1 to 6: slope 5 / 4.
    assert fc[("drift", 1)] == pytest.approx(6 + 1.25) and fc[("drift", 2)] == pytest.approx(6 + 2.5)


def test_benchmark_scores_every_baseline_and_flags_training_overlap(spark):
    from backcast.plans.backtest import Backtest, benchmark
    # Made-up series 0..9 with a hole at 5: naive repeats the last value 7 at steps 8 and 9.
    p = panel(spark, {"A": [0, 1, 2, 3, 4, None, 6, 7, 8, 9]})
    t = task(spark, horizon=2, metric="MAE", extra=("MASE",), dataset_id=1)
    spec = series_grid(p)
    bt = Backtest(p, spec, t, windows_with_spec(t, spec))
    rows = {r.model_name: r for r in benchmark(bt, ["naive", "drift"], [1]).collect()}
    assert set(rows) == {"naive", "drift"}
    assert rows["naive"].test_error == pytest.approx(1.5)
    # drift over the 7 non-null context points: 7 + s * 7/6 against 8 and 9.
    assert rows["drift"].test_error == pytest.approx(0.25)
    assert all(r.trained_on_this_dataset and r.num_forecasts == 1 for r in rows.values())
