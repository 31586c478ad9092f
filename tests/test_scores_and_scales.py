"""Restored forecasts, user metrics, wide panels and dated backtests, worked out by hand or in plain Python on made-up series."""
import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from backcast.operators.grid import series_grid
from backcast.operators.panel import clean_panel
from backcast.operators.reshape import panel_to_wide
from backcast.operators.restore import difference_scales, restored
from backcast.operators.windows import windows_with_spec
from backcast.plans.backtest import Backtest, baseline_errors
from tests.helpers import DAY, T0, panel, task


def test_restored_forecasts_give_the_forecasts_back_when_transformed(spark):
    rng = random.Random(2)
    contexts = {"long": ([rng.uniform(0, 9) for _ in range(11)], 3), "short": ([4.0, 6.0], 3), "flat": ([5.0] * 8, 1), "one": ([7.0], 1)}
    values = [(m, 0, name, "value", 7, k, y) for name, (ys, m) in contexts.items() for k, y in enumerate(ys)]
    values = spark.createDataFrame(values, "task_id long, window_idx int, series_key string, target_name string, horizon long, k long, y double")
    scales = difference_scales(values, spark.createDataFrame([(1, 1), (3, 3)], "task_id long, seasonality int"))
    z = {s: rng.uniform(-2, 2) for s in range(1, 8)}
    forecasts = spark.createDataFrame([(m, 0, name, "value", s, x) for name, (_, m) in contexts.items() for s, x in z.items()],
                                      "task_id long, window_idx int, series_key string, target_name string, step int, z double")
    found = {(r.series_key, r.step): r.prediction for r in restored(forecasts, scales, values).collect()}
    assert len(found) == 28
    for name, (ys, m) in contexts.items():
        lag = m if len(ys) > m else 0
        changes = [b - a for a, b in zip(ys, ys[lag:])] if lag else ys
        mean, scale = statistics.fmean(changes), statistics.pstdev(changes)
        whole = ys + [found[name, s] for s in range(1, 8)]
        for s in range(1, 8):
            at = len(ys) + s - 1
            change = whole[at] - (whole[at - lag] if lag else 0)
            assert abs((change - mean) / (scale if scale >= 1e-9 else 1.0) - z[s]) < 1e-9


def test_wide_panels_hold_more_series_than_a_table_can_have_columns(spark):
    n = 20_000
    rows = spark.range(n * 2).select(F.lit(1).cast("long").alias("dataset_id"), F.concat(F.lit("s"), F.col("id") % n).alias("series_key"),
                                     (F.lit(T0).cast("timestamp_ntz") + F.make_dt_interval((F.col("id") / n).cast("int"))).alias("ts"),
                                     F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("value"))
    found = {r.ts: r for r in panel_to_wide(rows).collect()}
    names = sorted(f"s{i}" for i in range(n))
    for day, row in enumerate((found[T0], found[T0 + DAY])):
        assert row.series_keys == names
        ids = [int(name[1:]) + day * n for name in names]
        assert row["values"] == [float(i) if i % 3 else None for i in ids]


def test_dated_backtests_score_each_window_with_an_eligible_series(spark):
    days = clean_panel(panel(spark, {"line": list(range(60)), "gone": [1, 2, 3]}, start=dt.datetime(2024, 5, 1))).checkpoint()
    spec = series_grid(days).checkpoint()
    tasks = task(spark, 5, 3, initial="2024-06-01", step="2W")
    bt = Backtest(days, spec, tasks, windows_with_spec(tasks, spec))
    found = {(r.window_idx, r.model_name): (r.cutoff, r.n_series, r.mase) for r in baseline_errors(bt, tasks).collect()}
    # Weeks end on Sundays: the second is 9 June, the fourth 23 June, with seven days left.
    cutoffs = [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 9), dt.datetime(2024, 6, 23)]
    assert {w: row[0] for (w, _), row in found.items()} == dict(enumerate(cutoffs))
    assert all(found[w, "naive"][1:] == (1, 3.0) and found[w, "drift"][1:] == (1, 0.0) for w in range(3))
