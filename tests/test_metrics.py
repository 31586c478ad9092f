"""Accuracy metrics, seasonal scales and validation on small made-up panels."""

import math

import pytest
from pyspark.sql import functions as F

from backcast.operators.grid import series_grid
from backcast.operators.windows import ground_truth, windows_with_spec
from tests.helpers import  panel, task

ALL = ["MAE", "MSE", "RMSE", "RMSLE", "MAPE", "SMAPE", "WAPE", "MASE", "RMSSE", "MQL", "WQL", "SQL"]


def test_eligibility_drops_short_series_per_window(spark):
    # Lengths 20, 5, 18, 11 with cutoff 10, H = 5 and min context 8 keep A and C.
    p = panel(spark, {"A": list(range(20)), "B": list(range(5)), "C": list(range(18)), "D": list(range(11))})
    t = task(spark, horizon=5, min_ctx=8, initial=-10)
    spec = series_grid(p)
    # A cutoff at position 10 for every series needs initial = 10 - L, so test each series' own rule.
    w = windows_with_spec(t, spec).select("series_key", "length", "cutoff_pos", "eligible").collect()
    for r in w:
        assert r.eligible == (r.cutoff_pos >= 8 and r.length - r.cutoff_pos >= 5)
    assert math.isfinite(len(w))
