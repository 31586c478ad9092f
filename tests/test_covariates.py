"""What covariates add to a forecast, on made-up series."""
import random

import pytest
from pyspark.sql import functions as F

from backcast.operators.grid import series_grid
from backcast.operators.panel import latest_attributes
from backcast.operators.windows import windows_with_spec
from backcast.plans.backtest import Backtest, gain_from_covariates
from backcast.sources.tables import SCHEMAS
from tests.helpers import DAY, T0, task

NAMES = "array('price', 'promo')"


@pytest.fixture(scope="module")
def parts(spark):
    rng = random.Random(8)
    rows = []
    for key, size in (("a", 1.0), ("b", 50.0), ("c", 3.0)):
        for i in range(90):
            price = None if i == 40 else size * rng.uniform(1, 9)
            rows.append((key, 1, T0 + i * DAY, price, None, price, None, rng.uniform(-5, 30), None, "made_up.csv", T0))
    days = spark.createDataFrame(rows, SCHEMAS["observations"]).checkpoint()
    attributes = latest_attributes(spark.createDataFrame([("a", 1, " North", "Home", 7, None, T0)], SCHEMAS["series_attrs"])).checkpoint()
    tasks = task(spark, 6, 2, seasonality=7, levels=[0.5]).withColumns({
        "known_dynamic_columns": F.expr(NAMES), "past_dynamic_columns": F.expr("array('temperature')"), "static_columns": F.expr("array('region')")})
    return days, attributes, tasks.checkpoint()


def test_a_target_driven_by_price_shows_a_gain(spark, parts):
    days, attributes, tasks = parts
    spec = series_grid(days).checkpoint()
    plain = task(spark, 6, task_id=2)  # names no covariate, and has no row
    both = tasks.unionByName(plain)
    row, = gain_from_covariates(Backtest(days, spec, both, windows_with_spec(both, spec)), attributes).collect()
    assert row.task_id == 1 and row.num_forecasts == 6  # series b and c have no attributes and stay
    assert row.error_with < row.error_without / 2 and row.gain > 0.5
