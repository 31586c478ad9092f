"""Small made-up panels, tasks and forecasts for unit tests."""

import datetime as dt

from backcast.plans.backtest import _TASK_SCHEMA
from backcast.sources.tables import SCHEMAS

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2020, 1, 1)


def panel(spark, series: dict[str, list], start=T0, step=DAY, dataset_id=1):
    """Clean-panel-shaped rows: one daily series per key with the given values (None for missing)."""
    rows = []
    for key, values in series.items():
        for i, v in enumerate(values):
            if v == "absent":
                continue
            rows.append((key, dataset_id, start + i * step, None if v is None else float(v), None, None, None,
                         None, None, "made_up.csv", start))
    return spark.createDataFrame(rows, SCHEMAS["observations"])


def task(spark, horizon, num_windows=1, seasonality=1, initial=None, step=None, min_ctx=1, max_ctx=None,
         metric="MASE", extra=(), levels=None, dataset_id=1, task_id=1):
    row = (task_id, "made_up", dataset_id, horizon, num_windows, None if initial is None else str(initial),
           None if step is None else str(step), min_ctx, max_ctx, seasonality, metric, list(extra), levels,
           ["value"], [], [], [])
    return spark.createDataFrame([row], _TASK_SCHEMA)


def forecasts(spark, rows):
    """rows: (task_id, model, window, series, step, ts, prediction, quantiles)."""
    data = [(t, m, w, s, "value", ts, st, p, q, T0) for t, m, w, s, st, ts, p, q in rows]
    return spark.createDataFrame(data, SCHEMAS["forecasts"])


def broadcasts_expanded_rows(df) -> bool:
    """Run ``df`` and tell whether it broadcast rows that it had expanded from ranges, before a shuffle measured them."""
    df.collect()
    inside, skip = None, None  # depths of the broadcast and of the shuffle that the line lies in
    for line in df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-*("))
        skip = None if skip is not None and depth <= skip else skip
        inside = None if inside is not None and depth <= inside else inside
        if "BroadcastExchange" in line:
            inside, skip = depth, None
        elif "ShuffleQueryStage" in line or " Exchange " in line:
            skip = depth if skip is None else skip
        elif inside is not None and skip is None and "explode(sequence(" in line:
            return True
    return False
