"""Baseline forecasters over every task, window, eligible series and target.

naive repeats the last non-null context value; seasonal naive tiles the last
season (falling back to the last value); drift extrapolates the line through
the first and last context values. All three read a handful of positions of
the context track, so they are joins, not per-series loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.operators.context import context_summary
from backcast.operators.grid import grid_instant
from backcast.operators.windows import long_targets

BASELINE_MODELS = ["naive", "seasonal_naive", "drift"]
FORECAST_COLUMNS = ["task_id", "model_name", "window_idx", "series_key", "target_name", "ts", "step",
                    "prediction", "quantiles"]


#: Relative difference up to which two errors count as equal.
EQUAL = 1e-9


def best_baselines(errors: DataFrame, tasks: DataFrame) -> DataFrame:
    """``task_id`` and the ``model_name`` of its least ``test_error``; of equal ones the first named.

    A task without any error gets the seasonal naive forecast.
    """
    least = errors.groupBy("task_id").agg(F.min("test_error").alias("_least"))
    place = F.array_position(F.array(*map(F.lit, BASELINE_MODELS)), F.col("model_name"))
    close = F.col("test_error") <= F.col("_least") + EQUAL * F.abs("_least")
    best = errors.join(least, "task_id").where(close).groupBy("task_id").agg(F.min_by("model_name", place).alias("_best"))
    return tasks.select("task_id").join(best, "task_id", "left").select("task_id", F.coalesce("_best", F.lit("seasonal_naive")).alias("model_name"))


def baseline_forecasts(windows: DataFrame, track: DataFrame, panel: DataFrame, spec: DataFrame,
                       models: list[str] | None = None) -> DataFrame:
    """Forecast rows in the forecasts layout for the requested baseline models."""
    models = models or BASELINE_MODELS
    summ = context_summary(windows, track)
    wcols = windows.select("task_id", "window_idx", "series_key", "horizon", "seasonality", "levels",
                           "first_ts", "gap_us", "months", "month_end", "tod_us")
    j = summ.join(wcols, on=["task_id", "window_idx", "series_key"], how="inner")
    j = j.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon").cast("int"))))
    j = j.withColumn("ts", grid_instant(F.col("cutoff_pos") + F.col("step") - 1))
    m = F.col("seasonality")
    j = j.withColumn("pos", F.col("cutoff_pos") - m + F.pmod(F.col("step") - 1, m))
    y = long_targets(panel, spec).withColumnRenamed("y", "y_season")
    j = j.join(y, on=["series_key", "target_name", "pos"], how="left")
    last, first, n = F.col("last_y"), F.col("first_y"), F.col("n")
    season_ok = ((F.col("cutoff_pos") - F.col("start_pos")) >= m) & F.col("y_season").isNotNull()
    preds = {
        "naive": last,
        "seasonal_naive": F.when(season_ok, F.col("y_season")).otherwise(last),
        "drift": F.when(n > 1, last + F.col("step") * (last - first) / (n - 1)).otherwise(last),
    }
    j = j.select("*", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model_name"), preds[name].cast("double").alias("prediction"))
        for name in models])).alias("_m")).select("*", "_m.model_name", "_m.prediction")
    quantiles = F.when(F.size("levels") > 0, F.array_repeat(F.col("prediction"), F.size("levels")))
    return j.select("task_id", "model_name", F.col("window_idx").cast("int"), "series_key", "target_name",
                    "ts", F.col("step").cast("int"), "prediction", quantiles.alias("quantiles"))
