"""Forecast post-processing: intervals, ensembles, fallbacks and quantile repairs."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.functions.columns import is_finite

# Standard normal quantile at 0.5 + L/200 for every integer central-interval
# width L = 0..100 percent (L = 100 is unbounded and maps to +inf).
Z_BY_LEVEL = [NormalDist().inv_cdf(0.5 + w / 200) if w < 100 else float("inf") for w in range(101)]
SNAP_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]
SQUARED_ERROR_METRICS = ["MSE", "RMSE", "RMSSE"]
ENSEMBLE_NAME = "median_ens"


def one_step_sigma(past: DataFrame) -> DataFrame:
    """Population std of y[t] - y[t-1] over consecutive non-null context pairs (null below 2 pairs)."""
    keys = ["task_id", "window_idx", "series_key", "target_name"]
    prev = past.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("y").alias("_yp"))
    d = past.join(prev, on=[*keys, "pos"], how="inner").select(*keys, (F.col("y") - F.col("_yp")).alias("d"))
    g = d.groupBy(*keys).agg(F.stddev_pop("d").alias("_s"), F.count("d").alias("_n"))
    return g.select(*keys, F.when(F.col("_n") >= 2, F.col("_s")).alias("sigma"))


def forecast_intervals(point: DataFrame, sigma: DataFrame, tasks: DataFrame) -> DataFrame:
    """Normal central-interval quantiles around point forecasts, widening with sqrt(step)."""
    t = tasks.select("task_id", "quantile_levels").where(F.size("quantile_levels") > 0)
    j = point.join(t, on="task_id", how="inner").join(
        sigma, on=["task_id", "window_idx", "series_key", "target_name"], how="left")
    z = F.array(*[F.lit(v) for v in Z_BY_LEVEL])

    def quantile(q):
        width = F.round(F.lit(200.0) * F.abs(q - F.lit(0.5))).cast("int")
        spread = F.element_at(z, width + 1) * F.col("sigma") * F.sqrt(F.col("step").cast("double"))
        return (F.when(F.col("sigma").isNull() | (q == 0.5), F.col("prediction"))
                .when(q < 0.5, F.col("prediction") - spread).otherwise(F.col("prediction") + spread))
    return j.select("task_id", "window_idx", "series_key", "target_name", "step", "prediction",
                    F.transform("quantile_levels", quantile).alias("quantiles"))


def median_ensemble(forecasts: DataFrame, exclude: str = ENSEMBLE_NAME) -> DataFrame:
    """Median across models of the point forecast and of each quantile element."""
    keys = ["task_id", "window_idx", "series_key", "target_name", "step"]
    f = forecasts.distinct().where(F.col("model_name") != exclude)
    point = f.groupBy(*keys).agg(F.coalesce(F.median(F.when(is_finite("prediction"), F.col("prediction"))),
                                            F.lit(0.0)).alias("prediction"),
                                 F.count("quantiles").alias("_nq"))
    q = f.where(F.col("quantiles").isNotNull()).select(*keys, F.posexplode("quantiles").alias("j", "q"))
    qm = q.groupBy(*keys, "j").agg(F.coalesce(F.median(F.when(is_finite("q"), F.col("q"))), F.lit(0.0)).alias("m"))
    ql = qm.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("j", "m"))).alias("_s"))
    j = point.join(ql, on=keys, how="left")
    return j.select(*keys, "prediction", F.when(F.col("_nq") > 0, F.transform("_s", lambda s: s["m"])).alias("quantiles"))


def fallback_forecast(forecasts: DataFrame, expected: DataFrame, fallback: DataFrame, tasks: DataFrame) -> DataFrame:
    """Model forecasts where complete and finite, seasonal naive for the series the model failed."""
    f = forecasts.distinct()
    group = ["task_id", "model_name", "window_idx", "series_key", "target_name"]
    t = tasks.select("task_id", F.col("horizon").cast("int").alias("_h"))
    steps = (f.join(t, on="task_id").where((F.col("step") >= 1) & (F.col("step") <= F.col("_h")))
             .groupBy(*group, "step", "_h").agg(F.count(F.lit(1)).alias("_n"),
                                               F.max("prediction").alias("_p"),
                                               F.bool_and(is_finite("prediction")).alias("_fin")))
    ok = steps.where((F.col("_n") == 1) & F.col("_fin")).groupBy(*group, "_h").agg(
        F.count(F.lit(1)).alias("_k")).where(F.col("_k") == F.col("_h")).select(*group)
    pairs = f.select("task_id", "model_name").distinct()
    exp = expected.select("task_id", "window_idx", "series_key", "target_name", "step").distinct()
    grid = exp.join(pairs, on="task_id", how="inner")
    own = steps.select(*group, "step", F.col("_p").alias("_model"))
    fb = fallback.select("task_id", "window_idx", "series_key", "target_name", "step",
                         F.col("prediction").alias("_fb"))
    j = (grid.join(ok.withColumn("_ok", F.lit(True)), on=group, how="left")
         .join(own, on=[*group, "step"], how="left")
         .join(fb, on=["task_id", "window_idx", "series_key", "target_name", "step"], how="left"))
    kept = F.coalesce(F.col("_ok"), F.lit(False))
    return j.select(*group, "step", F.when(kept, F.col("_model")).otherwise(F.col("_fb")).alias("prediction"),
                    F.when(kept, F.lit("model")).otherwise(F.lit("fallback")).alias("source"))


def samples_to_quantiles(samples: DataFrame, levels_col: str = "quantile_levels", samples_col: str = "samples") -> DataFrame:
    """Mean and linearly interpolated quantiles of each row's sample path."""
    s = F.array_sort(F.col(samples_col))
    n = F.size(samples_col)

    def interp(q):
        x = q * (n - 1)
        lo = F.floor(x).cast("int")
        hi = F.least(lo + 1, n - 1)
        frac = x - lo
        a, b = F.get(s, lo), F.get(s, hi)
        return a + frac * (b - a)
    mean = F.aggregate(samples_col, F.lit(0.0), lambda acc, v: acc + v) / n
    return samples.withColumn("mean", mean).withColumn("quantiles", F.transform(levels_col, interp))


def select_point_forecast(forecasts: DataFrame, tasks: DataFrame) -> DataFrame:
    """The mean for squared-error metrics, otherwise the median (the 0.5 quantile)."""
    t = tasks.select("task_id", F.upper(F.trim("eval_metric")).alias("_m"),
                     F.array_position("quantile_levels", 0.5).alias("_i")).where(F.col("_i") > 0)
    j = forecasts.join(t, on="task_id", how="inner")
    median = F.when(F.size("quantiles") >= F.col("_i"), F.element_at("quantiles", F.col("_i").cast("int")))
    point = F.when(F.col("_m").isin(*SQUARED_ERROR_METRICS), F.col("prediction")).otherwise(median)
    return j.select("task_id", "model_name", "window_idx", "series_key", "target_name", "step", point.alias("point"))


def snap_quantiles(forecasts: DataFrame, tasks: DataFrame, requested: list[float] = SNAP_LEVELS) -> DataFrame:
    """Each requested level served from the nearest task level (earlier level on ties)."""
    def nearest(r):
        dist = F.transform("quantile_levels", lambda q, i: F.struct(
            F.abs(q.cast("decimal(20,10)") - F.lit(r).cast("decimal(20,10)")).alias("d"), i.alias("i")))
        return F.array_min(dist)["i"]
    t = tasks.select("task_id", "quantile_levels", F.size("quantile_levels").alias("_nl"))
    t = t.where(F.col("_nl") > 0).select("task_id", "_nl", F.array(*[nearest(r) for r in requested]).alias("_idx"))
    j = forecasts.join(t, on="task_id", how="inner").where(F.size("quantiles") == F.col("_nl"))
    snapped = F.transform("_idx", lambda i: F.get("quantiles", i))
    return j.select("task_id", "model_name", "window_idx", "series_key", "target_name", "step",
                    snapped.alias("snapped"))


def constrain_forecast(forecasts: DataFrame, past: DataFrame) -> DataFrame:
    """Clip at zero for never-negative contexts, then sort quantiles (nulls last)."""
    keys = ["task_id", "window_idx", "series_key", "target_name"]
    nn = past.groupBy(*keys).agg(((F.count("y") > 0) & (F.coalesce(F.min("y"), F.lit(0.0)) >= 0)).alias("nonneg"))
    j = forecasts.join(nn, on=keys, how="left").withColumn("nonneg", F.coalesce("nonneg", F.lit(False)))

    def clip0(x):
        return F.when(F.col("nonneg") & x.isNotNull(), F.greatest(x, F.lit(0.0))).otherwise(x)
    return j.select("task_id", "model_name", "window_idx", "series_key", "target_name", "step", "nonneg",
                    clip0(F.col("prediction")).alias("prediction"),
                    F.array_sort(F.transform("quantiles", clip0)).alias("quantiles"))
