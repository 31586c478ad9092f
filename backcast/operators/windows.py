"""Backtest tasks and their rolling evaluation windows.

All tasks are processed in one plan: the small task table is joined to the
per-series grid specs by dataset, windows are a ``window_idx`` column, and
context / horizon rows are generated as (series, pos) keys that are
equi-joined to the positioned panel. Nothing loops over tasks or windows on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.operators.grid import grid_instant, grid_position, positioned
from backcast.operators.schedule import is_calendar_step, shifted
from backcast.operators.sequence import explode_range, unbroadcast
from backcast.operators.panel import TARGET_COLUMNS, COVARIATE_COLUMNS

POINT_METRICS = ["MAE", "MSE", "RMSE", "RMSLE", "MAPE", "SMAPE", "WAPE", "MASE", "RMSSE"]
QUANTILE_METRICS = ["MQL", "WQL", "SQL"]
ALL_METRICS = POINT_METRICS + QUANTILE_METRICS
WINDOW_KEYS = ["task_id", "window_idx", "series_key"]


def task_specs(tasks: DataFrame) -> DataFrame:
    """Normalised task parameters with defaults applied.

    ``step`` defaults to the horizon, ``initial`` to ``-H - (W-1)*step``. A task
    whose first cutoff is a date has it in ``initial_date`` instead, and its step
    may be a calendar step (``calendar_step``, see ``schedule``). Metric names are trimmed, upper-cased and de-duplicated, quantile levels
    sorted (empty when none).
    """
    h, w = F.col("horizon").cast("long"), F.col("num_windows").cast("long")
    step = F.when(F.col("window_step_size").isNull(), h).otherwise(F.col("window_step_size").try_cast("long"))
    initial = F.when(F.col("initial_cutoff").isNull(), -h - (w - 1) * step).otherwise(F.col("initial_cutoff").try_cast("long"))
    metrics = F.array_distinct(F.transform(
        F.concat(F.array(F.col("eval_metric")), F.coalesce(F.col("extra_metrics"), F.array().cast("array<string>"))),
        lambda x: F.upper(F.trim(x))))
    return tasks.select(
        "task_id", "task_name", "dataset_id", h.alias("horizon"), w.alias("num_windows"),
        step.alias("step"),
        initial.alias("initial"),
        F.when(initial.isNull(), F.col("initial_cutoff").try_cast("timestamp_ntz")).alias("initial_date"),
        F.when(is_calendar_step(F.col("window_step_size")), F.col("window_step_size")).alias("calendar_step"),
        F.coalesce(F.col("min_context_length"), F.lit(1)).cast("long").alias("min_context_length"),
        F.col("max_context_length").cast("long").alias("max_context_length"),
        F.coalesce(F.col("seasonality"), F.lit(1)).cast("int").alias("seasonality"),
        F.upper(F.trim(F.col("eval_metric"))).alias("eval_metric"),
        metrics.alias("metrics"),
        F.array_sort(F.coalesce(F.col("quantile_levels"), F.array().cast("array<double>"))).alias("levels"),
        F.col("target").alias("targets"),
        F.coalesce(F.col("known_dynamic_columns"), F.array().cast("array<string>")).alias("known"),
        F.coalesce(F.col("past_dynamic_columns"), F.array().cast("array<string>")).alias("past_only"),
        F.coalesce(F.col("static_columns"), F.array().cast("array<string>")).alias("statics"))


def task_violations(tasks: DataFrame) -> DataFrame:
    """Task definitions that break the parameter rules, one row per problem."""
    t = task_specs(tasks)
    default_initial = -F.col("horizon") - (F.col("num_windows") - 1) * F.col("step")
    known = F.array(*[F.lit(m) for m in ALL_METRICS])
    checks = {
        "horizon_not_positive": F.col("horizon") < 1,
        "num_windows_not_positive": F.col("num_windows") < 1,
        "step_not_positive": F.coalesce(F.col("step") < 1, F.col("calendar_step").isNull()),
        "calendar_step_without_date": F.col("calendar_step").isNotNull() & F.col("initial_date").isNull(),
        "unknown_initial_cutoff": F.col("initial").isNull() & F.col("initial_date").isNull() & F.col("calendar_step").isNull(),
        "initial_cutoff_too_late": (F.col("initial") < 0) & (F.col("initial") > default_initial),
        "context_limit_below_one": (F.col("min_context_length") < 1) | (F.col("max_context_length") < 1),
        "level_out_of_range": F.exists("levels", lambda q: (q <= 0) | (q >= 1)),
        "unknown_metric": F.exists("metrics", lambda m: ~F.array_contains(known, m)),
        "quantile_metric_without_levels": (F.size("levels") == 0) & F.exists(
            "metrics", lambda m: m.isin(*QUANTILE_METRICS)),
        "unknown_target": F.exists("targets", lambda c: ~c.isin(*TARGET_COLUMNS)),
        "no_target": F.coalesce(F.size("targets"), F.lit(0)) < 1,
    }
    rows = [t.where(F.coalesce(cond, F.lit(False))).select("task_id", F.lit(name).alias("violation"))
            for name, cond in checks.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def windows_with_spec(tasks: DataFrame, spec: DataFrame) -> DataFrame:
    """Every (task, window, series) with cutoff, context start, eligibility and grid spec.

    A cutoff given as a date (``cutoff_date``) falls after the grid instants up to
    and including it. A whole-number step moves it by as many instants.
    """
    t = task_specs(tasks).withColumn("window_idx", F.explode(F.sequence(F.lit(0), (F.col("num_windows") - 1).cast("int"))))
    by_calendar = shifted(F.col("initial_date"), F.col("calendar_step"), F.col("window_idx"))
    t = t.withColumn("cutoff_date", F.when(F.col("calendar_step").isNotNull(), by_calendar).otherwise(F.col("initial_date")))
    j = t.join(spec, on="dataset_id", how="inner")
    L = F.col("length")
    first = F.when(F.col("cutoff_date").isNull(), L + F.col("initial")).when(
        F.col("cutoff_date") >= F.col("first_ts"), F.least(grid_position(F.col("cutoff_date")) + 1, L)).otherwise(F.lit(0))
    moved = F.when(F.col("calendar_step").isNotNull(), F.lit(0)).otherwise(F.col("window_idx") * F.col("step"))
    c = F.least(F.greatest(first + moved, F.lit(0)), L)
    # Generated, so that the expression is not copied into every column that uses it.
    j = j.withColumn("cutoff_pos", F.explode(F.array(c.cast("long"))))
    j = j.withColumn("start_pos", F.when(F.col("max_context_length").isNull(), F.lit(0).cast("long"))
                     .otherwise(F.greatest(F.col("cutoff_pos") - F.col("max_context_length"), F.lit(0))))
    j = j.withColumn("eligible", (F.col("cutoff_pos") >= F.col("min_context_length"))
                     & (L - F.col("cutoff_pos") >= F.col("horizon")))
    return j.withColumn("cutoff_ts", grid_instant(F.col("cutoff_pos")))


def windows_ahead(tasks: DataFrame, spec: DataFrame) -> DataFrame:
    """One window per task and series whose cutoff lies after the last grid instant; a single instant has no grid to go on."""
    start = F.greatest(F.col("length") - F.col("max_context_length"), F.lit(0))
    return task_specs(tasks).join(spec.where("n_rows > 1"), "dataset_id").withColumns({
        "window_idx": F.lit(0), "cutoff_pos": F.col("length"), "eligible": F.lit(True),
        "start_pos": F.when(F.col("max_context_length").isNull(), F.lit(0)).otherwise(start).cast("long")})


def rolling_windows(tasks: DataFrame, spec: DataFrame) -> DataFrame:
    w = windows_with_spec(tasks, spec)
    return w.select("task_id", F.col("window_idx").cast("int"), "series_key", "length",
                    "start_pos", "cutoff_pos", "cutoff_ts", "eligible")


def eligible_counts(windows: DataFrame) -> DataFrame:
    """Per task and window: series kept and dropped for short context or horizon."""
    return windows.groupBy("task_id", "window_idx").agg(
        F.count(F.lit(1)).alias("num_series"),
        F.count_if("eligible").alias("num_eligible"),
        F.count_if(F.col("cutoff_pos") < F.col("min_context_length")).alias("num_short_context"),
        F.count_if(F.col("length") - F.col("cutoff_pos") < F.col("horizon")).alias("num_short_horizon"),
    ).withColumn("empty", F.col("num_eligible") == 0)


def window_positions(windows: DataFrame) -> DataFrame:
    """One row per eligible (task, window, series) and pos in [start, cutoff + H)."""
    el = windows.where(F.col("eligible"))
    rows = explode_range(el, F.col("start_pos"), F.col("cutoff_pos") + F.col("horizon"), "pos",
                         ["task_id", "window_idx", "series_key"])
    rows = rows.withColumn("segment", F.when(F.col("pos") < F.col("cutoff_pos"), F.lit("past"))
                           .otherwise(F.lit("future")))
    return rows.withColumn("ts", grid_instant(F.col("pos")))


def on_grid_rows(panel: DataFrame, spec: DataFrame, columns: list[str]) -> DataFrame:
    return (positioned(panel, spec).where(F.col("on_grid"))
            .select("series_key", "pos", *columns))


PANEL_VALUE_COLUMNS = TARGET_COLUMNS + COVARIATE_COLUMNS


def past_future_split(windows: DataFrame, panel: DataFrame, spec: DataFrame) -> DataFrame:
    """Context and horizon rows of every eligible window with all panel columns."""
    pos_rows = window_positions(windows)
    values = on_grid_rows(panel, spec, PANEL_VALUE_COLUMNS)
    j = pos_rows.join(values, on=["series_key", "pos"], how="left")
    return j.select("task_id", F.col("window_idx").cast("int"), "series_key", "segment", "pos", "ts",
                    *PANEL_VALUE_COLUMNS)


def _named_in(name: str, arr: str):
    return F.array_contains(F.col(arr), F.lit(name))


def model_inputs(split_rows: DataFrame, tasks: DataFrame, region: DataFrame) -> DataFrame:
    """Mask what a forecaster may not see: targets and unknown covariates over the horizon."""
    t = task_specs(tasks).select("task_id", "targets", "known", "past_only", "statics")
    j = split_rows.join(t, on="task_id", how="inner")
    past = F.col("segment") == "past"

    def keep(c: str, allowed) -> F.Column:
        return F.when(allowed, F.col(c))

    cols = {
        "value": keep("value", past & _named_in("value", "targets")),
        "volume": keep("volume", past & _named_in("volume", "targets")),
    }
    for c in ["price", "promo", "temperature", "weather"]:
        in_known = _named_in(c, "known")
        in_either = in_known | _named_in(c, "past_only")
        cols[c] = keep(c, F.when(past, in_either).otherwise(in_known))
    j = j.join(region, on="series_key", how="left")
    cols["region"] = F.when(_named_in("region", "statics"), F.col("region"))
    return j.select("task_id", "window_idx", "series_key", "segment", "pos", "ts",
                    *[cols[c].alias(c) for c in ["value", "volume", "price", "promo",
                                                  "temperature", "weather", "region"]])


def expected_keys(windows: DataFrame) -> DataFrame:
    """(task, window, series, target, step, pos, ts) for every eligible window's horizon, not to be broadcast."""
    el = windows.where(F.col("eligible"))
    el = el.withColumn("target_name", F.explode("targets"))
    el = el.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon").cast("int"))))
    el = el.withColumn("pos", F.col("cutoff_pos") + F.col("step") - 1)
    return unbroadcast(el.withColumn("ts", grid_instant(F.col("pos"))))


def long_targets(panel: DataFrame, spec: DataFrame) -> DataFrame:
    """On-grid target values as (series_key, pos, target_name, y)."""
    rows = on_grid_rows(panel, spec, TARGET_COLUMNS)
    return rows.select("series_key", "pos", F.explode(F.array(
        *[F.struct(F.lit(c).alias("target_name"), F.col(c).alias("y")) for c in TARGET_COLUMNS])).alias("t")
    ).select("series_key", "pos", "t.target_name", "t.y")


def ground_truth(windows: DataFrame, panel: DataFrame, spec: DataFrame) -> DataFrame:
    keys = expected_keys(windows)
    y = long_targets(panel, spec)
    j = keys.join(y, on=["series_key", "pos", "target_name"], how="left")
    return j.select("task_id", F.col("window_idx").cast("int"), "series_key", "target_name",
                    F.col("step").cast("int"), "ts", "y")
