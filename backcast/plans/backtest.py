"""Backtest jobs: clean panel, windows, forecasts and evaluation summaries."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.operators.context import target_track
from backcast.operators.forecasters import BASELINE_MODELS, baseline_forecasts as _baselines, best_baselines
from backcast.operators.frequency import hourly_buckets
from backcast.operators.grid import series_grid
from backcast.operators.metrics import (Metric, custom_metrics as _custom, error_breakdown as _breakdown,
                                        evaluation_summary, extra_metrics, scored_points, seasonal_error as _scales,
                                        valid_windows, validate_predictions as _validate, window_metrics)
from backcast.operators.panel import PANEL_COLUMNS, clean_panel, ingest_report, latest_attributes, merge_into_panel
from backcast.operators.versions import VersionedStore
from backcast.operators.regression import covariate_forecasts
from backcast.operators.tuning import tune_by_backtest as _tune
from backcast.operators.windows import (POINT_METRICS, QUANTILE_METRICS, eligible_counts, expected_keys,
                                        ground_truth as _truth, model_inputs as _inputs,
                                        past_future_split as _split, rolling_windows as _rolling,
                                        task_specs, windows_ahead, windows_with_spec)
from backcast.session import materialize
from backcast.outputs import JobOutputs
from backcast.sources.tables import read_table
from backcast.streaming.monitor import single_forecasts


@dataclass
class Backtest:
    """The shared inputs of the backtest jobs: clean panel, grid spec, tasks and windows.

    ``load`` builds them once per Spark application and folder and keeps the
    checkpointed copies, so every job of a session reads the same stored
    panel, spec and windows instead of re-deriving them. They are built anew
    once a file of the input tables has changed.
    """

    panel: DataFrame
    spec: DataFrame
    tasks: DataFrame
    windows: DataFrame
    _track: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Backtest":
        key = (spark.sparkContext.applicationId, root, _input_state(spark, root))
        if key not in _LOADED:
            panel = materialize(clean_panel(read_table(spark, root, "observations")))
            spec = materialize(series_grid(panel))
            tasks = read_table(spark, root, "tasks")
            _LOADED[key] = cls(panel, spec, tasks, materialize(windows_with_spec(tasks, spec)))
        return _LOADED[key]

    def track(self) -> DataFrame:
        """The per-position target track of the panel, built on first use and kept."""
        if self._track is None:
            self._track = materialize(target_track(self.panel, self.spec))
        return self._track


_LOADED: dict[tuple[str, str, tuple], Backtest] = {}


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a file of the backtest's input tables does; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{root}/{name}.parquet" for name in ("observations", "tasks")])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def ingest_observations(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The clean panel: latest delivered row per (series_key, ts), NaN as null.

    It becomes a new version of the panel kept in the folder ``store``, by dataset;
    without a folder a new one is made. A later ``ingested_at`` replaces the stored
    row, and a repeated delivery changes nothing. ``report`` counts exact repeats
    and superseded corrections.
    """
    observations, outputs = read_table(spark, root, "observations"), JobOutputs(spark, "ingest_observations")
    outputs.write("report", ingest_report(observations))
    versions = VersionedStore(spark, store or f"{outputs.folder}/panel", ["series_key", "ts"], partition_by="dataset_id")
    return versions.merged("observations", observations, lambda rows, old: merge_into_panel(old, rows).select(*PANEL_COLUMNS)).select(*PANEL_COLUMNS)


def rolling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every task's cutoffs placed on each series grid with eligibility."""
    bt = Backtest.load(spark, root)
    return _rolling(bt.tasks, bt.spec)


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    """Per task and window: series kept and dropped for short context or horizon."""
    bt = Backtest.load(spark, root)
    counts = eligible_counts(bt.windows)
    return counts.select("task_id", F.col("window_idx").cast("int"), "num_series", "num_eligible",
                         "num_short_context", "num_short_horizon", "empty")


def cutoff_positions(spark: SparkSession, root: str, integer_cutoffs=(-24, 5),
                     timestamp_cutoffs=("2024-06-01 00:00:00",)) -> DataFrame:
    """Integer and timestamp cutoffs resolved to positions as an as-of count of instants."""
    panel = clean_panel(read_table(spark, root, "observations"))
    aggs = [F.count(F.lit(1)).alias("length")]
    for i, t in enumerate(timestamp_cutoffs):
        aggs.append(F.count_if(F.col("ts") <= F.lit(t).cast("timestamp_ntz")).alias(f"_t{i}"))
    per = panel.groupBy("series_key").agg(*aggs)
    L = F.col("length")
    entries = [F.struct(F.lit(str(k)).alias("cutoff"),
                        F.least(F.greatest(F.lit(k) if k >= 0 else L + F.lit(k), F.lit(0)), L).alias("c"))
               for k in integer_cutoffs]
    entries += [F.struct(F.lit(t).alias("cutoff"), F.col(f"_t{i}").alias("c"))
                for i, t in enumerate(timestamp_cutoffs)]
    out = per.select("series_key", "length", F.explode(F.array(*entries)).alias("_e"))
    return out.select("series_key", "_e.cutoff", "length", F.col("_e.c").cast("long").alias("cutoff_pos"))


def past_future_split(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    return _split(bt.windows, bt.panel, bt.spec)


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    attrs = latest_attributes(read_table(spark, root, "series_attrs")).select("series_key", "region")
    return _inputs(_split(bt.windows, bt.panel, bt.spec), bt.tasks, attrs)


def ground_truth(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    return _truth(bt.windows, bt.panel, bt.spec)


def seasonal_error(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    return _scales(bt.windows, bt.panel, bt.spec)


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    forecasts, outputs = read_table(spark, root, "forecasts"), JobOutputs(spark, "validate_predictions")
    violations = outputs.write("violations", _validate(forecasts, expected_keys(bt.windows), bt.tasks))
    window = ["task_id", "model_name", "window_idx"]
    for name, how in (("quarantine", "left_semi"), ("valid", "left_anti")):
        outputs.write(name, forecasts.join(violations.select(*window).distinct(), window, how))
    return violations


def _window_metrics(spark: SparkSession, root: str) -> DataFrame:
    bt = Backtest.load(spark, root)
    forecasts = read_table(spark, root, "forecasts")
    violations = _validate(forecasts, expected_keys(bt.windows), bt.tasks)
    valid = valid_windows(forecasts, violations)
    truth = _truth(bt.windows, bt.panel, bt.spec)
    scales = _scales(bt.windows, bt.panel, bt.spec)
    points = scored_points(forecasts, truth, scales, valid, bt.tasks)
    per_window = window_metrics(points)
    # Valid windows without any scored point still get a row with null metrics.
    return valid.join(per_window, on=["task_id", "model_name", "window_idx"], how="left")


def point_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Nine point metrics per valid (task, model, window)."""
    pm = _window_metrics(spark, root)
    return pm.select("task_id", "model_name", F.col("window_idx").cast("int"), *POINT_METRICS)


def quantile_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean, weighted and scaled quantile loss per valid window of tasks with levels."""
    pm = _window_metrics(spark, root)
    with_levels = task_specs(read_table(spark, root, "tasks")).where(F.size("levels") > 0).select("task_id")
    return (pm.join(with_levels, on="task_id", how="left_semi")
            .select("task_id", "model_name", F.col("window_idx").cast("int"), *QUANTILE_METRICS))


def custom_metrics(spark: SparkSession, root: str, metrics: list[Metric] | None = None) -> DataFrame:
    """Metrics that the user gives, or else bias, floored WAPE and coverage, per valid (task, model, window)."""
    bt = Backtest.load(spark, root)
    forecasts = read_table(spark, root, "forecasts")
    valid = materialize(valid_windows(forecasts, _validate(forecasts, expected_keys(bt.windows), bt.tasks)))
    points = scored_points(forecasts, _truth(bt.windows, bt.panel, bt.spec), _scales(bt.windows, bt.panel, bt.spec), valid, bt.tasks)
    return _custom(points, valid, bt.tasks, metrics or extra_metrics())


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Where each model's forecasts fail: scaled error by region, customer segment and forecast step."""
    bt = Backtest.load(spark, root)
    return _breakdown(single_forecasts(read_table(spark, root, "forecasts")), _truth(bt.windows, bt.panel, bt.spec),
                      _scales(bt.windows, bt.panel, bt.spec), latest_attributes(read_table(spark, root, "series_attrs")))


def score_forecasts(bt: Backtest, forecasts: DataFrame) -> DataFrame:
    """Validate forecasts against the windows and score them: one summary row per (task, model)."""
    violations = _validate(forecasts, expected_keys(bt.windows), bt.tasks)
    valid = valid_windows(forecasts, violations)
    truth = _truth(bt.windows, bt.panel, bt.spec)
    scales = _scales(bt.windows, bt.panel, bt.spec)
    points = scored_points(forecasts, truth, scales, valid, bt.tasks)
    per_window = valid.join(window_metrics(points), on=["task_id", "model_name", "window_idx"], how="left")
    return evaluation_summary(forecasts, bt.tasks, bt.windows, per_window)


def backtest_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """One evaluation summary row per (task, model) present in the forecasts."""
    bt = Backtest.load(spark, root)
    return score_forecasts(bt, read_table(spark, root, "forecasts"))


def covariate_gain(spark: SparkSession, root: str) -> DataFrame:
    """Whether each task's covariates help: the error of one kind of model with and without them."""
    bt = Backtest.load(spark, root)
    return gain_from_covariates(bt, latest_attributes(read_table(spark, root, "series_attrs")))


def gain_from_covariates(bt: Backtest, attributes: DataFrame) -> DataFrame:
    """``error_without``, ``error_with``, ``gain`` and ``num_forecasts`` per task that names a covariate.

    The gain is the part of the error that goes; it is null where an error is,
    or where there was none to begin with.
    """
    tasks = bt.tasks.where("size(known_dynamic_columns) + size(past_dynamic_columns) + size(static_columns) > 0")
    some = Backtest(bt.panel, bt.spec, tasks, materialize(bt.windows.join(tasks.select("task_id"), "task_id", "left_semi")))
    forecasts = materialize(covariate_forecasts(some.windows, some.panel, some.spec, attributes))
    error = lambda model: F.max(F.when(F.col("model_name") == model, F.col("test_error"))).alias(f"error_{model}")
    errors = score_forecasts(some, forecasts).groupBy("task_id").agg(error("without"), error("with"), F.max("num_forecasts").alias("num_forecasts"))
    gain = F.when(F.col("error_without") != 0, 1 - F.col("error_with") / F.col("error_without"))
    return tasks.select("task_id").join(errors, "task_id", "left").select(
        "task_id", "error_without", "error_with", gain.alias("gain"), F.coalesce("num_forecasts", F.lit(0).cast("long")).alias("num_forecasts"))


def tune_by_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Which target transform and lag feature suit each task, by cross-validation before its first cutoff."""
    bt = Backtest.load(spark, root)
    return _tune(bt.tasks, bt.windows, bt.track())


def benchmark(bt: Backtest, models: list[str], training_datasets: list[int]) -> DataFrame:
    """Baseline models over every task, scored, with the training-overlap flag per task."""
    track = bt.track()
    forecasts = materialize(_baselines(bt.windows, track, bt.panel, bt.spec, models=models))
    flags = bt.tasks.select("task_id", "task_name", "dataset_id",
                            F.col("dataset_id").isin(list(training_datasets)).alias("trained_on_this_dataset"))
    return score_forecasts(bt, forecasts).join(flags, on="task_id", how="inner")


def run_benchmark(spark: SparkSession, root: str, models: tuple[str, ...] = ("naive", "seasonal_naive", "drift"),
                  training_datasets: tuple[int, ...] = ()) -> DataFrame:
    """Every baseline model over all tasks: one summary row per (task, model).

    Tasks whose dataset is in ``training_datasets`` are flagged as trained on,
    so comparisons can impute or exclude them.
    """
    return benchmark(Backtest.load(spark, root), list(models), list(training_datasets))


def baseline_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """naive, seasonal naive and drift forecasts in the forecasts layout, written by task.

    All tasks and models are forecast in one plan, so ``timings`` shares out its
    seconds by the number of forecasts. Baselines need no training.
    """
    bt, outputs = Backtest.load(spark, root), JobOutputs(spark, "baseline_forecasts")
    track, began = bt.track(), time.perf_counter()
    forecasts = outputs.write("forecasts", _baselines(bt.windows, track, bt.panel, bt.spec), partition_by=("task_id",))
    seconds, counts = time.perf_counter() - began, forecasts.groupBy("task_id", "model_name").count()
    total = counts.agg(F.sum("count").alias("_total"))  # one row
    outputs.write("timings", counts.crossJoin(total).select("task_id", "model_name", F.lit(0.0).alias("training_time_s"),
                                                            (F.col("count") / F.col("_total") * seconds).alias("inference_time_s")))
    return forecasts


def forecast_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Every series continued beyond its last observation by the baseline that did best in its task's backtest."""
    return continued(Backtest.load(spark, root))


def continued(bt: Backtest) -> DataFrame:
    """Forecasts of ``horizon`` steps after the end of every series that has at least two instants."""
    past = materialize(_baselines(bt.windows, bt.track(), bt.panel, bt.spec))
    windows = past.select("task_id", "model_name", "window_idx").distinct()
    points = scored_points(past.where("prediction IS NOT NULL"), _truth(bt.windows, bt.panel, bt.spec), _scales(bt.windows, bt.panel, bt.spec), windows, bt.tasks)
    per_window = windows.join(window_metrics(points), ["task_id", "model_name", "window_idx"], "left")
    best = materialize(best_baselines(evaluation_summary(past, bt.tasks, bt.windows, per_window), bt.tasks))
    ahead = _baselines(windows_ahead(bt.tasks, bt.spec), bt.track(), bt.panel, bt.spec)
    return ahead.join(best, ["task_id", "model_name"], "left_semi").select("task_id", "model_name", "series_key", "target_name", "step", "ts", "prediction")


def baseline_errors(bt: Backtest, tasks: DataFrame) -> DataFrame:
    """MASE of every baseline per window of the given tasks, which need not be those of ``bt``.

    One row per task, window with an eligible series, and model: the window's
    ``cutoff`` if the task names dates, ``n_series`` and ``mase``, the mean over
    targets, null if one has no point. Points without a forecast do not count.
    """
    windows = materialize(windows_with_spec(tasks, bt.spec).where("eligible"))
    keys = ["task_id", "window_idx", "series_key", "target_name"]
    forecasts = _baselines(windows, bt.track(), bt.panel, bt.spec).where("prediction IS NOT NULL")
    points = forecasts.join(_truth(windows, bt.panel, bt.spec), [*keys, "step", "ts"]).join(_scales(windows, bt.panel, bt.spec), keys)
    scaled = F.when(F.col("abs_scale") > 0, F.abs(F.col("y") - F.col("prediction")) / F.col("abs_scale"))
    per_target = points.groupBy("task_id", "window_idx", "model_name", "target_name").agg(F.avg(scaled).alias("mase"))
    means = per_target.groupBy("task_id", "window_idx", "model_name").agg(F.count("mase").alias("_known"), F.avg("mase").alias("mase"))
    each = (windows.groupBy("task_id", "window_idx").agg(F.first("cutoff_date").alias("cutoff"), F.count("*").alias("n_series"),
                                                          F.first(F.size("targets")).alias("_targets"))
            .withColumn("model_name", F.explode(F.array(*map(F.lit, BASELINE_MODELS)))))
    return each.join(means, ["task_id", "window_idx", "model_name"], "left").select(
        "task_id", "window_idx", "model_name", "cutoff", "n_series", F.when(F.col("_known") == F.col("_targets"), F.col("mase")).alias("mase"))


HOT_METER = "GRID-LOAD-TOTAL"

_TASK_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()), T.StructField("task_name", T.StringType()),
    T.StructField("dataset_id", T.LongType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("num_windows", T.IntegerType()), T.StructField("initial_cutoff", T.StringType()),
    T.StructField("window_step_size", T.StringType()), T.StructField("min_context_length", T.IntegerType()),
    T.StructField("max_context_length", T.IntegerType()), T.StructField("seasonality", T.IntegerType()),
    T.StructField("eval_metric", T.StringType()), T.StructField("extra_metrics", T.ArrayType(T.StringType())),
    T.StructField("quantile_levels", T.ArrayType(T.DoubleType())),
    T.StructField("target", T.ArrayType(T.StringType())),
    T.StructField("known_dynamic_columns", T.ArrayType(T.StringType())),
    T.StructField("past_dynamic_columns", T.ArrayType(T.StringType())),
    T.StructField("static_columns", T.ArrayType(T.StringType()))])


def single_task(spark: SparkSession, dataset_id: int, horizon: int, num_windows: int, seasonality: int,
                eval_metric: str = "MASE") -> DataFrame:
    """A one-row task table for ad-hoc backtests of a derived panel."""
    row = (0, "adhoc", dataset_id, horizon, num_windows, None, None, 1, None, seasonality, eval_metric,
           [], None, ["value"], [], [], [])
    return spark.createDataFrame([row], _TASK_SCHEMA)


def hot_meter_hourly_backtest(spark: SparkSession, root: str, series_key: str = HOT_METER) -> DataFrame:
    """Naive vs seasonal naive MASE on the hot meter's hourly load, three daily windows.

    The meter is averaged into hourly buckets, cut into three windows with
    H = m = 24, forecast by both baselines and scored with MASE per window;
    window_idx -1 holds the mean over windows (null if any is null).
    """
    panel = clean_panel(read_table(spark, root, "observations").where(F.col("series_key") == series_key))
    hourly = materialize(hourly_buckets(panel).select(
        "series_key", F.lit(0).cast("long").alias("dataset_id"), F.col("hour_start").alias("ts"), "value",
        F.lit(None).cast("double").alias("volume")))
    spec = materialize(series_grid(hourly))
    tasks = single_task(spark, 0, 24, 3, 24)
    windows = materialize(windows_with_spec(tasks, spec))
    track = materialize(target_track(hourly, spec))
    fc = _baselines(windows, track, hourly, spec, models=["naive", "seasonal_naive"])
    truth = _truth(windows, hourly, spec)
    scales = _scales(windows, hourly, spec)
    j = (fc.join(truth, on=["task_id", "window_idx", "series_key", "target_name", "step", "ts"], how="inner")
         .join(scales, on=["task_id", "window_idx", "series_key", "target_name"], how="left"))
    scale_ok = F.col("abs_scale").isNotNull() & (F.col("abs_scale") > 0)
    err = F.when(scale_ok & F.col("y").isNotNull(), F.abs(F.col("y") - F.col("prediction")) / F.col("abs_scale"))
    per_window = j.groupBy("model_name", "window_idx").agg(F.avg(err).alias("mase"))
    overall = per_window.groupBy("model_name").agg(
        F.when(F.count("mase") == F.lit(3), F.avg("mase")).alias("mase")).withColumn("window_idx", F.lit(-1))
    return (per_window.select("model_name", F.col("window_idx").cast("int"), "mase")
            .unionByName(overall.select("model_name", F.col("window_idx").cast("int"), "mase")))
