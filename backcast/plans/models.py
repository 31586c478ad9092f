"""Feature and forecasting jobs over the task windows of the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.operators import features as X
from backcast.operators import learned as M
from backcast.operators import postprocess as P
from backcast.operators import statistical as S
from backcast.operators.forecasters import baseline_forecasts
from backcast.operators.grid import grid_instant
from backcast.operators.panel import latest_attributes
from backcast.operators.reshape import as_univariate as _as_univariate
from backcast.operators.windows import expected_keys, model_inputs as _inputs, past_future_split
from backcast.plans.backtest import Backtest
from backcast.plans.panel import _clean, fill_missing
from backcast.operators.grid import series_grid
from backcast.session import materialize
from backcast.outputs import JobOutputs
from backcast.sources.tables import read_table


def _split(bt: Backtest) -> DataFrame:
    """Context and horizon rows of all windows: many times the panel, so only what a job reads twice is kept of them."""
    return past_future_split(bt.windows, bt.panel, bt.spec)


def _past_all_targets(bt: Backtest, split: DataFrame) -> DataFrame:
    t = bt.tasks.select("task_id", "target")
    p = split.where(F.col("segment") == "past").join(t, on="task_id").withColumn("target_name", F.explode("target"))
    y = F.when(F.col("target_name") == "value", F.col("value")).when(F.col("target_name") == "volume", F.col("volume"))
    return p.select("task_id", "window_idx", "series_key", "target_name", "pos", y.alias("y"))


def _filled(spark: SparkSession, root: str) -> DataFrame:
    panel = materialize(_clean(spark, root))
    return fill_missing(panel, materialize(series_grid(panel)))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing grid values carried forward (leading gaps take the first value)."""
    return X.forward_fill(_filled(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Date parts, running index and yearly terms per grid instant."""
    return X.calendar_features(_filled(spark, root))


def encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Per-dataset codes of the weather covariate."""
    return X.encode_categoricals(_clean(spark, root))


def _model_inputs(spark: SparkSession, root: str, bt: Backtest) -> DataFrame:
    attrs = latest_attributes(read_table(spark, root, "series_attrs")).select("series_key", "region")
    return _inputs(_split(bt), bt.tasks, attrs)


def attach_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs with current static attributes."""
    bt = Backtest.load(spark, root)
    attrs = latest_attributes(read_table(spark, root, "series_attrs"))
    return X.attach_covariates(_model_inputs(spark, root, bt), attrs)


def as_univariate(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs as univariate series per target."""
    bt = Backtest.load(spark, root)
    return _as_univariate(_model_inputs(spark, root, bt), bt.tasks)


def _first_past(bt: Backtest) -> DataFrame:
    return materialize(X.first_target_past(_split(bt), bt.tasks))


def difference(spark: SparkSession, root: str) -> DataFrame:
    """Context differences at lag 1 and at the season length."""
    bt = Backtest.load(spark, root)
    return X.difference(_first_past(bt), bt.windows)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-context mean, standard deviation and scale per target."""
    bt = Backtest.load(spark, root)
    return X.standard_scale(_split(bt), bt.tasks)


def context_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Last 512 context values, left-padded, with an observed mask."""
    bt = Backtest.load(spark, root)
    return X.context_arrays(_first_past(bt), bt.windows)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged targets per context position with the capped lag set."""
    bt = Backtest.load(spark, root)
    return X.lag_features(_first_past(bt), bt.windows)


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal rolling mean and exponentially weighted mean per context position."""
    bt = Backtest.load(spark, root)
    return X.rolling_features(_first_past(bt), bt.windows)


def _values(bt: Backtest) -> DataFrame:
    track = bt.track()
    return materialize(S.context_values(bt.windows, track))


def panel_ets(spark: SparkSession, root: str) -> DataFrame:
    """Simple exponential smoothing with a grid-searched weight per context."""
    return S.panel_ets(_values(Backtest.load(spark, root)))


def panel_theta(spark: SparkSession, root: str) -> DataFrame:
    """Theta forecasts per context: seasonally adjusted SES with half the trend slope as drift."""
    bt = Backtest.load(spark, root)
    seasons = bt.windows.select("task_id", "seasonality").distinct()
    return S.panel_theta(_values(bt), seasons)


def panel_autoregression(spark: SparkSession, root: str) -> DataFrame:
    """AIC-selected autoregression on first differences per context."""
    return S.panel_autoregression(_values(Backtest.load(spark, root)))


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Normal intervals around naive forecasts from one-step context residuals."""
    bt = Backtest.load(spark, root)
    track = bt.track()
    naive = baseline_forecasts(bt.windows, track, bt.panel, bt.spec, models=["naive"])
    sigma = P.one_step_sigma(materialize(_past_all_targets(bt, _split(bt))))
    return P.forecast_intervals(naive, sigma, bt.tasks)


def median_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Median across models of every forecast key."""
    return P.median_ensemble(read_table(spark, root, "forecasts"))


def fallback_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Model forecasts completed with seasonal naive where the model failed."""
    bt = Backtest.load(spark, root)
    track = bt.track()
    sn = baseline_forecasts(bt.windows, track, bt.panel, bt.spec, models=["seasonal_naive"])
    return P.fallback_forecast(read_table(spark, root, "forecasts"), expected_keys(bt.windows), sn, bt.tasks)


def global_regressor(spark: SparkSession, root: str) -> DataFrame:
    """One GBT model (absolute loss) across all series, forecasting every step."""
    bt = Backtest.load(spark, root)
    track = bt.track()
    return M.global_regressor(bt.windows, track)


def _stand_in_loader():
    return M.mean_of_last_three


def apply_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """A user forecaster run over packed window inputs (here: mean of the last three values); ``timings`` has its seconds per task."""
    bt = Backtest.load(spark, root)
    packed = M.pack_window_inputs(_model_inputs(spark, root, bt), bt.tasks)
    outputs = JobOutputs(spark, "apply_forecaster")
    raw = outputs.write("forecasts", M.apply_forecaster(packed, _stand_in_loader, name="mean_of_last_three"))
    outputs.write("timings", M.forecaster_timings(raw))
    w = bt.windows.where(F.col("eligible")).select("task_id", "window_idx", "series_key", "cutoff_pos", "first_ts",
                                                   "gap_us", "months", "month_end", "tod_us")
    j = raw.join(w, on=["task_id", "window_idx", "series_key"], how="inner")
    return j.select("task_id", "window_idx", "series_key", "target_name", "step",
                    grid_instant(F.col("cutoff_pos") + F.col("step") - 1).alias("ts"), "prediction")


def select_point_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean or median point forecast per task metric."""
    return P.select_point_forecast(read_table(spark, root, "forecasts"), read_table(spark, root, "tasks"))


def snap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Requested quantile levels served from the nearest available level."""
    return P.snap_quantiles(read_table(spark, root, "forecasts"), read_table(spark, root, "tasks"))


def constrain_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts clipped at zero for never-negative contexts, quantiles repaired."""
    bt = Backtest.load(spark, root)
    past = _past_all_targets(bt, _split(bt))
    return P.constrain_forecast(read_table(spark, root, "forecasts"), past)
