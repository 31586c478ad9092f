"""What jobs write beside their results, read back and compared with the results."""
import pytest
from backcast.outputs import written
from backcast.plans import backtest, layouts, models, panel
from backcast.sources.tables import read_table
from tests.conftest import data_dir

ROOT = "odd"


def test_valid_and_quarantined_rows_make_up_the_input(spark):
    root = data_dir("sf0.01")
    for job, table, key in ((backtest.validate_predictions, "forecasts", ["task_id", "model_name", "window_idx"]), (panel.validate_packed_panel, "packed_series", ["series_id"])):
        bad = {tuple(r) for r in job(spark, root).select(*key).collect()}
        valid, quarantine = (written(spark, job.__name__, name) for name in ("valid", "quarantine"))
        assert valid.count() + quarantine.count() == read_table(spark, root, table).count() and valid.count() and quarantine.count()
        assert not bad & {tuple(r) for r in valid.select(*key).distinct().collect()}
        assert {tuple(r) for r in quarantine.select(*key).distinct().collect()} <= bad


def test_forecasts_are_kept_by_task_with_their_times(spark):
    root = data_dir(ROOT)
    for job, times in ((backtest.baseline_forecasts, ["task_id", "model_name"]), (models.apply_forecaster, ["task_id"])):
        found = job(spark, root)
        timings = written(spark, job.__name__, "timings")
        assert timings.count() == found.select(*times).distinct().count() and timings.where("inference_time_s <= 0").count() == 0
    ids = {r.unique_id for r in layouts.export_long_layout(spark, root).select("unique_id").distinct().collect()}
    assert {r.unique_id for r in written(spark, "export_long_layout", "statics").collect()} == ids
