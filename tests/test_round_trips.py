"""Contents that must survive or be noticed: odd text in summary files, moved values, short last months. All rows are made up."""
import datetime as dt

from backcast.operators.grid import dense_grid, series_grid
from backcast.operators.reshape import fingerprint
from backcast.plans.layouts import read_summary_files, write_summary_files
from backcast.session import scratch_dir


def test_summary_files_keep_spaces_quotes_and_empty_text(spark):
    names = [" m ", "", None, 'a "b", c', "two\nlines", "back\\slash", "\\N", "\\\\N"]
    rows = [(f"t {i % 2}" if i else "", n, 0.5 * i, [0.1, 0.5] if i % 2 else None, i, "1.0") for i, n in enumerate(names)]
    summaries = spark.createDataFrame(rows, "task_name string, model_name string, test_error double, quantile_levels array<double>, num_forecasts long, lib_version string")
    folder = scratch_dir(spark, f"summaries-test-{dt.datetime.now().timestamp()}")
    write_summary_files(summaries, folder)
    back = {r.num_forecasts: r for r in read_summary_files(spark, folder).collect()}
    assert [back[i].model_name for i in range(len(names))] == names
    assert [back[i].task_name for i in range(len(names))] == [r[0] for r in rows]
    assert back[0].quantile_levels is None and back[1].quantile_levels == "[0.1, 0.5]"


def test_a_value_moved_to_another_column_changes_the_fingerprint(spark):
    prints = {fingerprint(spark.createDataFrame([row], "dataset_id long, price double, temperature double")).first().fingerprint
              for row in [(1, 5.0, None), (1, None, 5.0)]}
    assert len(prints) == 2


def test_a_monthly_grid_ends_at_the_last_instant(spark):
    days = [dt.datetime(2024, m, 15) for m in range(1, 7)] + [dt.datetime(2024, 7, 3)]
    panel = spark.createDataFrame([("A", 1, d) for d in days], "series_key string, dataset_id long, ts timestamp_ntz")
    assert [r.ts for r in dense_grid(series_grid(panel)).orderBy("pos").collect()] == days[:6]
