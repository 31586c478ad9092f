"""Plans whose work and memory must grow no faster than the rows."""

import os

import pytest
from pyspark.sql import functions as F

from backcast.operators.context import target_track
from backcast.operators.features import forward_fill
from backcast.operators.grid import positioned, series_grid
from backcast.operators.windows import ground_truth, windows_with_spec
from backcast.outputs import JobOutputs
from backcast.plans.backtest import Backtest
from backcast.plans.models import _first_past
from backcast.plans.panel import fill_missing
from backcast.session import materialize, scratch_dir
from tests.helpers import broadcasts_expanded_rows, panel, task


@pytest.fixture(autouse=True)
def low_threshold(spark):
    """Lets Spark broadcast by its estimates, as it does by default, but nothing larger than the few ranges of these tests."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "2KB")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _inputs(spark):
    p = panel(spark, {"A": [None, 1, 4, None, 2, 8, 5, 7], "B": [None] * 5 + [3, 1, 2], "C": [None] * 6 + [5, 6], "D": list(range(300))}).checkpoint()
    spec = series_grid(p).checkpoint()
    return p, spec, windows_with_spec(task(spark, 2, seasonality=2, max_ctx=4), spec).checkpoint()


def test_no_frame_of_the_track_is_read_anew_for_every_row(spark):
    p, spec, _ = _inputs(spark)
    plan = target_track(p, spec)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "window" in plan and "currentrow$(), unboundedfollowing" not in plan and "1, unboundedfollowing" not in plan


def test_a_position_is_computed_once_per_row(spark):
    p, spec, _ = _inputs(spark)
    plan = positioned(p, spec).where("on_grid").select("series_key", "pos")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("add_months") <= 4  # two for the position, two for its instant


def test_only_what_is_read_twice_is_kept_of_the_windows(spark):
    p, spec, windows = _inputs(spark)
    kept = lambda: {name for name in os.listdir(scratch_dir(spark, "")) if name.startswith("kept-")}
    before = kept()
    past = _first_past(Backtest(p, spec, task(spark, 2, seasonality=2, max_ctx=4), windows))
    assert len(kept() - before) == 1
    assert sorted(r.y for r in past.where("series_key = 'D'").collect()) == [294, 295, 296, 297]


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


GAPS = {"A": [None, 1, "absent", "absent", None, 2, "absent", "absent", "absent", "absent", "absent", 7, None], "B": [None, None]}


def test_a_track_places_the_panel_once_and_spans_empty_chunks(spark, monkeypatch):
    monkeypatch.setattr("backcast.operators.context.POSITION_CHUNK", 4)
    p = materialize(panel(spark, GAPS))
    track = target_track(p, materialize(series_grid(p)))
    assert "ReusedExchange" in _final_plan(track) and _final_plan(track).count("Scan parquet") == 3  # the panel, and the grid for its rows and for the chunks
    rows = sorted((r.pos, r.y, r.cnt, r.last_pos, r.next_pos) for r in track.where("series_key = 'A' AND target_name = 'value'").collect())
    last, after = [None, *[1] * 4, *[5] * 6, 11, 11], [1, 1, *[5] * 4, *[11] * 6, None]
    values, counts = {1: 1.0, 5: 2.0, 11: 7.0}, [0, *[1] * 4, *[2] * 6, 3, 3]
    assert rows == [(pos, values.get(pos), counts[pos], last[pos], after[pos]) for pos in range(13)]


def test_forward_fill_fills_the_grid_once_and_carries_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("backcast.operators.features.POSITION_CHUNK", 4)
    p = materialize(panel(spark, GAPS))
    filled = forward_fill(fill_missing(p, materialize(series_grid(p))))
    assert "ReusedExchange" in _final_plan(filled) and _final_plan(filled).count("Scan parquet") <= 4
    values = {key: [r.value_filled for r in sorted(filled.where(F.col("series_key") == key).collect(), key=lambda r: r.ts)] for key in GAPS}
    assert values == {"A": [*[1.0] * 5, *[2.0] * 6, 7.0, 7.0], "B": [0.0, 0.0]}


def test_known_values_on_a_filled_grid_do_not_broadcast_it(spark):
    p, spec, _ = _inputs(spark)
    known = fill_missing(p, spec).where("value IS NOT NULL")
    assert not broadcasts_expanded_rows(known)
    assert known.count() == 6 + 3 + 2 + 300


def test_known_truth_does_not_broadcast_the_horizons(spark):
    p, spec, windows = _inputs(spark)
    known = ground_truth(windows, p, spec).where("y IS NOT NULL")
    assert not broadcasts_expanded_rows(known)
    assert known.count() == 8


def _broadcasts(spark, df) -> int:
    """Tables that ``df`` broadcasts when Spark's own limit lets it broadcast all that is small."""
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "10MB")
    df = df.select("*")
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("BroadcastExchange")


def test_kept_tables_are_read_by_column(spark):
    kept = materialize(spark.range(5).selectExpr("id", "id * 2 AS twice"))
    plan = kept.select("twice")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<twice:bigint>" in plan and sorted(r.twice for r in kept.collect()) == [0, 2, 4, 6, 8]


def test_a_folder_does_not_get_a_file_from_every_task(spark):
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "id % 5 AS part")
    stored = JobOutputs(spark, "made_up").write("rows", rows, partition_by=("part",))
    assert len(stored.inputFiles()) == 5 and stored.count() == 400
