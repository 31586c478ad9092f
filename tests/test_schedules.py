"""Date-based cutoffs compared with pandas offsets, and windows on made-up series."""
import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from backcast.operators.grid import series_grid
from backcast.operators.schedule import shifted
from backcast.operators.windows import task_violations, windows_with_spec
from tests.helpers import panel, task


def test_steps_follow_the_calendar(spark):
    starts = ["2024-06-01", "2024-06-30", "2024-02-29 13:30:00", "2023-12-31", "2024-01-01", "2024-06-09 01:00:00"]
    steps = ["4h", "15min", "D", "3D", "W", "2W", "1ME", "2ME", "MS", "QE", "2QS", "YE", "3YS"]
    rows = [(s, step, n) for s in starts for step in steps for n in range(4)]
    start = F.col("start").cast("timestamp_ntz")
    found = spark.createDataFrame(rows, "start string, step string, n int").select("*", shifted(start, F.col("step"), F.col("n")).alias("to")).collect()
    for r in found:
        want = pd.Timestamp(r.start) + r.n * pd.tseries.frequencies.to_offset(r.step) if r.n else pd.Timestamp(r.start)
        assert r.to == want.to_pydatetime(), r


def test_dated_windows_start_after_the_instants_up_to_the_cutoff(spark):
    days = panel(spark, {"s": list(range(100)), "late": [1, 2]}, start=dt.datetime(2024, 5, 1))
    late = days.where("series_key = 's'").unionByName(days.where("series_key = 'late'").withColumn("ts", F.expr("ts + INTERVAL 60 DAYS")))
    spec = series_grid(late).checkpoint()

    def cutoffs(initial, step, windows=3):
        found = windows_with_spec(task(spark, 5, windows, initial=initial, step=step), spec).orderBy("window_idx").collect()
        return [[r.cutoff_pos for r in found if r.series_key == key] for key in ("s", "late")]

    assert cutoffs("2024-06-01", "1ME") == [[32, 61, 92], [0, 1, 2]]
    assert cutoffs("2024-06-01T12:00:00", "4h") == [[32, 32, 32], [0, 0, 0]]
    assert cutoffs("2024-06-01", 7)[0] == [32, 39, 46]
    assert cutoffs("2020-01-01", "1YE")[0] == [0, 0, 0]
    assert cutoffs(None, None)[0] == [85, 90, 95] and cutoffs(-48, 4)[0] == [52, 56, 60]


def test_schedules_that_make_no_sense_are_reported(spark):
    problems = lambda **options: {r.violation for r in task_violations(task(spark, 5, 2, **options)).collect()}
    assert problems(initial="2024-06-01", step="1ME") == problems(initial=-20) == problems() == set()
    assert problems(initial=-20, step="1ME") == problems(step="1ME") == {"calendar_step_without_date"}
    assert problems(initial="soon") == {"unknown_initial_cutoff"} and problems(initial="2024-06-01", step="weekly") == {"step_not_positive"}
