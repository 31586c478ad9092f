"""Chunked per-series work on a series longer than several position chunks, against direct computations."""

import math

import pytest

from backcast.operators.context import target_track
from backcast.operators.features import EWM_ALPHA, EWM_LOOKBACK, rolling_features
from backcast.operators.grid import series_grid
from backcast.operators.sequence import POSITION_CHUNK
from tests.helpers import panel

N = 2 * POSITION_CHUNK + 900


def _value(i):
    # Made-up values with scattered gaps and one gap spanning a whole chunk.
    if i % 7 == 3 or POSITION_CHUNK - 100 <= i < 2 * POSITION_CHUNK + 200:
        return None
    return round(math.sin(i / 50.0) * 10 + i / 1000.0, 6)


VALUES = [_value(i) for i in range(N)]


def test_track_counts_and_carries_across_chunks(spark):
    p = panel(spark, {"A": VALUES})
    rows = {r.pos: r for r in target_track(p, series_grid(p)).where("target_name = 'value'").collect()}
    assert len(rows) == N
    cnt, last = 0, None
    for i, v in enumerate(VALUES):
        if v is not None:
            cnt, last = cnt + 1, (i, v)
        r = rows[i]
        assert r.cnt == cnt and (r.last_pos, r.last_y) == (last or (None, None)), i
    nxt = None
    for i in range(N - 1, -1, -1):
        if VALUES[i] is not None:
            nxt = (i, VALUES[i])
        assert (rows[i].next_pos, rows[i].next_y) == (nxt or (None, None)), i


def test_rolling_features_across_chunks(spark):
    m = 7
    past = spark.createDataFrame([(1, 0, "A", i, v, m) for i, v in enumerate(VALUES)],
                                 "task_id long, window_idx int, series_key string, pos long, y double, m int")
    windows = spark.createDataFrame([(1, 0, "A", True, 0, N)],
                                    "task_id long, window_idx int, series_key string, eligible boolean, "
                                    "start_pos long, cutoff_pos long")
    got = {r.pos: r for r in rolling_features(past, windows).collect()}
    assert len(got) == N
    seen, ewm = [], None
    for i, v in enumerate(VALUES):
        assert got[i].ewm_1 == pytest.approx(ewm, rel=1e-12) if ewm is not None else got[i].ewm_1 is None, i
        window = [x for x in VALUES[max(0, i - 2 * m + 1):max(0, i - m + 1)] if x is not None]
        want_mean = sum(window) / len(window) if window else None
        if want_mean is None:
            assert got[i].rolling_mean_m is None, i
        else:
            assert got[i].rolling_mean_m == pytest.approx(want_mean, rel=1e-9), i
        if v is not None:
            seen.append(v)
            hist = seen[-(EWM_LOOKBACK + 1):]
            ewm = hist[0]
            for y in hist[1:]:
                ewm = EWM_ALPHA * y + (1 - EWM_ALPHA) * ewm
