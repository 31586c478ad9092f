"""Validation of delivered packed panels on small made-up series."""

import datetime as dt

from backcast.operators.reshape import packed_violations, read_panel

H = dt.timedelta(hours=1)
T0 = dt.datetime(2021, 3, 1)


def _stamps(offsets):
    return [T0 + k * H for k in offsets]


def _packed(spark, rows):
    return spark.createDataFrame(
        rows, "series_id string, timestamp array<timestamp_ntz>, target array<double>, load_kw array<double>, "
              "promo array<bigint>, day_kind array<string>, region string, store_size bigint")


def _row(sid, offsets, n_target=None):
    n = len(offsets) if n_target is None else n_target
    return (sid, _stamps(offsets), [float(i) for i in range(n)], [1.0] * len(offsets), [0] * len(offsets),
            ["work"] * len(offsets), "north", 3)


def test_violations_per_series(spark):
    # Made-up packed series, one per kind of violation.
    rows = [_row("ok", range(6)), _row("gappy", [0, 1, 2, 4, 5]), _row("repeat", [0, 1, 1, 2]),
            _row("short", [0, 1]), _row("ragged", range(5), n_target=4), _row("twice", range(4)),
            _row("twice", range(4))]
    got = {(r.series_id, r.violation) for r in packed_violations(_packed(spark, rows)).collect()}
    assert got == {("gappy", "irregular"), ("repeat", "irregular"), ("short", "frequency_undetermined"),
                   ("ragged", "length_mismatch"), ("twice", "duplicate_id")}


def test_read_panel_keeps_only_valid_series(spark):
    rows = [_row("ok", range(6)), _row("gappy", [0, 1, 2, 4, 5])]
    got = read_panel(_packed(spark, rows)).collect()
    assert {r.series_id for r in got} == {"ok"} and sorted(r.pos for r in got) == list(range(6))
