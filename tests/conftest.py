import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from backcast.session import build_session

TABLES = ["observations", "series_attrs", "packed_series", "tasks", "forecasts", "summaries", "metric_rows",
          "runs", "datasets", "downloads", "sources", "training_sets"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYSPARK_PYTHON", "python")
    session = build_session("local[8]", "backcast-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="backcast-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    cols = [c for c in want.columns]
    def order(r):
        return tuple(str(_norm(r[k])) for k in keys), tuple(str(_norm(r[c])) for c in cols)
    g = sorted(((order(r), r) for r in got[cols].to_dict("records")), key=lambda x: x[0])
    w = sorted(((order(r), r) for r in want[cols].to_dict("records")), key=lambda x: x[0])
    for ((gk, _), gr), ((wk, _), wr) in zip(g, w):
        assert gk == wk, f"keys differ: {gk} vs {wk}"
        for c in cols:
            assert _close(gr[c], wr[c]), f"{c} differs at {gk}: {gr[c]!r} vs {wr[c]!r}"


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)
