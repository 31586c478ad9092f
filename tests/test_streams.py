"""Streams give the batch result however the feed is cut, also after a stop; the observations are made up."""
import datetime as dt
import itertools

from pyspark.sql import functions as F

from backcast.sources.tables import SCHEMAS
from backcast.streaming import monitor
from tests.helpers import T0, forecasts

HOUR = dt.timedelta(hours=1)
FEED = "series_key string, ts timestamp_ntz, value double, ingested_at timestamp_ntz, seen_until timestamp_ntz"


def observed(series, hour, value, delivered):
    return (series, 1, T0 + hour * HOUR, value, None, None, None, None, None, "made_up.csv", T0 + delivered * HOUR)


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_corrections_take_back_earlier_values(spark, tmp_path):
    predicted = [(1, m, 0, "a", s, T0 + s * HOUR, p, None) for m, s, p in
                 [("x", 1, 10.0), ("x", 2, 20.0), ("x", 3, None), ("x", 4, 5.0), ("y", 1, 11.0), ("y", 1, 12.0), ("y", 2, 2.0)]]
    known = monitor.single_forecasts(forecasts(spark, predicted + predicted[:2])).checkpoint()
    first, late, correction = observed("a", 1, 12.0, 2), observed("a", 2, float("nan"), 3), observed("a", 1, 9.0, 50)
    deliveries = [[first, observed("b", 1, 1.0, 2)], [correction, late], [first, late, observed("a", 3, 1.0, 60)]]

    def run(order, folder):
        feed = lambda: spark.readStream.schema(SCHEMAS["observations"]).option("maxFilesPerTrigger", 1).parquet(str(folder / "feed"))
        states = []
        for rows in order:  # the query stops and starts again after each delivery
            deliver(spark, rows, SCHEMAS["observations"], folder / "feed")
            monitor.run_monitor(feed(), known, str(folder / "scores"), str(folder / "progress"))
            states.append({tuple(r) for r in monitor.current_scores(spark, str(folder / "scores"), known).collect()})
        return states

    want = {(1, "x", "value", 4, 1, 1.0, 1.0), (1, "y", "value", 1, 0, None, None)}
    states = run(deliveries, tmp_path / "ordered")
    assert states[0] == {(1, "x", "value", 4, 1, 2.0, -2.0), (1, "y", "value", 1, 0, None, None)}
    assert states[1] == states[2] == want
    assert run([sum(deliveries, [])], tmp_path / "at_once")[-1] == run(deliveries[::-1], tmp_path / "reversed")[-1] == want
