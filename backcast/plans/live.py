"""Jobs that read the observation feed as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from backcast.session import materialize, scratch_dir
from backcast.sources.tables import SCHEMAS, read_table, table_path
from backcast.streaming import monitor


def monitor_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Error and bias of every model's stored forecasts, from the observations that have arrived since."""
    folder = scratch_dir(spark, f"monitor-{uuid.uuid4().hex}")
    forecasts = materialize(monitor.single_forecasts(read_table(spark, root, "forecasts")))
    # The source watches a pattern, which takes a table of one file as well as a folder.
    feed = spark.readStream.schema(SCHEMAS["observations"]).parquet(table_path(root, "observations") + "*")
    monitor.run_monitor(feed, forecasts, f"{folder}/scores", f"{folder}/progress")
    return monitor.current_scores(spark, f"{folder}/scores", forecasts)
