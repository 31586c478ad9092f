"""Tables that jobs write beside their result: quarantined rows, reports and copies to keep.

They go to a new folder per run under ``spark.checkpoint.dir``. ``written`` reads
what the last run of a job in this application has left.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from backcast.session import scratch_dir

_FOLDERS: dict[tuple[str, str], str] = {}
log = logging.getLogger(__name__)


def by_folder(table: DataFrame, *columns: str) -> DataFrame:
    """``table`` dealt out so that each task writes to few of the folders by ``columns``; large folders get many tasks."""
    return table.hint("rebalance", *columns) if columns else table


class JobOutputs:
    """The tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.job, self.folder = job, scratch_dir(spark, f"{job}-{uuid.uuid4().hex}")
        _FOLDERS[spark.sparkContext.applicationId, job] = self.folder

    def write(self, name: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table as Parquet and return it as stored, with its columns as they were."""
        path = f"{self.folder}/{name}"
        by_folder(table, *partition_by).write.partitionBy(*partition_by).parquet(path)
        log.info("%s: wrote %s to %s", self.job, name, path)
        return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def written(spark: SparkSession, job: str, name: str) -> DataFrame:
    """A table that the last run of a job has written."""
    return spark.read.parquet(f"{_FOLDERS[spark.sparkContext.applicationId, job]}/{name}")
