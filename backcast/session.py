"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a backtest job wants on any cluster: adaptive execution re-plans
# joins from runtime sizes and splits skewed shuffle partitions. Joins are
# never broadcast from a planner estimate (an exploded window table is
# estimated far below its real size); adaptive execution still broadcasts a
# side once its finished shuffle stage has measured it below 10 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.parquet.nanosAsLong": "false",
}


def build_session(master: str = "local[*]", app_name: str = "backcast",
                  shuffle_partitions: int = 8, driver_memory: str | None = None) -> SparkSession:
    """Create a local session for tests and small runs.

    ``driver_memory`` sizes the driver heap, which in local mode is also the
    executors' heap; it only applies when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is read from the session and never replaced.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="backcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for job outputs."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, name)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and continue from the copy.

    Used for intermediates that several branches of a job read (the clean
    panel, grid specs, window tables): it cuts the lineage, so the plan stays
    small, every branch reads the stored copy instead of recomputing it, and
    a lost executor costs a re-read rather than a recomputation. The copy is
    Parquet: it is several times smaller than the rows of a checkpoint, each
    branch reads only its columns, and joins are planned from its real size
    instead of an estimate.
    """
    path = scratch_dir(df.sparkSession, f"kept-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
