"""Positions and running totals along an order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.storage import stored


def with_total_before(df: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``amount``, a whole number, over all rows before this one.

    Rows are cut into ranges of the order, one per task. Each range adds up its
    own rows and starts from the sums of the ranges before it, of which there
    are only as many as there are shuffle partitions. Rows that are equal in
    ``order`` share a range, so the order should tell rows apart.
    """
    part = F.spark_partition_id().alias("_part")
    ranges = stored(df.repartitionByRange(*order).select("*", part, amount.cast("long").alias("_amount")), "ranges")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_part").agg(F.sum("_amount").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before.orderBy("_part")), F.lit(0)).alias("_earlier"))
    within = F.coalesce(F.sum("_amount").over(before.partitionBy("_part").orderBy(*order)), F.lit(0))
    # One row per range, and their number is a setting.
    return (ranges.withColumn(name, within).join(F.broadcast(sums), "_part")
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_part", "_amount", "_earlier"))
