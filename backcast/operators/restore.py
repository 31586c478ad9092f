"""Season differences and scaling of contexts, and their inverse for forecasts.

A model may learn from ``z = (y[t] - y[t - m] - mean) / scale``. Its forecasts
come back by adding up the differences of equal season, starting from the last
season of the context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.operators.sequence import unbroadcast
from backcast.operators.statistical import CTX_KEYS

LEAST_SCALE = 1e-9


def difference_scales(values: DataFrame, seasons: DataFrame) -> DataFrame:
    """``lag``, ``mean``, ``scale`` and length ``n`` per context of ``values`` (``k``, ``y``).

    Contexts longer than their task's ``seasonality`` are differenced at that
    lag; ``lag`` is 0 for the others. A context that hardly varies has scale 1.
    """
    sizes = values.groupBy(*CTX_KEYS, "horizon").agg(F.count("*").alias("n")).join(seasons, "task_id")
    sizes = sizes.select(*CTX_KEYS, "horizon", "n", F.when(F.col("n") > F.col("seasonality"), F.col("seasonality")).otherwise(0).alias("lag"))
    each = values.drop("horizon").join(unbroadcast(sizes), CTX_KEYS)
    earlier = each.where("lag > 0").select(*CTX_KEYS, (F.col("k") + F.col("lag")).alias("k"), F.col("y").alias("_before"))
    changes = unbroadcast(each).join(earlier, [*CTX_KEYS, "k"], "left").where("lag = 0 OR k >= lag").withColumn("d", F.col("y") - F.coalesce("_before", F.lit(0.0)))
    deviation = F.stddev_pop("d")
    return changes.groupBy(*CTX_KEYS, "horizon", "n", "lag").agg(
        F.avg("d").alias("mean"), F.when(deviation < LEAST_SCALE, 1.0).otherwise(deviation).alias("scale"))


def restored(forecasts: DataFrame, scales: DataFrame, values: DataFrame) -> DataFrame:
    """``prediction`` on the original scale from forecasts ``z`` per context and ``step``."""
    season = F.when(F.col("lag") > 0, F.pmod(F.col("step") - 1, F.col("lag"))).otherwise(F.col("step"))
    rows = forecasts.join(unbroadcast(scales), CTX_KEYS).withColumn("_season", season).withColumn("_d", F.col("mean") + F.col("scale") * F.col("z"))
    summed = F.sum("_d").over(Window.partitionBy(*CTX_KEYS, "_season").orderBy("step"))
    last = (values.join(unbroadcast(scales.where("lag > 0").select(*CTX_KEYS, "n", "lag")), CTX_KEYS).where("k >= n - lag")
            .select(*CTX_KEYS, (F.col("k") - F.col("n") + F.col("lag")).alias("_season"), F.col("y").alias("_last")))
    # Without a lag every step is a season of its own, and nothing is added.
    base = F.when(F.col("lag") > 0, F.col("_last")).otherwise(0.0)
    return rows.withColumn("_sum", summed).join(unbroadcast(last), [*CTX_KEYS, "_season"], "left").select(
        *CTX_KEYS, F.col("step").cast("int").alias("step"), (F.col("_sum") + base).alias("prediction"))
