"""Scores of stored forecasts, kept up to date while the observations they predicted arrive.

The feed is a Structured Streaming source. For every instant that a forecast
covers, Spark's state store holds the observation that counts so far: the one
delivered last, as in the clean panel. Only instants whose observation changed
in a batch are scored again, and their new errors replace the old ones. A later
correction therefore takes back what the earlier value added.

Each batch writes its errors to a folder of its own. A batch that is repeated
after a stop overwrites its folder, so that no observation is lost or counted
twice. The result depends neither on how the feed is cut into batches nor on
repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.functions.columns import is_finite, nan_to_null
from backcast.operators.panel import TARGET_COLUMNS

KEY = ["task_id", "model_name", "window_idx", "series_key", "target_name", "step"]
GROUP = ["task_id", "model_name", "target_name"]
ERRORS = T.StructType([T.StructField("task_id", T.LongType()), T.StructField("model_name", T.StringType()),
                       T.StructField("window_idx", T.IntegerType()), T.StructField("series_key", T.StringType()),
                       T.StructField("target_name", T.StringType()), T.StructField("step", T.IntegerType()),
                       T.StructField("error", T.DoubleType()), T.StructField("batch", T.LongType())])


def single_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast key; exact repeats count once, and keys with several different rows are left out."""
    rows = forecasts.distinct().groupBy(*KEY).agg(F.count("*").alias("_n"), F.first("ts").alias("ts"), F.first("prediction").alias("prediction"))
    return rows.where("_n = 1").drop("_n")


def latest_actuals(observations: DataFrame) -> DataFrame:
    """The target values that count for each series and instant: those delivered last, and of these the larger value."""
    delivered = F.struct("ingested_at", nan_to_null("value").alias("value"), "dataset_id", nan_to_null("volume").alias("volume"))
    return observations.groupBy("series_key", "ts").agg(F.max(delivered).alias("row")).select("series_key", "ts", "row.value", "row.volume")


def errors_of(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``error``, forecast minus actual, of every forecast of the given instants; null where either is not finite."""
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("target_name"), F.col(c).alias("actual")) for c in TARGET_COLUMNS]))
    values = actuals.select("series_key", "ts", named.alias("t")).select("series_key", "ts", "t.*")
    known = is_finite("prediction") & is_finite("actual")
    return forecasts.join(values, ["series_key", "ts", "target_name"]).select(
        *KEY, F.when(known, F.col("prediction") - F.col("actual")).alias("error"))


def run_monitor(observations: DataFrame, forecasts: DataFrame, scores: str, checkpoint: str) -> None:
    """Take in what has arrived in the stream ``observations`` since the last run, then stop.

    ``forecasts`` is a stored table as ``single_forecasts`` gives it. Errors go
    to the folder ``scores``; Spark keeps progress and state in ``checkpoint``.
    """
    spark = observations.sparkSession
    spark.createDataFrame([], ERRORS).drop("batch").write.mode("overwrite").parquet(f"{scores}/batch=-1")  # so that there is something to read
    covered = forecasts.select("series_key", "ts").distinct()
    actuals = latest_actuals(observations.join(covered, ["series_key", "ts"], "left_semi"))

    def score(changed: DataFrame, batch: int) -> None:
        errors_of(changed, forecasts).write.mode("overwrite").parquet(f"{scores}/batch={batch}")

    (actuals.writeStream.outputMode("update").foreachBatch(score).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_scores(spark: SparkSession, scores: str, forecasts: DataFrame) -> DataFrame:
    """Per task, model and target the number of forecasts and of those scored, their mean absolute error and bias."""
    written = spark.read.schema(ERRORS).option("basePath", scores).parquet(scores)
    last = written.groupBy(*KEY).agg(F.max_by("error", "batch").alias("error"))
    return forecasts.select(*KEY).join(last, KEY, "left").groupBy(*GROUP).agg(
        F.count("*").alias("n_forecasts"), F.count("error").alias("n_scored"),
        F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))
