"""Model-input table layouts expected by common forecasting toolkits.

All layouts are built from the leakage-safe model inputs, so the horizon
rows only ever carry known-future covariates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.operators.features import MISSING_CATEGORY


def _single_target(univ: DataFrame, tasks: DataFrame) -> DataFrame:
    one = tasks.where(F.size("target") == 1).select("task_id")
    return univ.join(one, on="task_id", how="left_semi")


def long_layout(univ: DataFrame, tasks: DataFrame) -> DataFrame:
    """(unique_id, ds, y) rows for past and future with known covariates; univariate tasks only."""
    u = _single_target(univ, tasks)
    return u.select("task_id", "window_idx", "segment", F.col("item_id").alias("unique_id"), F.col("ts").alias("ds"),
                    "y", "price", "promo")


def long_layout_statics(univ: DataFrame, tasks: DataFrame) -> DataFrame:
    """The static side table of the long layout: one row per unique_id with its region."""
    u = _single_target(univ, tasks)
    return u.groupBy(F.col("item_id").alias("unique_id")).agg(F.max("region").alias("region"))


def item_layout(univ: DataFrame, tasks: DataFrame) -> DataFrame:
    """(item_id, timestamp, target) rows; past-only covariates appear on past rows only."""
    u = _single_target(univ, tasks)
    past = F.col("segment") == "past"
    return u.select("task_id", "window_idx", "segment", "item_id", F.col("ts").alias("timestamp"),
                    F.when(past, F.col("y")).alias("target"), "price", "promo",
                    F.when(past, F.col("temperature")).alias("temperature"),
                    F.when(past, F.col("weather")).alias("weather"), "region")


def _ordered(col: str):
    return lambda s: s[col]


def packed_layout(univ: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per series: float targets, known features over context and horizon, coded weather."""
    u = _single_target(univ, tasks).withColumn("_w", F.coalesce(F.col("weather"), F.lit(MISSING_CATEGORY)))
    vocab = u.select("task_id", "window_idx", "_w").distinct()
    vocab = vocab.withColumn("_code", (F.row_number().over(
        Window.partitionBy("task_id", "window_idx").orderBy("_w")) - 1).cast("int"))
    u = u.join(vocab, on=["task_id", "window_idx", "_w"], how="inner")
    past = F.col("segment") == "past"
    g = u.groupBy("task_id", "window_idx", "item_id").agg(
        F.min(F.when(past, F.col("ts"))).alias("start"),
        F.array_sort(F.collect_list(F.when(past, F.struct("pos", F.col("y").cast("float").alias("v"))))).alias("_t"),
        F.array_sort(F.collect_list(F.struct("pos", F.col("price").cast("float").alias("v")))).alias("_k"),
        F.array_sort(F.collect_list(F.when(past, F.struct("pos", F.col("temperature").cast("float").alias("v")))))
        .alias("_p"),
        F.array_sort(F.collect_list(F.when(past, F.struct("pos", F.col("_code").alias("v"))))).alias("_c"))
    v = _ordered("v")
    return g.select("task_id", "window_idx", "item_id", "start", F.transform("_t", v).alias("target"),
                    F.transform("_k", v).alias("feat_dynamic_real"),
                    F.transform("_p", v).alias("past_feat_dynamic_real"),
                    F.transform("_c", v).alias("weather_code"))


def matrix_layout(inputs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per series: a time-by-target matrix, past covariates and known covariates over context and horizon."""
    t = tasks.select("task_id", F.col("target").alias("_targets"))
    j = inputs.join(t, on="task_id", how="inner")
    row = F.transform("_targets", lambda name: F.when(name == "value", F.col("value"))
                      .when(name == "volume", F.col("volume")))
    past = F.col("segment") == "past"
    promo = F.when(F.col("promo").isNull(), F.lit(None).cast("double")).when(F.col("promo"), 1.0).otherwise(0.0)
    g = j.groupBy("task_id", "window_idx", "series_key").agg(
        F.min(F.when(past, F.col("ts"))).alias("start"),
        F.array_sort(F.collect_list(F.when(past, F.struct("pos", row.alias("v"))))).alias("_t"),
        F.array_sort(F.collect_list(F.when(past, F.struct("pos", F.array(F.col("temperature")).alias("v")))))
        .alias("_p"),
        F.array_sort(F.collect_list(F.struct("pos", F.array(F.col("price"), promo).alias("v")))).alias("_f"))
    v = _ordered("v")
    return g.select("task_id", "window_idx", "series_key", "start", F.transform("_t", v).alias("target"),
                    F.transform("_p", v).alias("past_covariates"), F.transform("_f", v).alias("future_covariates"))
