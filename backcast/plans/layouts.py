"""Export layouts, role detection and summary files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.operators import compare as C
from backcast.operators import export as E
from backcast.operators.roles import roles_table
from backcast.plans.backtest import Backtest
from backcast.plans.models import _model_inputs
from backcast.operators.reshape import as_univariate as _as_univariate
from backcast.session import materialize, scratch_dir
from backcast.outputs import JobOutputs
from backcast.sources.tables import read_table


def _univ(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bt = Backtest.load(spark, root)
    return materialize(_as_univariate(_model_inputs(spark, root, bt), bt.tasks)), bt.tasks


def export_long_layout(spark: SparkSession, root: str) -> DataFrame:
    """unique_id / ds / y past and future tables of univariate tasks, beside ``statics``, a row per series."""
    u, t = _univ(spark, root)
    JobOutputs(spark, "export_long_layout").write("statics", E.long_layout_statics(u, t))
    return E.long_layout(u, t)


def export_item_layout(spark: SparkSession, root: str) -> DataFrame:
    """item_id / timestamp / target rows with known and past-only covariates."""
    u, t = _univ(spark, root)
    return E.item_layout(u, t)


def export_packed_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per-series packed float targets, known features and coded weather."""
    u, t = _univ(spark, root)
    return E.packed_layout(u, t)


def export_matrix_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per-series time-by-target matrices with past and known covariates."""
    bt = Backtest.load(spark, root)
    return E.matrix_layout(_model_inputs(spark, root, bt), bt.tasks)


def detect_roles(spark: SparkSession, root: str) -> DataFrame:
    """Guessed id, timestamp and target columns of the raw observation and attribute tables."""
    return roles_table(spark, {name: read_table(spark, root, name) for name in ["observations", "series_attrs"]})


SUMMARY_FILE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("test_error", T.DoubleType()),
    T.StructField("quantile_levels", T.StringType()), T.StructField("num_forecasts", T.LongType()),
    T.StructField("lib_version", T.StringType()), T.StructField("task_name", T.StringType())])


# Null and empty text stay apart, and spaces and line breaks are kept.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def list_text(c) -> F.Column:
    """Canonical text of a list of doubles, e.g. '[0.1, 0.5]'."""
    return F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), ", "), F.lit("]"))


def _marked(c: str) -> F.Column:
    """Text with one more backslash in front if it has one there, so that no text reads as the null marker."""
    return F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c)


def _unmarked(c: str) -> F.Column:
    return F.when(F.col(c).startswith("\\"), F.substring(F.col(c), F.lit(2), F.length(c))).otherwise(F.col(c)).alias(c)


def write_summary_files(loaded: DataFrame, folder: str) -> None:
    """Summaries as CSV with a header, one folder per task_name.

    A folder cannot have an empty name, so that names get a full stop in front.
    """
    out = loaded.select(F.concat(F.lit("."), "task_name").alias("task_name"), _marked("model_name"), "test_error", list_text(F.col("quantile_levels")).alias(
        "quantile_levels"), "num_forecasts", _marked("lib_version"))
    out.write.mode("overwrite").partitionBy("task_name").options(**CSV_OPTIONS).csv(folder)


def read_summary_files(spark: SparkSession, folder: str) -> DataFrame:
    df = (spark.read.schema(SUMMARY_FILE_SCHEMA).options(**CSV_OPTIONS, multiLine=True, basePath=folder)
          .csv(os.path.join(folder, "task_name=*")))
    return df.select(F.substring(F.col("task_name"), F.lit(2), F.length("task_name")).alias("task_name"), _unmarked("model_name"), "test_error",
                     "quantile_levels", "num_forecasts", _unmarked("lib_version"))


def write_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summaries written as per-task CSV folders and merged back into one table."""
    folder = scratch_dir(spark, f"summaries-{uuid.uuid4().hex}")
    write_summary_files(C.load_summaries(read_table(spark, root, "summaries")), folder)
    return read_summary_files(spark, folder)
