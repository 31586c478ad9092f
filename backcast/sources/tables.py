"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema means a file that drifts (an extra column, a
column written with another type) fails loudly at the scan instead of
producing silently different results, and it lets Spark prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


SCHEMAS: dict[str, T.StructType] = {
    "observations": _schema(
        ("series_key", _S), ("dataset_id", _L), ("ts", _TS), ("value", _D), ("volume", _D),
        ("price", _D), ("promo", _B), ("temperature", _D), ("weather", _S),
        ("source_file", _S), ("ingested_at", _TS)),
    "series_attrs": _schema(
        ("series_key", _S), ("dataset_id", _L), ("region", _S), ("segment", _S),
        ("capacity", _L), ("opened_on", T.DateType()), ("updated_at", _TS)),
    "packed_series": _schema(
        ("series_id", _S), ("timestamp", _arr(_TS)), ("target", _arr(_D)), ("load_kw", _arr(_D)),
        ("promo", _arr(_L)), ("day_kind", _arr(_S)), ("region", _S), ("store_size", _L)),
    "tasks": _schema(
        ("task_id", _L), ("task_name", _S), ("dataset_id", _L), ("horizon", _I),
        ("num_windows", _I), ("initial_cutoff", _S), ("window_step_size", _S),
        ("min_context_length", _I), ("max_context_length", _I), ("seasonality", _I),
        ("eval_metric", _S), ("extra_metrics", _arr(_S)), ("quantile_levels", _arr(_D)),
        ("target", _arr(_S)), ("known_dynamic_columns", _arr(_S)),
        ("past_dynamic_columns", _arr(_S)), ("static_columns", _arr(_S))),
    "forecasts": _schema(
        ("task_id", _L), ("model_name", _S), ("window_idx", _I), ("series_key", _S),
        ("target_name", _S), ("ts", _TS), ("step", _I), ("prediction", _D),
        ("quantiles", _arr(_D)), ("created_at", _TS)),
    "summaries": _schema(
        ("task_name", _S), ("dataset_path", _S), ("dataset_config", _S), ("horizon", _L),
        ("num_windows", _L), ("window_step_size", _S), ("initial_cutoff", _S),
        ("min_context_length", _L), ("max_context_length", _L), ("seasonality", _L),
        ("eval_metric", _S), ("extra_metrics", _S), ("quantile_levels", _S),
        ("id_column", _S), ("timestamp_column", _S), ("target", _S),
        ("generate_univariate_targets_from", _S), ("known_dynamic_columns", _S),
        ("past_dynamic_columns", _S), ("static_columns", _S), ("model_name", _S),
        ("test_error", _D), ("training_time_s", _D), ("inference_time_s", _D),
        ("trained_on_this_dataset", _B), ("num_forecasts", _L), ("lib_version", _S),
        ("mase", _D), ("wql", _D), ("mae", _D), ("num_rolling_windows", _L),
        ("rolling_step_size", _S), ("cutoff", _S), ("target_column", _S),
        ("multiple_target_columns", _S)),
    "metric_rows": _schema(
        ("source_file", _S), ("dataset_id", _L), ("dataset_title", _S), ("model_name", _S),
        ("metric_name", _S), ("metric_value", _D), ("prediction_length", _I),
        ("context_window", _I), ("dataset_split", _S), ("computed_by", _S), ("notes", _S),
        ("created_at", _TS)),
    "runs": _schema(
        ("run_id", _L), ("dataset_id", _L), ("model_name", _S), ("training_time_s", _D),
        ("inference_time_s", _D), ("num_forecasts", _L), ("lib_version", _S),
        ("trained_on_this", _B), ("status", _S), ("ran_at", _TS)),
    "datasets": _schema(
        ("dataset_id", _L), ("unified_id", _S), ("source_id", _I), ("title", _S),
        ("homepage", _S), ("data_type", _S), ("dataset_origin", _S), ("declared_freq", _S),
        ("primary_tasks", _arr(_S)), ("paper_id", _S), ("doi", _S), ("url", _S),
        ("publisher", _S), ("organisation", _S), ("pub_year", _I), ("review_action", _S),
        ("enrich_skip", _B), ("created_at", _TS)),
    "downloads": _schema(
        ("dataset_id", _L), ("status", _S), ("download_url", _S), ("url_type", _S),
        ("local_path", _S), ("file_size_bytes", _L), ("attempted_at", _TS),
        ("error_message", _S), ("retry_count", _I)),
    "training_sets": _schema(
        ("model_name", _S), ("dataset_id", _L), ("dataset_title", _S), ("declared_at", _TS)),
    "sources": _schema(
        ("source_id", _I), ("name", _S), ("priority", _I), ("kind", _S), ("base_url", _S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
