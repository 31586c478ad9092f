"""Guess the id, timestamp and target columns of a raw flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names recognised as ids and as timestamps, in lookup order.
ID_NAMES = ["id", "series_id", "item_id", "unique_id", "ts_id", "ID"]
TIME_NAMES = ["timestamp", "date", "time", "datetime", "ds", "Date", "Timestamp"]
SAMPLE_ROWS = 5


def detect_roles(table: DataFrame) -> list[tuple[str, str]]:
    """(column, role) in schema order; roles are id, timestamp, target or other.

    Needs one aggregation (row count and distinct counts of the string
    columns) and, only when no timestamp column is typed, the first five rows.
    """
    fields = table.schema.fields
    names = [f.name for f in fields]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    id_col = next((n for n in ID_NAMES if n in names), None)
    if id_col is None and strings:
        stats = table.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count_distinct(F.col(c)).alias(c) for c in strings]).first().asDict()
        id_col = next((c for c in strings if stats[c] < stats["_rows"] / 2), None)
    ts_col = next((n for n in TIME_NAMES if n in names), None)
    if ts_col is None:
        ts_col = next((f.name for f in fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType,
                                                                          T.DateType))), None)
    if ts_col is None:
        sample = table.select(*[F.col(c).try_cast("timestamp_ntz").isNotNull().alias(c) for c in strings]
                              ).limit(SAMPLE_ROWS).collect()
        ts_col = next((c for c in strings if c != id_col and sample and all(r[c] for r in sample)), None)
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.FloatType, T.DoubleType, T.DecimalType)
    roles = []
    for f in fields:
        if f.name == id_col:
            role = "id"
        elif f.name == ts_col:
            role = "timestamp"
        elif isinstance(f.dataType, numeric):
            role = "target"
        else:
            role = "other"
        roles.append((f.name, role))
    return roles


def roles_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, col, role) for name, df in tables.items() for col, role in detect_roles(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, role string")
