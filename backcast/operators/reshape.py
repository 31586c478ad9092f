"""Reshaping between packed, long and wide panel layouts, and forecast layouts.

The canonical layout is long (one row per series and instant). The packed
layout (one row per series with value lists) is an interchange format for
bounded series; it is built by a sorted ``collect_list`` per series and read
back with ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.functions.columns import diff_micros, nan_to_null
from backcast.operators.panel import COVARIATE_COLUMNS, TARGET_COLUMNS

PACKED_DYNAMIC = ["timestamp", "target", "load_kw", "promo", "day_kind"]
PACKED_STATIC = ["region", "store_size"]


def _field(name: str):
    """A one-argument lambda reading struct field ``name`` (for ``transform``)."""
    return lambda s: s[name]


def pack_series(panel: DataFrame, id_col: str, ts_col: str, dynamic: Sequence[str],
                statics: DataFrame | None = None, static_columns: Sequence[str] = ()) -> DataFrame:
    """One row per series: ``timestamp`` and each dynamic column as time-ordered lists."""
    dynamic = list(dynamic)
    rows = panel.groupBy(id_col).agg(
        F.min("dataset_id").alias("dataset_id") if "dataset_id" in panel.columns else F.lit(None).alias("dataset_id"),
        F.array_sort(F.collect_list(F.struct(F.col(ts_col).alias("_t"), *[F.col(c) for c in dynamic]))).alias("_s"))
    out = rows.select(id_col, "dataset_id", F.transform("_s", lambda s: s["_t"]).alias("timestamp"),
                      *[F.transform("_s", _field(c)).alias(c) for c in dynamic])
    if statics is not None:
        out = out.join(statics.select(id_col, *static_columns), on=id_col, how="left")
    return out


def build_packed_panel(panel: DataFrame, attrs: DataFrame) -> DataFrame:
    dyn = TARGET_COLUMNS + COVARIATE_COLUMNS
    packed = pack_series(panel, "series_key", "ts", dyn, attrs, ["region", "segment", "capacity"])
    return packed.select("series_key", "dataset_id", "timestamp", *dyn, "region", "segment", "capacity")


def packed_violations(packed: DataFrame, id_col: str = "series_id", ts_col: str = "timestamp",
                      dynamic: Sequence[str] = PACKED_DYNAMIC) -> DataFrame:
    """(series_id, violation) for duplicate ids, unequal list lengths and irregular instants."""
    fields = {f.name: f.dataType for f in packed.schema.fields}
    for c in [id_col, ts_col]:
        if c not in fields:
            raise ValueError(f"required column {c!r} is missing")
    for c in dynamic:
        if c in fields and not isinstance(fields[c], T.ArrayType):
            raise ValueError(f"dynamic column {c!r} is not a list")
    ts = F.col(ts_col)
    n = F.size(ts)
    gaps = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                       lambda i: diff_micros(F.element_at(ts, i), F.element_at(ts, i + 1)))
    first_gap = diff_micros(F.element_at(ts, 1), F.element_at(ts, 2))
    irregular = (n >= 3) & ~F.forall(gaps, lambda g: (g == first_gap) & (g > 0))
    mismatch = F.lit(False)
    for c in dynamic:
        if c != ts_col and c in fields:
            mismatch = mismatch | (F.coalesce(F.size(c), F.lit(-1)) != n)
    dup = F.count(F.lit(1)).over(Window.partitionBy(id_col)) > 1
    flagged = packed.select(id_col, F.array(
        F.when(dup, F.lit("duplicate_id")), F.when(mismatch, F.lit("length_mismatch")),
        F.when(n < 3, F.lit("frequency_undetermined")), F.when(irregular, F.lit("irregular"))).alias("_v"))
    return (flagged.select(id_col, F.explode("_v").alias("violation")).where(F.col("violation").isNotNull())
            .distinct())


def read_panel(packed: DataFrame) -> DataFrame:
    """Valid packed series in the long layout with double targets (NaN as null)."""
    bad = packed_violations(packed).select("series_id").distinct()
    ok = packed.join(bad, on="series_id", how="left_anti")
    z = ok.select("series_id", "region", "store_size", F.posexplode("timestamp").alias("pos", "timestamp"),
                  "target", "load_kw", "promo", "day_kind")
    return z.select("series_id", F.col("pos").cast("long"), "timestamp",
                    nan_to_null(F.get("target", F.col("pos")).cast("double")).alias("target"),
                    F.get("load_kw", F.col("pos")).alias("load_kw"), F.get("promo", F.col("pos")).alias("promo"),
                    F.get("day_kind", F.col("pos")).alias("day_kind"), "region", "store_size")


def unpack_series(packed: DataFrame) -> DataFrame:
    """Every packed row as long rows paired by index; no validation, NaN kept."""
    w = Window.partitionBy("series_id").orderBy(F.col("timestamp").asc_nulls_first())
    numbered = packed.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))
    z = numbered.select("series_id", "row_no", "region", "store_size",
                        F.posexplode("timestamp").alias("pos", "timestamp"), "target", "load_kw", "promo", "day_kind")
    return z.select("series_id", "row_no", F.col("pos").cast("long"), "timestamp",
                    F.get("target", F.col("pos")).alias("target"), F.get("load_kw", F.col("pos")).alias("load_kw"),
                    F.get("promo", F.col("pos")).alias("promo"), F.get("day_kind", F.col("pos")).alias("day_kind"),
                    "region", "store_size")


def panel_to_wide(panel: DataFrame) -> DataFrame:
    """One row per dataset and instant with ``series_keys``, all series of the dataset in order, and their ``values``.

    Values are placed by the number of their series, so that no table needs a
    column per series. A series without a value at the instant has null there.
    """
    listed = panel.groupBy("dataset_id").agg(F.array_sort(F.collect_set("series_key")).alias("series_keys"))
    numbers = listed.select("dataset_id", F.posexplode("series_keys").alias("number", "series_key"))
    known = panel.join(numbers, ["dataset_id", "series_key"]).groupBy("dataset_id", "ts").agg(
        F.collect_list(F.when(F.col("value").isNotNull(), F.struct("number", "value"))).alias("known"))

    def place(known: pa.Array, sizes: pa.Array) -> pa.Array:
        starts = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
        values, missing = np.zeros(starts[-1]), np.ones(starts[-1], bool)
        points = known.flatten()
        rows = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy())
        at = starts[rows] + points.field("number").to_numpy()
        values[at], missing[at] = points.field("value").to_numpy(), False
        return pa.LargeListArray.from_arrays(starts, pa.array(values, mask=missing)).cast(pa.list_(pa.float64()))

    values = F.arrow_udf(place, "array<double>")("known", F.size("series_keys"))
    return known.join(listed, "dataset_id").select("dataset_id", "ts", "series_keys", values.alias("values"))


def wide_to_panel(wide: DataFrame, ts_col: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot every non-key numeric column into (series_key, ts, value) rows, dropping nulls."""
    value_cols = [f.name for f in wide.schema.fields
                  if f.name not in (ts_col, *keep) and isinstance(f.dataType, T.NumericType)]
    long = wide.unpivot([ts_col, *keep], value_cols, "series_key", "value")
    return long.where(F.col("value").isNotNull()).select(*keep, "series_key", F.col(ts_col).alias("ts"),
                                                        F.col("value").cast("double"))


def explode_targets(panel: DataFrame, targets: Sequence[str] = TARGET_COLUMNS) -> DataFrame:
    """One univariate series per (series, target) named ``{id}_{target}``, covariates repeated."""
    rows = panel.select("series_key", "ts", *COVARIATE_COLUMNS, F.explode(F.array(*[
        F.struct(F.lit(t).alias("target_name"), F.col(t).alias("target")) for t in targets])).alias("_t"))
    return rows.select(F.concat_ws("_", "series_key", "_t.target_name").alias("new_id"), "series_key",
                       "_t.target_name", "ts", "_t.target", *COVARIATE_COLUMNS)


def as_univariate(inputs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Model inputs as one univariate series per target; single targets keep their id."""
    t = tasks.select("task_id", F.col("target").alias("_targets"))
    j = inputs.join(t, on="task_id", how="inner").withColumn("target_name", F.explode("_targets"))
    single = F.size("_targets") == 1
    y = F.when(F.col("segment") == "past",
               F.when(F.col("target_name") == "value", F.col("value"))
               .when(F.col("target_name") == "volume", F.col("volume")))
    return j.select("task_id", "window_idx",
                    F.when(single, F.col("series_key")).otherwise(F.concat_ws("_", "series_key", "target_name"))
                    .alias("item_id"), "series_key", "target_name", "segment", "pos", "ts", y.alias("y"),
                    "price", "promo", "temperature", "weather", "region")


def combine_predictions(forecasts: DataFrame) -> DataFrame:
    """Per-target forecasts rejoined into one row per series and step."""
    f = forecasts.distinct()
    return f.groupBy("task_id", "model_name", "window_idx", "series_key", "step").agg(
        F.max("ts").alias("ts"),
        F.max(F.when(F.col("target_name") == "value", F.col("prediction"))).alias("value_prediction"),
        F.max(F.when(F.col("target_name") == "volume", F.col("prediction"))).alias("volume_prediction"))


def pack_forecasts(forecasts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Flat forecast rows packed into per-series lists by step (complete groups only)."""
    t = tasks.select("task_id", F.col("horizon").cast("int").alias("_h"),
                     F.coalesce(F.size(F.array_sort("quantile_levels")), F.lit(-1)).alias("_nl"))
    f = forecasts.distinct().join(t, on="task_id", how="inner")
    keys = ["task_id", "model_name", "window_idx", "series_key", "target_name"]
    g = f.groupBy(*keys, "_h", "_nl").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("step").alias("_ns"), F.min("step").alias("_mn"),
        F.max("step").alias("_mx"),
        F.array_sort(F.collect_list(F.struct("step", "prediction", "quantiles"))).alias("_s"))
    g = g.where((F.col("_n") == F.col("_h")) & (F.col("_ns") == F.col("_h")) & (F.col("_mn") == 1)
                & (F.col("_mx") == F.col("_h")))
    ok_q = (F.col("_nl") > 0) & F.forall("_s", lambda s: s["quantiles"].isNotNull()
                                         & (F.size(s["quantiles"]) == F.col("_nl")))
    qlists = F.transform(F.sequence(F.lit(0), F.col("_nl") - 1),
                         lambda j: F.transform("_s", lambda s: F.get(s["quantiles"], j)))
    return g.select(*keys, F.transform("_s", lambda s: s["prediction"]).alias("predictions"),
                    F.when(ok_q, qlists).alias("quantile_lists"))


def table_to_panel(table: DataFrame, id_col: str | None, ts_col: str, targets: Sequence[str],
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Any flat table packed into one series per id with sorted timestamps and double targets."""
    idc = F.col(id_col).cast("string") if id_col else F.lit("series_0")
    cols = [nan_to_null(F.col(c).cast("double")).alias(c) for c in targets]
    base = table.select(idc.alias("id"), F.col(ts_col).alias("_t"), *[F.col(c) for c in tie_breakers], *cols)
    g = base.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "_t", *[F.col(c) for c in tie_breakers], *[F.col(c) for c in targets]))).alias("_s"))
    return g.select("id", F.transform("_s", lambda s: s["_t"]).alias("timestamp"),
                    *[F.transform("_s", _field(c)).alias(c) for c in targets])


def top_n_per_group(df: DataFrame, group: str, order: str, n: int, buckets: int = 64) -> DataFrame:
    """The ``n`` smallest distinct ``order`` values per ``group``, skew-safe.

    Each group is first cut into hash buckets that keep their own top ``n``;
    the final ranking per group then sees at most ``n * buckets`` rows.
    """
    d = df.select(group, order).distinct().withColumn("_b", F.pmod(F.xxhash64(order), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_b").orderBy(order)
    stage = d.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy(group).orderBy(order)
    return stage.withColumn("_r2", F.row_number().over(w2)).where(F.col("_r2") <= n).select(group, order)


def limit_series(panel: DataFrame, n: int = 50) -> DataFrame:
    """Rows of the first ``n`` series of each dataset by id in text order."""
    keep = top_n_per_group(panel, "dataset_id", "series_key", n)
    return panel.join(keep, on=["dataset_id", "series_key"], how="left_semi").select(
        "dataset_id", "series_key", "ts", "value")


def profile_panel(panel: DataFrame) -> DataFrame:
    """Series count, row count, length statistics and null targets per dataset."""
    per = panel.groupBy("dataset_id", "series_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nulls"))
    return per.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("num_series"), F.sum("n").alias("num_rows"), F.min("n").alias("min_length"),
        F.median("n").cast("double").alias("median_length"), F.avg("n").alias("mean_length"),
        F.max("n").alias("max_length"), F.sum("nulls").alias("num_null_values"),
    ).select("dataset_id", "num_series", "num_rows", "min_length", "median_length", "mean_length", "max_length",
             "num_null_values", F.lit(len(TARGET_COLUMNS)).alias("num_targets"),
             F.lit(len(COVARIATE_COLUMNS)).alias("num_covariates"))


def fingerprint(panel: DataFrame, group: str = "dataset_id") -> DataFrame:
    """Order-independent content fingerprint per group over every row and the schema.

    Two independent 64- and 32-bit row hashes are summed exactly (as decimals),
    so the result depends only on the multiset of rows; the schema text is
    mixed in so renamed or retyped columns change it too.
    """
    schema_text = panel.schema.simpleString()
    # Row hashes skip nulls, so each column's null flag is hashed too.
    cols = [c for name in panel.columns for c in (F.col(name), F.col(name).isNull())]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    g = panel.groupBy(group).agg(F.count(F.lit(1)).alias("num_rows"), F.sum(h1).alias("_s1"), F.sum(h2).alias("_s2"))
    text = F.concat_ws("|", F.lit(schema_text), F.col("num_rows").cast("string"), F.col("_s1").cast("string"),
                       F.col("_s2").cast("string"))
    return g.select(group, "num_rows", F.sha2(text, 256).alias("fingerprint"))
