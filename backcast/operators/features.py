"""Model features over task-window contexts.

Lookups at other positions (lags, differences, seasonal windows) are
equi-joins on (series, pos) against the positioned panel; per-window
statistics are plain aggregations (partially aggregated before the shuffle);
rolling means read chunked running totals at two positions. Only the
exponentially weighted mean needs ordered rows, and it looks back over a
bounded frame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.operators.sequence import POSITION_CHUNK, explode_range, range_sums, running_totals, unbroadcast

EWM_ALPHA = 0.9
# Weights of the exponentially weighted mean fall as (1 - alpha)^k; beyond this
# many earlier values they are below double precision.
EWM_LOOKBACK = 40
CONTEXT_LENGTH = 512


def first_target_past(split_rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """'past' rows with y = the task's first target."""
    t = tasks.select("task_id", F.col("target")[0].alias("_t"), F.col("seasonality").alias("m"))
    j = split_rows.where(F.col("segment") == "past").join(t, on="task_id", how="inner")
    y = F.when(F.col("_t") == "value", F.col("value")).when(F.col("_t") == "volume", F.col("volume"))
    return j.select("task_id", "window_idx", "series_key", "pos", "ts", y.alias("y"), "m",
                    F.col("_t").alias("target_name"))


def _window_bounds(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("eligible")).select("task_id", "window_idx", "series_key", "start_pos", "cutoff_pos")


def forward_fill(filled: DataFrame) -> DataFrame:
    """Carry the last value forward; leading gaps take the first value; all-missing gives 0.

    Values are carried within position chunks, whose first rows hold what the
    chunk passes on. Both read the same shuffled rows, so the grid is filled once.
    """
    df = filled.select("series_key", "pos", "ts", "value", F.floor(F.col("pos") / F.lit(POSITION_CHUNK)).cast("long").alias("_pc"))
    df = df.where("series_key IS NOT NULL AND _pc IS NOT NULL")  # implied by the join; said here, both of its sides share one shuffle
    # Off-grid rows share their floor position with a grid row; (pos, ts) keeps time order.
    rows = Window.partitionBy("series_key", "_pc").orderBy("pos", "ts")
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.select("series_key", "_pc", "ts", F.last("value", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_last"),
                   F.row_number().over(rows).alias("_n"), F.first("value", ignorenulls=True).over(whole).alias("_head"), F.last("value", ignorenulls=True).over(whole).alias("_tail"))
    series = Window.partitionBy("series_key").orderBy("_pc")
    chunks = df.where("_n = 1").select(
        "series_key", "_pc", F.last("_tail", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.first("_head", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"))
    df = df.select("series_key", "_pc", "ts", "_last").join(unbroadcast(chunks), ["series_key", "_pc"])
    return df.select("series_key", "ts", F.coalesce("_last", "_carry", "_first", F.lit(0.0)).alias("value_filled"))


def calendar_features(filled: DataFrame) -> DataFrame:
    """Date parts, running index and yearly seasonal terms for every row.

    The running index is the rank of the instant within its series. Ordering
    by (pos, ts) is time order on every grid: an off-grid row's floor position
    never exceeds a later row's. The rank is a row number inside position
    chunks plus the row counts of earlier chunks, so no task orders a whole
    series.
    """
    from backcast.operators.sequence import POSITION_CHUNK
    df = filled.withColumn("_pc", F.floor(F.col("pos") / F.lit(POSITION_CHUNK)).cast("long"))
    w_in = Window.partitionBy("series_key", "_pc").orderBy("pos", "ts")
    df = df.withColumn("_rin", F.row_number().over(w_in) - 1)
    w_ch = Window.partitionBy("series_key").orderBy("_pc").rowsBetween(Window.unboundedPreceding, -1)
    offs = (df.groupBy("series_key", "_pc").agg(F.count(F.lit(1)).alias("_n"))
            .select("series_key", "_pc", F.coalesce(F.sum("_n").over(w_ch), F.lit(0)).alias("_off")))
    j = df.join(offs, on=["series_key", "_pc"], how="inner")
    row_index = F.col("_rin") + F.col("_off")
    doy = F.dayofyear("ts")
    angle = F.lit(2 * math.pi) * (doy - 1) / F.lit(365.25)
    return j.select("series_key", "ts", F.hour("ts").alias("hour"),
                    F.pmod(F.dayofweek("ts") + 5, F.lit(7)).alias("weekday"), F.dayofmonth("ts").alias("day_of_month"),
                    doy.alias("day_of_year"), F.month("ts").alias("month"), row_index.cast("long").alias("row_index"),
                    F.sin(angle).alias("year_sin"), F.cos(angle).alias("year_cos"))


MISSING_CATEGORY = "_NA_"


def encode_categoricals(panel: DataFrame, column: str = "weather", group: str = "dataset_id") -> DataFrame:
    """Shared code vocabulary per group; null is the text '_NA_'; codes rank text by code point."""
    counts = panel.groupBy(group, F.coalesce(F.col(column), F.lit(MISSING_CATEGORY)).alias(column)).agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(group).orderBy(column)
    return counts.select(group, column, (F.row_number().over(w) - 1).cast("int").alias("code"), "n_rows")


def attach_covariates(inputs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Current static attributes joined to context and horizon rows; past-only columns cleared on the horizon."""
    j = inputs.drop("region").withColumnRenamed("segment", "segment_kind").join(attrs, on="series_key", how="left")
    fut = F.col("segment_kind") == "future"
    return j.select("task_id", "window_idx", "series_key", "pos", "segment_kind", "price",
                    "promo", F.when(fut, F.lit(None)).otherwise(F.col("temperature")).alias("temperature"),
                    F.when(fut, F.lit(None)).otherwise(F.col("weather")).alias("weather"),
                    "region", "segment", "capacity")


def difference(past: DataFrame, windows: DataFrame) -> DataFrame:
    """y[pos] - y[pos-d] for d = 1 and d = seasonality, within the context."""
    rows = past.withColumn("d", F.explode(F.array_distinct(F.array(F.lit(1), F.col("m")))))
    lagged = rows.withColumn("_lp", F.col("pos") - F.col("d"))
    src = past.select("task_id", "window_idx", "series_key", F.col("pos").alias("_lp"), F.col("y").alias("_yl"))
    j = lagged.join(src, on=["task_id", "window_idx", "series_key", "_lp"], how="left")
    return j.select("task_id", "window_idx", "series_key", "pos", F.col("d").cast("int"),
                    (F.col("y") - F.col("_yl")).alias("diff"))


def standard_scale(split_rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each context, per target; scale 1 for a flat context."""
    t = tasks.select("task_id", "target")
    past = split_rows.where(F.col("segment") == "past").join(t, on="task_id", how="inner")
    past = past.withColumn("target_name", F.explode("target"))
    y = F.when(F.col("target_name") == "value", F.col("value")).when(F.col("target_name") == "volume", F.col("volume"))
    g = past.groupBy("task_id", "window_idx", "series_key", "target_name").agg(
        F.avg(y).alias("mean"), F.stddev_pop(y).alias("std"))
    scale = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return g.select("task_id", "window_idx", "series_key", "target_name", "mean", "std", scale.alias("scale"))


def context_arrays(past: DataFrame, windows: DataFrame, k: int = CONTEXT_LENGTH) -> DataFrame:
    """The last ``k`` context values, left-padded with zeros, with an observed mask."""
    b = _window_bounds(windows)
    slots = explode_range(b, F.col("cutoff_pos") - F.lit(k), F.col("cutoff_pos"), "pos",
                          ["task_id", "window_idx", "series_key"])
    vals = past.select("task_id", "window_idx", "series_key", "pos", "y")
    j = slots.join(vals, on=["task_id", "window_idx", "series_key", "pos"], how="left")
    inside = F.col("pos") >= F.col("start_pos")
    j = j.withColumn("_obs", inside & F.col("y").isNotNull() & (F.col("pos") >= 0))
    g = j.groupBy("task_id", "window_idx", "series_key").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.when(F.col("_obs"), F.col("y")).otherwise(F.lit(0.0)).alias("v"),
                                             F.col("_obs").alias("o")))).alias("_s"))
    return g.select("task_id", "window_idx", "series_key", F.transform("_s", lambda s: s["v"]).alias("context"),
                    F.transform("_s", lambda s: s["o"]).alias("observed"),
                    F.size(F.filter("_s", lambda s: s["o"])).alias("n_observed"))


def lag_sets(windows: DataFrame) -> DataFrame:
    """Kept lags per task window from the median context length."""
    el = windows.where(F.col("eligible")).withColumn("_len", F.col("cutoff_pos") - F.col("start_pos"))
    med = el.groupBy("task_id", "window_idx", "seasonality").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _len)").alias("_med"))
    m = F.col("seasonality")
    n = F.col("_med") - m
    cand = F.array_sort(F.array_distinct(F.array(F.lit(1), F.lit(2), F.lit(3), m, 2 * m)))
    limit = F.least(n - 1, F.greatest(F.lit(1), n - 10))
    kept = F.filter(cand, lambda x: x <= limit)
    kept = F.when(n < 30, F.slice(kept, 1, 5)).otherwise(kept)
    kept = F.when(F.size(kept) == 0, F.array(F.lit(1))).otherwise(kept)
    return med.select("task_id", "window_idx", kept.alias("lags"))


def lag_features(past: DataFrame, windows: DataFrame) -> DataFrame:
    """Target lagged by every kept lag at each context position (null before the context)."""
    lags = lag_sets(windows)
    b = _window_bounds(windows).select("task_id", "window_idx", "series_key", "start_pos")
    rows = past.join(lags, on=["task_id", "window_idx"], how="inner").join(
        b, on=["task_id", "window_idx", "series_key"], how="inner")
    rows = rows.withColumn("lag", F.explode("lags")).withColumn("_lp", F.col("pos") - F.col("lag"))
    src = past.select("task_id", "window_idx", "series_key", F.col("pos").alias("_lp"), F.col("y").alias("_yl"))
    j = rows.join(src, on=["task_id", "window_idx", "series_key", "_lp"], how="left")
    value = F.when(F.col("_lp") >= F.col("start_pos"), F.col("_yl"))
    return j.select("task_id", "window_idx", "series_key", "pos", F.col("lag").cast("int"), value.alias("lag_value"))


def rolling_features(past: DataFrame, windows: DataFrame) -> DataFrame:
    """Seasonal rolling mean at lag m and exponentially weighted mean at lag 1 per context position."""
    b = _window_bounds(windows).select("task_id", "window_idx", "series_key", "start_pos")
    keys = ["task_id", "window_idx", "series_key"]
    rows = past.join(b, on=keys, how="inner")
    tot_in = rows.select(*keys, "pos", F.when(F.col("y").isNotNull(), 1.0).alias("c"), F.col("y").alias("s"))
    totals = running_totals(tot_in, keys, "pos", ["c", "s"])
    m = F.col("m")
    ranges = rows.select(*keys, "pos", F.greatest(F.col("start_pos"), F.col("pos") - 2 * m + 1).alias("lo"),
                         (F.col("pos") - m + 1).alias("hi"))
    ranges = ranges.withColumnRenamed("pos", "_at")
    sums = range_sums(totals, keys, "pos", ["c", "s"], ranges, ["_at"], "lo", "hi")
    roll = sums.select(*keys, F.col("_at").alias("pos"),
                       F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("rolling_mean_m"))
    # Mean after each non-null value, from the last EWM_LOOKBACK + 1 non-null values. Non-null
    # values are numbered by the running count; the look-back runs inside ordinal chunks that
    # carry the previous EWM_LOOKBACK values as a halo, so no task orders a whole context.
    counted = totals.select(*keys, "pos", F.col("c").cast("long").alias("_r")).join(
        rows.select(*keys, "pos", "y"), on=[*keys, "pos"], how="inner")
    nn = counted.where(F.col("y").isNotNull()).withColumn(
        "_oc", F.floor((F.col("_r") - 1) / F.lit(POSITION_CHUNK)).cast("long"))
    halo = (nn.where((F.col("_r") - 1) % POSITION_CHUNK >= POSITION_CHUNK - EWM_LOOKBACK)
            .withColumn("_oc", F.col("_oc") + 1).withColumn("_own", F.lit(False)))
    staged = nn.withColumn("_own", F.lit(True)).unionByName(halo)
    w = Window.partitionBy(*keys, "_oc").orderBy("_r").rowsBetween(-EWM_LOOKBACK, 0)
    hist = staged.select(*keys, "_r", "_own", F.collect_list("y").over(w).alias("_h")).where(F.col("_own"))
    a = EWM_ALPHA
    after = F.aggregate(F.slice("_h", 2, EWM_LOOKBACK), F.element_at("_h", 1),
                        lambda e, y: F.lit(a) * y + F.lit(1 - a) * e)
    nn_after = hist.select(*keys, "_r", after.alias("ewm_1"))
    # The last non-null value strictly before pos is the one numbered count(< pos).
    before = F.col("_r") - F.when(F.col("y").isNotNull(), 1).otherwise(0)
    allr = counted.select(*keys, "pos", before.alias("_r")).join(nn_after, on=[*keys, "_r"], how="left")
    return roll.join(allr.select(*keys, "pos", "ewm_1"), on=[*keys, "pos"], how="inner").select(
        *keys, "pos", "rolling_mean_m", "ewm_1")
