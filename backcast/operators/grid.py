"""Regular series grids: step, alignment, length and positions.

Each series' step is its most common gap between consecutive instants (ties:
the smaller). Gaps of 28-31 days mean calendar months and 89-92 days calendar
quarters, aligned like the first instant (month ends stay on month ends);
any other gap is a fixed step. The grid runs from the first to the last
instant. Positions and grid instants are pure arithmetic on the per-series
spec, so mapping rows to positions needs no ordering of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.functions.columns import MICROS_PER_DAY, add_micros, diff_micros
from backcast.operators.sequence import explode_range, modal_gap

SPEC_COLUMNS = ["series_key", "dataset_id", "first_ts", "last_ts", "n_rows", "gap_us",
                "months", "month_end", "tod_us", "length"]


def _months_between(a: Column, b: Column) -> Column:
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("long")


def series_grid(panel: DataFrame) -> DataFrame:
    """One row per series_key with its grid spec and length ``L``."""
    stats = panel.groupBy("series_key").agg(
        F.min("dataset_id").alias("dataset_id"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows"))
    gaps = modal_gap(panel, ["series_key"], "ts")
    spec = stats.join(gaps, on="series_key", how="left")
    days = F.col("gap_us") / F.lit(MICROS_PER_DAY)
    months = (F.when((days >= 28) & (days <= 31), F.lit(1))
              .when((days >= 89) & (days <= 92), F.lit(3)).otherwise(F.lit(0)))
    spec = spec.withColumn("months", months)
    first_day = F.col("first_ts").cast("date")
    spec = spec.withColumn("month_end", F.last_day(first_day) == first_day)
    spec = spec.withColumn("tod_us", diff_micros(first_day.cast("timestamp_ntz"), F.col("first_ts")))
    length = (F.when(F.col("gap_us").isNull(), F.lit(1).cast("long"))
              .when(F.col("months") > 0,
                    F.floor(_months_between(F.col("first_ts"), F.col("last_ts")) / F.col("months")) + 1)
              .otherwise(F.floor(diff_micros("first_ts", "last_ts") / F.col("gap_us")) + 1))
    spec = spec.withColumn("length", length.cast("long"))
    # A last instant early in its month lies before that month's grid instant.
    late = (F.col("months") > 0) & (grid_instant(F.col("length") - 1) > F.col("last_ts"))
    return spec.withColumn("length", F.col("length") - F.when(late, 1).otherwise(0)).select(*SPEC_COLUMNS)


def grid_instant(pos: Column) -> Column:
    """Grid instant at ``pos``; needs the spec columns in scope."""
    base = F.col("first_ts").cast("date")
    shifted = F.add_months(base, (pos * F.col("months")).cast("int"))
    day = F.when(F.col("month_end"), F.last_day(shifted)).otherwise(shifted)
    calendar = add_micros(day.cast("timestamp_ntz"), F.col("tod_us"))
    fixed = add_micros(F.col("first_ts"), pos * F.coalesce(F.col("gap_us"), F.lit(0)))
    return F.when(F.col("months") > 0, calendar).otherwise(fixed)


def grid_position(ts: Column) -> Column:
    """Grid position of an instant (floor for off-grid instants)."""
    cal = F.floor(_months_between(F.col("first_ts"), ts) / F.col("months"))
    cal = cal - F.when(grid_instant(cal) > ts, 1).otherwise(0)
    fixed = F.floor(diff_micros(F.col("first_ts"), ts) / F.col("gap_us"))
    return (F.when(F.col("gap_us").isNull(), F.lit(0))
            .when(F.col("months") > 0, cal).otherwise(fixed)).cast("long")


def positioned(panel: DataFrame, spec: DataFrame) -> DataFrame:
    """Panel rows with ``pos`` and ``on_grid``; off-grid rows keep their floor position."""
    joined = panel.join(spec.drop("dataset_id"), on="series_key", how="inner")
    # Generated, so that the expression is not copied into every column and filter that uses it.
    joined = joined.withColumn("pos", F.explode(F.array(grid_position(F.col("ts")))))
    joined = joined.withColumn("on_grid", grid_instant(F.col("pos")) == F.col("ts"))
    return joined.drop(*[c for c in SPEC_COLUMNS if c not in ("series_key", "length")])


def dense_grid(spec: DataFrame) -> DataFrame:
    """Every grid position 0..L-1 of every series with its instant."""
    rows = explode_range(spec, F.lit(0), F.col("length"), "pos", ["series_key"])
    return rows.select("series_key", "dataset_id", "length", "pos",
                       grid_instant(F.col("pos")).alias("ts"))


def dense_panel(panel: DataFrame, spec: DataFrame, columns: list[str]) -> DataFrame:
    """Dense grid with ``columns`` from the panel row at each instant (null if absent)."""
    on_grid = (positioned(panel, spec).where(F.col("on_grid"))
               .select("series_key", "pos", *columns))
    return dense_grid(spec).join(on_grid, on=["series_key", "pos"], how="left")
