"""The clean long panel: one row per (series_key, ts) from the raw feed.

The raw feed arrives in ingestion order with exact repeats and late
corrections. The clean panel keeps, per (series_key, ts), the row with the
latest ``ingested_at`` (ties: the larger value, null lowest), with NaN turned
into null. The rule is a pure function of the multiset of input rows, so it
is idempotent and independent of order and batching, which is what makes
incremental merges and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.functions.columns import nan_to_null

DOUBLE_COLUMNS = ["value", "volume", "price", "temperature"]
PANEL_COLUMNS = ["series_key", "dataset_id", "ts", "value", "volume", "price", "promo",
                 "temperature", "weather", "source_file", "ingested_at"]
TARGET_COLUMNS = ["value", "volume"]
COVARIATE_COLUMNS = ["price", "promo", "temperature", "weather"]


def _normalised(observations: DataFrame) -> DataFrame:
    return observations.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
                                 for c in PANEL_COLUMNS])


def clean_panel(observations: DataFrame) -> DataFrame:
    """Latest delivered row per (series_key, ts), NaN as null.

    One hash shuffle on (series_key, ts) and a sort within partitions; the
    key includes the instant, so a hot series spreads over all partitions.
    """
    df = _normalised(observations)
    order = [F.col("ingested_at").desc_nulls_last(), F.col("value").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in PANEL_COLUMNS
              if c not in ("series_key", "ts", "ingested_at", "value")]
    w = Window.partitionBy("series_key", "ts").orderBy(*order)
    return (df.where(F.col("series_key").isNotNull() & F.col("ts").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def merge_into_panel(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into a stored clean panel.

    Applying the same batch twice, or batches in any split, yields the same
    panel because the winner rule only compares rows.
    """
    if existing is None:
        return clean_panel(batch)
    return clean_panel(existing.select(*PANEL_COLUMNS).unionByName(batch.select(*PANEL_COLUMNS)))


def ingest_report(observations: DataFrame) -> DataFrame:
    """Counts of raw rows, exact repeats and superseded corrections."""
    df = _normalised(observations)
    exact = df.groupBy(*PANEL_COLUMNS).count()
    per_key = exact.groupBy("series_key", "ts").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.agg(
        F.sum("rows").alias("num_rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("num_exact_repeats"),
        F.sum(F.col("distinct_rows") - 1).alias("num_superseded"),
        F.count(F.lit(1)).alias("num_clean_rows"))


def latest_attributes(series_attrs: DataFrame) -> DataFrame:
    """Current static attributes per series_key.

    The row with the greatest updated_at wins; ties go to the larger
    capacity, then the larger segment text, nulls lowest.
    """
    w = Window.partitionBy("series_key").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("capacity").desc_nulls_last(),
        F.col("segment").desc_nulls_last(), F.col("region").desc_nulls_last())
    return (series_attrs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("series_key", "region", "segment", "capacity"))
