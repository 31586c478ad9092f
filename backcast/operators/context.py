"""Per-position context tracks and per-window context summaries.

A track holds, for every grid position of every (series, target): the value,
the running count of non-null values, the last non-null value at or before
the position and the next one at or after it. Carries are computed inside
position chunks and stitched with a per-chunk table, so no task orders a
whole series. A window's context [start, cutoff) is then summarised by
reading the track at two positions with equi-joins: no history is copied
per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.operators.grid import positioned
from backcast.operators.panel import TARGET_COLUMNS
from backcast.operators.sequence import POSITION_CHUNK, unbroadcast


def target_track(panel: DataFrame, spec: DataFrame) -> DataFrame:
    """Dense per-position track of every target of every series.

    Columns: series_key, target_name, pos, y, cnt (non-null values at
    positions <= pos), last_pos/last_y, next_pos/next_y.

    Only the rows of the panel are dealt out and sorted, by position chunk, with
    both targets side by side; a row for the start of each chunk holds the chunk's
    totals, from which a small per-chunk window stitches the chunks together. The
    grid positions up to the next row are filled in last, since they differ from
    the row before them only in having no value. Every frame starts where its
    partition does, so the work grows with the rows.
    """
    values = positioned(panel, spec).where("on_grid").select("series_key", "length", "pos", *TARGET_COLUMNS, F.lit(False).alias("_start"))
    starts = spec.select("series_key", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(POSITION_CHUNK).cast("long"))).alias("pos"),
                         *[F.lit(None).cast("double").alias(c) for c in TARGET_COLUMNS], F.lit(True).alias("_start"))
    df = values.unionByName(starts).withColumn("_pc", F.floor(F.col("pos") / F.lit(POSITION_CHUNK)).cast("long"))
    # The length belongs to the series. With it, and with the filter that the join implies, rows and chunks read the same and so share one shuffle.
    keys = ["series_key", "length", "_pc"]
    df = df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    chunk = Window.partitionBy(*keys)
    rows = chunk.orderBy("pos", F.desc("_start"))
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = chunk.orderBy(F.desc("pos"), "_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mark = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(c).alias("v"))) for c in TARGET_COLUMNS}
    each = lambda columns: [column for c in TARGET_COLUMNS for column in columns(c)]
    df = df.select("*", F.lead("pos").over(rows).alias("_until"), *each(lambda c: [
        F.count(c).over(upto).alias(f"_cin_{c}"), F.last(mark[c], ignorenulls=True).over(upto).alias(f"_lin_{c}"),
        F.last(mark[c], ignorenulls=True).over(after).alias(f"_nin_{c}"), F.count(c).over(whole).alias(f"_ct_{c}"),
        F.last(mark[c], ignorenulls=True).over(whole).alias(f"_lch_{c}"), F.first(mark[c], ignorenulls=True).over(whole).alias(f"_fch_{c}")]))
    before = Window.partitionBy("series_key").orderBy("_pc").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("series_key").orderBy(F.desc("_pc")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.where("_start").select(*keys, *each(lambda c: [
        F.coalesce(F.sum(f"_ct_{c}").over(before), F.lit(0)).alias(f"_off_{c}"), F.last(f"_lch_{c}", ignorenulls=True).over(before).alias(f"_lcarry_{c}"),
        F.last(f"_fch_{c}", ignorenulls=True).over(later).alias(f"_ncarry_{c}")]))
    df = df.drop(*each(lambda c: [f"_ct_{c}", f"_lch_{c}", f"_fch_{c}"])).join(unbroadcast(chunks), keys)
    until = F.coalesce("_until", F.least(F.col("length"), (F.col("_pc") + 1) * F.lit(POSITION_CHUNK)))
    df = df.where(~F.col("_start") | (until > F.col("pos"))).withColumn("_at", F.explode(F.sequence(F.col("pos"), F.greatest(until - 1, "pos"))))
    here = F.col("_at") == F.col("pos")
    tracks = F.array(*[F.struct(
        F.lit(c).alias("target_name"), F.when(here, F.col(c)).alias("y"), (F.col(f"_cin_{c}") + F.col(f"_off_{c}")).cast("long").alias("cnt"),
        F.coalesce(f"_lin_{c}", f"_lcarry_{c}").alias("last"), F.coalesce(F.when(here, mark[c]), f"_nin_{c}", f"_ncarry_{c}").alias("next")) for c in TARGET_COLUMNS])
    return df.select("series_key", F.col("_at").alias("pos"), F.explode(tracks).alias("t")).select(
        "series_key", "t.target_name", "pos", "t.y", "t.cnt", F.col("t.last.p").alias("last_pos"), F.col("t.last.v").alias("last_y"),
        F.col("t.next.p").alias("next_pos"), F.col("t.next.v").alias("next_y"))


def context_summary(windows: DataFrame, track: DataFrame) -> DataFrame:
    """Per eligible (task, window, series, target): n, first, last of the context.

    ``windows`` carries task_id, window_idx, series_key, targets, start_pos,
    cutoff_pos and eligible. Reads the track at cutoff-1 and at start.
    """
    el = (windows.where(F.col("eligible"))
          .select("task_id", "window_idx", "series_key", F.explode("targets").alias("target_name"),
                  "start_pos", "cutoff_pos"))
    reads = el.select("*", F.explode(F.array(
        F.struct(F.lit("hi").alias("side"), (F.col("cutoff_pos") - 1).alias("pos")),
        F.struct(F.lit("lo").alias("side"), F.col("start_pos").alias("pos")))).alias("_r")
    ).select("task_id", "window_idx", "series_key", "target_name", "start_pos", "cutoff_pos",
             "_r.side", "_r.pos")
    t = track.select("series_key", "target_name", "pos", "y", "cnt", "last_pos", "last_y",
                     "next_pos", "next_y")
    hit = reads.join(t, on=["series_key", "target_name", "pos"], how="left")
    keys = ["task_id", "window_idx", "series_key", "target_name", "start_pos", "cutoff_pos"]
    g = hit.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == "hi", F.col("cnt"))).alias("cnt_hi"),
        F.max(F.when(F.col("side") == "lo", F.col("cnt") - F.when(F.col("y").isNotNull(), 1).otherwise(0)))
        .alias("cnt_before"),
        F.max(F.when(F.col("side") == "hi", F.col("last_pos"))).alias("last_pos"),
        F.max(F.when(F.col("side") == "hi", F.col("last_y"))).alias("last_y"),
        F.max(F.when(F.col("side") == "lo", F.col("next_pos"))).alias("next_pos"),
        F.max(F.when(F.col("side") == "lo", F.col("next_y"))).alias("next_y"))
    has = F.col("cutoff_pos") > F.col("start_pos")
    n = F.when(has, F.coalesce(F.col("cnt_hi"), F.lit(0)) - F.coalesce(F.col("cnt_before"), F.lit(0))) \
        .otherwise(F.lit(0))
    last_ok = has & (F.col("last_pos") >= F.col("start_pos"))
    first_ok = has & (F.col("next_pos") < F.col("cutoff_pos"))
    return g.select(*keys, n.cast("long").alias("n"),
                    F.when(last_ok, F.col("last_y")).alias("last_y"),
                    F.when(last_ok, F.col("last_pos")).alias("last_pos"),
                    F.when(first_ok, F.col("next_y")).alias("first_y"))
