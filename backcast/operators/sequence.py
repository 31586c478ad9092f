"""Skew-safe building blocks for ordered per-series work.

A single series may hold a large share of all rows, so nothing here puts a
whole series into one task: ranges are exploded in chunks that are spread
over the cluster before they are expanded, consecutive gaps and running
totals are computed per (series, chunk) and stitched with a small per-chunk
table, and lookups at other positions are equi-joins on (series, pos).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backcast.functions.columns import MICROS_PER_DAY, micros_since_epoch

# Positions per chunk when a range is expanded or a running total is taken.
POSITION_CHUNK = 4096
# Time span per chunk when consecutive instants are compared.
TIME_CHUNK_MICROS = 28 * MICROS_PER_DAY


def explode_range(df: DataFrame, lo: str | Column, hi: str | Column, out: str,
                  partition_keys: Sequence[str], chunk: int = POSITION_CHUNK) -> DataFrame:
    """One row per integer in [lo, hi) for every input row, named ``out``.

    The range is first cut into chunks of ``chunk`` positions and the chunk
    rows are hash-distributed by ``partition_keys`` plus the chunk number,
    so a very long range is expanded by many tasks instead of one. The next
    join of the rows sorts and merges, see ``unbroadcast``.
    """
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    staged = (df.withColumn("_lo", lo_c.cast("long")).withColumn("_hi", hi_c.cast("long"))
              .where(F.col("_hi") > F.col("_lo")))
    n_chunks = F.floor((F.col("_hi") - F.col("_lo") - 1) / F.lit(chunk)).cast("long")
    staged = staged.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
    staged = staged.repartition(*[F.col(k) for k in partition_keys], F.col("_chunk"))
    first = F.col("_lo") + F.col("_chunk") * F.lit(chunk)
    last = F.least(F.col("_hi"), first + F.lit(chunk)) - F.lit(1)
    out_df = staged.withColumn(out, F.explode(F.sequence(first, last)))
    return unbroadcast(out_df.drop("_lo", "_hi", "_chunk"))


def unbroadcast(rows: DataFrame) -> DataFrame:
    """Make the next join of ``rows`` a sort-merge join.

    Spark takes rows expanded from ranges to be as small as the ranges. An
    inner join would therefore collect them on the driver and broadcast them.
    A broadcast table also takes 64 MB of the driver's memory at least, however
    few rows it has, so plans with many joins should not broadcast each of them.
    """
    return rows.hint("merge")


def consecutive_gaps(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Gap in microseconds between each pair of consecutive distinct instants.

    Returns ``keys + [gap_us]``, one row per consecutive pair. Instants are
    grouped into fixed time chunks; gaps inside a chunk come from a window
    over (keys, chunk), gaps across chunks from a window over the per-chunk
    minimum and maximum, which has one row per chunk. Repeated instants have
    no gap between them and are passed over.
    """
    keys = list(keys)
    base = (df.select(*keys, micros_since_epoch(ts).alias("_us")).where(F.col("_us").isNotNull())
            .withColumn("_tc", F.floor(F.col("_us") / F.lit(TIME_CHUNK_MICROS)).cast("long")))
    w_in = Window.partitionBy(*keys, "_tc").orderBy("_us")
    inner = (base.withColumn("gap_us", F.col("_us") - F.lag("_us").over(w_in))
             .where(F.col("gap_us") > 0).select(*keys, "gap_us"))
    per_chunk = base.groupBy(*keys, "_tc").agg(F.min("_us").alias("_mn"), F.max("_us").alias("_mx"))
    w_ch = Window.partitionBy(*keys).orderBy("_tc")
    across = (per_chunk.withColumn("gap_us", F.col("_mn") - F.lag("_mx").over(w_ch))
              .where(F.col("gap_us").isNotNull()).select(*keys, "gap_us"))
    return inner.unionByName(across)


def modal_gap(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Most common consecutive gap per key (ties: the smaller gap)."""
    keys = list(keys)
    counts = consecutive_gaps(df, keys, ts).groupBy(*keys, "gap_us").count()
    best = counts.groupBy(*keys).agg(
        F.max(F.struct(F.col("count"), (-F.col("gap_us")).alias("neg"))).alias("_b"))
    return best.select(*keys, (-F.col("_b.neg")).alias("gap_us"))


def running_totals(df: DataFrame, keys: Sequence[str], pos: str, values: Sequence[str],
                   chunk: int = POSITION_CHUNK) -> DataFrame:
    """Inclusive running sums of ``values`` along ``pos`` within each key.

    Nulls count as zero. Each sum is the within-chunk running sum plus the
    total of all earlier chunks of the same key, so no task ever orders a
    whole series.
    """
    keys, values = list(keys), list(values)
    base = df.select(*keys, pos, *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v)
                                   for v in values])
    base = base.withColumn("_pc", F.floor(F.col(pos) / F.lit(chunk)).cast("long"))
    w_in = (Window.partitionBy(*keys, "_pc").orderBy(pos)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = base.select(*keys, pos, "_pc", *[F.sum(v).over(w_in).alias(v) for v in values])
    totals = base.groupBy(*keys, "_pc").agg(*[F.sum(v).alias(v) for v in values])
    w_ch = Window.partitionBy(*keys).orderBy("_pc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_pc", *[F.coalesce(F.sum(v).over(w_ch), F.lit(0.0))
                                            .alias(f"_off_{v}") for v in values])
    joined = inner.join(unbroadcast(offsets), on=[*keys, "_pc"], how="inner")
    return joined.select(*keys, pos, *[(F.col(v) + F.col(f"_off_{v}")).alias(v) for v in values])


def range_sums(totals: DataFrame, keys: Sequence[str], pos: str, values: Sequence[str],
               ranges: DataFrame, range_keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Sums of ``values`` over positions [lo, hi) for every row of ``ranges``.

    ``totals`` holds inclusive running sums (``running_totals``) at every
    position of a dense grid. ``ranges`` carries ``keys`` (the join keys into
    ``totals``), ``range_keys`` (its own identity), ``lo`` and ``hi``. Both
    boundary reads go through one equi-join on (keys, pos). An empty range
    gives zeros.
    """
    keys, values, range_keys = list(keys), list(values), list(range_keys)
    ident = list(dict.fromkeys(range_keys + keys))
    bounds = ranges.select(*ident, F.col(lo).cast("long").alias("_lo"), F.col(hi).cast("long").alias("_hi"))
    reads = (bounds.where(F.col("_hi") > F.col("_lo"))
             .select(*ident, F.explode(F.array(
                 F.struct(F.lit(1.0).alias("sign"), (F.col("_hi") - 1).alias(pos)),
                 F.struct(F.lit(-1.0).alias("sign"), (F.col("_lo") - 1).alias(pos)))).alias("_r"))
             .select(*ident, "_r.sign", F.col(f"_r.{pos}").alias(pos)))
    hits = reads.join(totals.select(*keys, pos, *values), on=[*keys, pos], how="left")
    summed = hits.groupBy(*ident).agg(*[F.sum(F.col("sign") * F.coalesce(F.col(v), F.lit(0.0))).alias(v)
                                        for v in values])
    out = bounds.select(*ident).join(unbroadcast(summed), on=ident, how="left")
    return out.select(*ident, *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values])
