"""Mix documents of several sources by target weights, spread evenly over the whole mix.

1. Each source gets words in proportion to its weight. No source gives more
   than ``repeats`` times its own words; what it cannot give is shared among the
   others by their weights.
2. The documents of a source are shuffled and laid end to end, as often as
   needed, and cut into blocks of ``block`` words. The last block ends at the
   source's target, so a source gives exactly as many words as it should.
3. The mix is a row of slots, one per block. Slot number ``i`` belongs to the
   source in whose part of [0, 1) the ``i``-th van der Corput point falls, which
   keeps every stretch of the mix close to the weights. The n-th slot of a
   source takes its n-th block.

A block that finds no slot, since points only come close to the weights, goes
where even spacing would put it. All steps depend only on the rows and the seed,
so that a rerun gives the same mix.

Words are runs of anything but ASCII white space. A null text counts as empty,
and empty documents are in no block. A null ``source`` is a source like others.
Repeated rows are taken one by one. An empty table gives no rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.ordering import with_total_before
from backcast.llm.storage import stored

WORDS_PER_BLOCK = 4096
SPACE = r"\x20\x09-\x0D"
#: The shuffled documents of a source are added up in 2 to this many parts.
PART_BITS = 14
POINT_BITS = 40
SLOTS_PER_RUN = 1 << 16
CELLS = 1 << 12
EARLIER = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    words = F.regexp_replace(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), rf"[{SPACE}]*+[^{SPACE}]++", ".")
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: their part of ``share`` times all words.

    All sources get the same number of words per weight, but for those that
    reach their limit. Each round reshares what is above a limit, and ends the
    search if no source is newly above.
    """
    limit = F.col("size") * float(repeats)
    wanted = (sources.agg(F.sum("size")).first()[0] or 0) * share
    rate = 0.0
    while True:
        held = F.col("weight") * rate >= limit
        given, open_weight = sources.agg(F.sum(F.when(held, limit).otherwise(0.0)), F.sum(F.when(held, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return sources.withColumn("target", F.when(F.col("weight") > 0, limit).otherwise(0.0))
        if (wanted - given) / open_weight <= rate:
            return sources.withColumn("target", F.least(F.col("weight") * rate, limit))
        rate = (wanted - given) / open_weight


def slots(sources: DataFrame, total: int) -> DataFrame:
    """``key``, ``nth`` and ``slot``: each source's slots in order, for sources with ``key`` and ``blocks``, ``total`` in all."""
    total = max(1, total)
    cell = lambda x: F.floor(x * CELLS / total).cast("long")
    parts = with_total_before(sources.where("blocks > 0"), [F.col("key")], F.col("blocks"), "_low").withColumn("_high", F.col("_low") + F.col("blocks"))
    parts = parts.select("key", "_low", "_high", F.explode(F.sequence(cell(F.col("_low")), cell(F.col("_high")))).alias("_cell"))
    digits = F.reverse(F.lpad(F.bin("id"), POINT_BITS, "0"))
    point = F.conv(digits, 2, 10).cast("long") / float(1 << POINT_BITS) * total
    points = sources.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("_point")).withColumn("_cell", cell(F.col("_point")))
    dealt = (points.join(parts, "_cell").where("_point >= _low AND _point < _high")
             .select("key", "slot", F.floor(F.col("slot") / SLOTS_PER_RUN).alias("_run")))
    runs = dealt.groupBy("key", "_run").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("key").orderBy("_run").rowsBetween(*EARLIER)
    runs = runs.select("key", "_run", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("key", "_run").orderBy("slot")) - 1
    return dealt.withColumn("_nth", nth).join(runs, ["key", "_run"]).select("key", (F.col("_nth") + F.col("_before")).alias("nth"), "slot")


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 1, block: int = WORDS_PER_BLOCK, seed: int = 0,
          carried: list[str] | None = None) -> DataFrame:
    """The pieces of documents that make up a mix of ``share`` times as many words as all documents hold.

    ``weights`` holds a ``source`` and its ``weight`` per row; a source without
    a weight gives nothing. Per piece: the document as a struct ``row`` of the
    columns ``carried``, or all of them; its ``size`` in words, its
    ``source_size`` and ``target``; the ``slot`` that the piece belongs to, its
    place ``start`` in the document and its ``length``, in words. ``number``
    tells a source's documents apart. A document that the mix leaves out has one
    row without slot and of length 0.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a key of its own
    rows = docs.select(F.struct(*(carried or ["*"])).alias("row"), key.alias("key"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))
    rows = rows.withColumn("_part", F.shiftrightunsigned("_order", 64 - PART_BITS))
    parts = stored(rows.groupBy("key", "_part").agg(F.sum("size").alias("_words"), F.count("*").alias("_rows")), "parts")
    sizes = parts.groupBy("key").agg(F.sum("_words").alias("size"))
    weighted = stored(sizes.join(weights.select(key.alias("key"), "weight"), "key", "left").fillna(0, ["weight"]), "sources")
    wanted = F.least(F.round("target").cast("long"), F.col("size") * repeats)
    sources = stored(with_targets(weighted, share, repeats).select(
        "key", F.col("size").alias("source_size"), "target", wanted.alias("wanted"), F.ceil(wanted / block).alias("blocks")), "targets")
    total = sources.agg(F.sum("blocks")).first()[0] or 0

    earlier = Window.partitionBy("key").orderBy("_part").rowsBetween(*EARLIER)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0)).alias(column)
    within = Window.partitionBy("key", "_part").orderBy("_order", "size")
    placed = (rows.withColumn("_begin", F.coalesce(F.sum("size").over(within.rowsBetween(*EARLIER)), F.lit(0)))
              .withColumn("_nth", F.row_number().over(within))
              .join(parts.select("key", "_part", before("_words"), before("_rows")), ["key", "_part"]).join(sources, "key")
              .withColumn("_begin", F.col("_begin") + F.col("_words")).withColumn("number", F.col("_nth") + F.col("_rows")))

    # One row per time that the source is gone through, then one per block that the document reaches into.
    begin, nth = F.col("_begin"), F.col("nth")
    end = F.least(begin + F.col("size"), F.col("wanted"))
    passes = placed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    passes = passes.withColumn("_begin", begin + F.col("_pass") * F.col("source_size")).where((F.col("_pass") == 0) | (end > begin))
    reached = F.when(end > begin, F.sequence(F.floor(begin / block), F.floor((end - 1) / block)))
    pieces = passes.withColumn("nth", F.explode_outer(reached))
    start, stop = F.greatest(begin, nth * block), F.least(end, (nth + 1) * block)
    even = F.floor((nth + 0.5) / F.col("blocks") * total)
    return pieces.join(slots(sources, total), ["key", "nth"], "left").select(
        "row", "number", "size", "source_size", "target", F.when(nth.isNotNull(), F.coalesce("slot", even)).alias("slot"),
        F.when(nth.isNotNull(), start - begin).alias("start"), F.when(nth.isNotNull(), stop - start).otherwise(0).alias("length"))


def cut_words(text: str, start: int, length: int) -> str:
    """The words of a text from ``start`` on and the white space after each; a text's leading space belongs to its first word."""
    ends = [0, *(match.end() for match in re.finditer(rf"[^{SPACE}]+[{SPACE}]*", text))]
    return text[ends[start]:ends[start + length]]


def piece_text(text: Column, start: Column, length: Column) -> Column:
    """The text of a piece; null where there is none. The pieces of a document that is taken once join up to its text."""

    def cut(*columns: pa.Array) -> pa.Array:
        return pa.array([cut_words(*piece) if piece[2] else None for piece in zip(*(c.to_pylist() for c in columns))], pa.string())

    return F.arrow_udf(cut, "string")(text, start, length)
