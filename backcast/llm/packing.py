"""Best-fit packing: put documents into as few fixed-length token sequences as possible.

Only a document longer than a sequence is cut. The plan depends on nothing
but how many pieces there are of each length, so it is made from a table of
at most ``capacity`` rows, however many documents there are:

1. fill one sequence greedily, each time with the longest piece that fits;
2. take its shortest piece out again if two waiting pieces together fill the
   wider gap more tightly;
3. repeat that same filling for as long as all its lengths last.

Every piece then finds its place by its rank among the pieces of its length.

A null text counts as empty; it still has its end id. Repeated rows are
packed as often as they occur, and rows with a null id like any other. An
empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.encoding import text_encoder
from backcast.llm.storage import stored

#: Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 50_000
SLOT_FIELDS = ("length", "first_rank", "uses", "first_sequence", "offset")


def fill_sequence(sizes: np.ndarray, left: np.ndarray, capacity: int) -> dict[int, int]:
    """How often each waiting length goes into the next sequence. ``sizes`` ascends; ``left`` counts each."""
    use: dict[int, int] = {}
    gap, at = capacity, len(sizes) - 1
    while at >= 0:
        fits = min(int(left[at]), gap // int(sizes[at]))
        if fits:
            use[at] = fits
            gap -= fits * int(sizes[at])
        at = min(at, int(np.searchsorted(sizes, gap, "right"))) - 1
    if gap and sum(use.values()) > 1:
        last = min(use)
        room = gap + int(sizes[last])
        free = left.copy()
        for k, n in use.items():
            free[k] -= n
        waiting = np.flatnonzero((free > 0) & (sizes < room))
        if len(waiting):
            short = sizes[waiting]
            partner = np.searchsorted(short, room - short, "right") - 1
            partner -= (partner == np.arange(len(short))) & (free[waiting] < 2)
            both = np.where(partner >= 0, short + short[partner], 0)
            best = int(np.argmax(both))
            if both[best] > sizes[last]:
                use[last] -= 1
                for k in (int(waiting[best]), int(waiting[partner[best]])):
                    use[k] = use.get(k, 0) + 1
    return {k: n for k, n in use.items() if n}


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, as rows of ``SLOT_FIELDS`` in order of length and rank.

    The pieces of ``length`` from ``first_rank`` on go to the sequences from
    ``first_sequence`` on, ``uses`` to each, side by side from ``offset``.
    """
    sizes = np.array(sorted(counts), np.int64)
    left = np.array([counts[int(s)] for s in sizes], np.int64)
    placed = {int(s): 0 for s in sizes}
    slots, sequence = [], 0
    while len(sizes):
        use = fill_sequence(sizes, left, capacity)
        times = min(int(left[k]) // n for k, n in use.items())
        offset = 0
        for k, n in sorted(use.items(), reverse=True):
            size = int(sizes[k])
            slots.append((size, placed[size], n, sequence, offset))
            placed[size] += n * times
            left[k] -= n * times
            offset += n * size
        sequence += times
        if any(left[k] == 0 for k in use):
            sizes, left = sizes[left > 0], left[left > 0]
    return np.array(sorted(slots), np.int64).reshape(-1, len(SLOT_FIELDS))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` of 1 to ``capacity``.

    The table is read twice, so it should not be costly to compute.
    """
    sizes = pieces.groupBy("length").count()
    counts = {r["length"]: r["count"] for r in sizes.collect()}  # at most `capacity` rows
    slots = plan_slots(counts, capacity)
    groups = pieces.sparkSession.createDataFrame([(k, -(-n // RANKED_TOGETHER)) for k, n in counts.items()], "length bigint, _groups bigint")
    spread = (pieces.join(F.broadcast(groups), "length")
              .withColumn("_group", F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "length"]), "_groups")))
    before = (spread.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (spread.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    place = _places(F.col("length"), F.col("_rank"), slots)
    return ranked.withColumn("_place", place).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _places(length: Column, rank: Column, slots: np.ndarray) -> Column:
    """Look the place of each piece up in the plan."""
    columns = dict(zip(SLOT_FIELDS, slots.T)) if len(slots) else {}

    def find(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        step = int(max(columns["first_rank"].max(), rank.max(initial=0))) + 1
        at = np.searchsorted(columns["length"] * step + columns["first_rank"], size * step + rank, "right") - 1
        copy, within = np.divmod(rank - columns["first_rank"][at], columns["uses"][at])
        found = [columns["first_sequence"][at] + copy, columns["offset"][at] + within * size]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    return F.arrow_udf(find, "sequence_id bigint, offset bigint")(length, rank)


def cut_pieces(text: Column, tokenizer_path: str, end_id: int, capacity: int) -> Column:
    """Array of ``(length, ids_crc32)`` per piece of the text's ids, with the end id after them."""

    def cut(ids: bytes) -> Iterator[dict]:
        for start in range(0, len(ids), 4 * capacity):
            piece = ids[start:start + 4 * capacity]
            yield {"length": len(piece) // 4, "ids_crc32": zlib.crc32(piece)}

    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        kind = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return pa.array([list(cut(encoder.encode(text.as_py()) + end)) for text in texts], kind)

    return F.arrow_udf(encode, "array<struct<length: bigint, ids_crc32: bigint>>")(text)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of each document: which ids it holds, its place in the packed sequences, and the document's ``carried`` columns."""
    cut = docs.select("doc_id", *carried, F.posexplode(cut_pieces(F.col("text"), tokenizer_path, end_id, capacity)).alias("piece", "_cut"))
    pieces = cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "_cut.length", "_cut.ids_crc32", *carried)
    return pack(stored(pieces, "pieces"), capacity)
