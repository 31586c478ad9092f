"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

An anchor's positives are the rows of its own label with the highest scores.
Each positive asks for the best rows of other labels within a window of scores
that ends at, or in proportion to, its own score. The windows of one anchor
overlap, so they are not searched one by one:

1. The upper limits of all windows of an anchor cut the scores into disjoint slots.
2. Anchors and rows meet in blocks. A task keeps the ``k`` best rows of each
   slot for each anchor; nothing else is shuffled.
3. A window holds its own slot and all slots below. The best of these merged,
   from the top down, are its answer, after its lower limit.

Scores are inner products of whole numbers: each component times ``scale``,
rounded down. They are exact, also beyond the range in which doubles are; what
exceeds a 64-bit number counts as the largest or smallest one.

Rows take part if id and label are known and the vector has only finite
components. Vectors of different lengths do not meet. Of rows with the same
``vec_id`` only the one with the smallest label, then vector, counts. Equal
scores go by smaller ``vec_id``. An anchor without positives has no result; an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.storage import stored

ANCHORS_PER_BLOCK = 2_048
ROWS_PER_BLOCK = 8_192
ANCHORS_AT_ONCE = 256
SMALLEST = np.iinfo(np.int64).min
EXACT_IN_DOUBLES = 2.0**53
FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that take part, one per ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.label", "r.embedding")


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.nan_to_num(np.floor(np.stack(vectors).astype(float) * scale))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT_IN_DOUBLES:
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(a) @ exact(b).T, SMALLEST + 1, -(SMALLEST + 1)).astype(np.int64)


def best_in_slots(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, scale: int, same_label: bool) -> pd.DataFrame:
    """Per anchor and slot the ``k`` best of a block's rows, either of the anchor's label or of all others.

    ``limits`` holds the upper limits of an anchor's slots, in ascending order and
    of equal number for all; a row above the last limit is in no slot.
    """
    parts = []
    if anchors.empty or rows.empty:
        return pd.DataFrame(columns=["anchor_id", "slot", "vec_id", "score"])
    rows = rows.sort_values("vec_id")
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), whole_numbers(rows["embedding"], scale)
    for at in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[at:at + ANCHORS_AT_ONCE]
        own, limits = some["anchor_vec_id"].to_numpy(), np.stack(some["limits"])
        scores = exact_products(whole_numbers(some["anchor_embedding"], scale), vectors)
        able = ((labels == some["anchor_label"].to_numpy()[:, None]) == same_label) & (ids != own[:, None])
        below = np.zeros_like(able)
        for slot in range(limits.shape[1]):
            within = able & (scores <= limits[:, slot, None])
            left = np.where(within & ~below, scores, SMALLEST)
            below = within
            for _ in range(min(k, len(ids))):
                best = left.argmax(1)  # the first of equal scores has the smallest id
                score = np.take_along_axis(left, best[:, None], 1)[:, 0]
                found = np.flatnonzero(score > SMALLEST)
                if not len(found):
                    break
                parts.append(pd.DataFrame({"anchor_id": own[found], "slot": slot, "vec_id": ids[best[found]], "score": score[found]}))
                left[found, best[found]] = SMALLEST
    return pd.concat(parts) if parts else best_in_slots(anchors[:0], rows, k, scale, same_label)


def search(anchors: DataFrame, rows: DataFrame, k: int, scale: int, same_label: bool) -> DataFrame:
    """``best_in_slots`` over all rows, for all anchors, in blocks of bounded size."""
    row_blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, ROWS_PER_BLOCK), (anchors, ANCHORS_PER_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys, size = ["_size", "_rows", "_anchors"], F.size("embedding").alias("_size")
    asking = anchors.select("limits", *[F.col(c).alias(f"anchor_{c}") for c in ("vec_id", "label", "embedding")], size, every(row_blocks).alias("_rows"), own(anchor_blocks).alias("_anchors"))
    dealt = rows.select("*", size, own(row_blocks).alias("_rows"), every(anchor_blocks).alias("_anchors"))
    found = asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        lambda some, block: best_in_slots(some, block, k, scale, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mined(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lower: int = 80, upper: int = 100, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Per anchor and positive, the best ``negatives`` rows of other labels whose
    scores lie between ``lower`` and ``upper`` hundredths of the positive's.
    ``anchors`` are rows of ``vectors``.
    """
    rows = stored(usable(vectors), "vectors")
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    everything = F.array(F.lit(-(SMALLEST + 1)).cast("long"))
    near = stored(search(asked.withColumn("limits", everything), rows, positives, scale, same_label=True), "positives")

    # Windows whose limits are equal share a slot; an anchor with fewer windows repeats its last limit.
    hundredths = lambda share: F.col("score").cast("decimal(20,0)") * share / 100
    windows = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place",
                          F.floor(hundredths(upper)).cast("long").alias("limit"), F.ceil(hundredths(lower)).cast("long").alias("least"))
    limits = windows.groupBy("anchor_id").agg(F.array_sort(F.collect_set("limit")).alias("limits"))
    filled = F.concat("limits", F.array_repeat(F.array_max("limits"), F.lit(positives) - F.size("limits")))
    slotted = asked.join(limits.select(F.col("anchor_id").alias("vec_id"), filled.alias("limits")), "vec_id")
    best = search(slotted, rows, negatives, scale, same_label=False).select(
        "anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))

    # At most ``negatives`` rows per slot and as many slots as positives are merged for each window.
    own_slot = (F.array_position("limits", F.col("limit")) - 1).cast("int")
    merged = windows.join(limits, "anchor_id").withColumn("own", own_slot).join(best, "anchor_id").where("slot <= own")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= negatives) & (F.col("negative_score") >= F.col("least")))
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
