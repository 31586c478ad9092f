"""Draw the documents that look most like a target distribution: importance resampling.

1. Runs of one to ``longest`` words fall into buckets by their hash. How often
   each bucket occurs in the documents and in the target texts gives its gain,
   the logarithm of the ratio of both shares in thousandths.
2. A document's weight is the mean gain of its runs. Adding Gumbel noise to it
   and taking the highest scores draws documents without replacement, in
   proportion to their weights.
3. The lowest score drawn is found by halving the range of scores. Each job
   counts the stored scores above several limits exactly. Among equal scores
   the smaller ``doc_id`` goes first, and the same search settles its limit.
4. Only the documents drawn are put in order, by ranges, to number them.

Words are runs of digits, letters and all characters outside ASCII; only A to Z
are lower-cased. A null or empty text has no runs and weight 0. A document with
too few words is never drawn. A null ``doc_id`` comes last among equal scores.
Repeated rows are drawn one by one. Without target texts the gains tell how rare
a bucket is. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.llm.ordering import with_total_before
from backcast.llm.storage import stored

BUCKETS = 10_000
#: Limits that one counting job tries; 15 stand for four halvings.
LIMITS_PER_JOB = 15
LARGEST = (1 << 63) - 1
#: Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of one to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    found = [np.fromiter(map(crc32, words), np.int64, len(words))]
    for n in range(2, min(longest, len(words)) + 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(n))))
        found.append(np.fromiter(map(crc32, runs), np.int64, len(words) - n + 1))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    each = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in each.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one more occurrence everywhere."""
    more = (target + 1.0) * (source.sum() + len(source))
    return np.floor(1000 * np.log(more / ((source + 1.0) * (target.sum() + len(target))))).astype(np.int64)


def weighed(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's runs."""

    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words, found = features(text.as_py(), longest, len(gains))
            rows.append({"n_words": words, "n_features": len(found), "weight": int(gains[found].sum()) // max(1, len(found))})
        return pa.array(rows, pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")]))

    return F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")(text.cast("binary"))


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends only on the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0)))


def smallest_limit(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The smallest value that at least ``wanted`` rows do not exceed, and how many rows lie below it."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        steps = min(LIMITS_PER_JOB, high - low)
        limits = [low + (high - low) * i // (steps + 1) for i in range(1, steps + 1)]
        counts = rows.agg(*[F.count_if(value <= limit) for limit in limits]).first()
        enough = next((i for i, n in enumerate(counts) if n >= wanted), steps)
        if enough:
            low, below = limits[enough - 1] + 1, counts[enough - 1]
        if enough < steps:
            high = limits[enough]
    return low, below


def within_first(rows: DataFrame, order: list[Column], wanted: int) -> Column:
    """Condition that holds for the first ``wanted`` rows in the order of some columns of whole numbers, which tell all rows apart."""
    chosen, tied = F.lit(False), F.lit(True)
    for value in order if wanted else []:
        limit, below = smallest_limit(rows.where(tied), value, wanted)
        chosen, tied, wanted = chosen | (tied & (value < limit)), tied & (value == limit), wanted - below
    return chosen | tied if wanted else chosen


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = BUCKETS, seed: int = 0, carried: list[str] | None = None) -> DataFrame:
    """Every document as a struct ``row`` with ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn and ranked from 1; the others' ``rank`` is null. ``row``
    holds the columns ``carried``, or all of them.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weight = weighed(F.col("text"), gains, longest)
    scored = docs.select(F.struct(*(carried or ["*"])).alias("row"), F.col("doc_id").alias("_id"), weight.alias("_w")).select(
        "row", F.coalesce("_id", F.lit(LARGEST)).alias("_id"), "_w.*", (F.col("_w.weight") + gumbel(F.col("_id"), seed)).alias("score"))
    scored = stored(scored.withColumn("number", F.monotonically_increasing_id()), "scores")
    long_enough = F.col("n_words") >= least_words
    order = [-F.col("score"), F.col("_id"), F.col("number")]
    able = scored.where(long_enough)
    first = long_enough & within_first(able, order, able.count() * percent // 100)
    ranked = with_total_before(scored.where(first), order, F.lit(1), "rank").withColumn("rank", F.col("rank") + 1)
    rest = scored.where(~first).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("row", "n_features", "weight", "score", "rank")
