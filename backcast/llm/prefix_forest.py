"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree of the forest is a sorted array of long hash strings, whose bits are
the signs of random projections. A query descends to the entries that share
the longest prefix with its own hash. If all trees together hold too few, it
ascends in every tree by one bit at a time until they hold enough, and until one
tree alone holds as many different rows as are wanted, or all. The prefix
length therefore adapts to how dense the space is around each query.

The rows are dealt into blocks of bounded size, each with its own forest, and
blocks of queries visit them; a vector that a third of all rows share is thus
spread over all blocks. Every candidate is compared with the query by the
inner product in double precision, and the blocks' best are merged.

Vectors that are null or zero, or hold null or non-finite components, take no
part. Vectors only meet vectors of their own length. Rows that repeat a
``vec_id`` are each a candidate, except for a query of that id; a repeated query
is asked once. Ties go to the
smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES = 24
BITS = 32
#: Entries that the trees together must offer a query, as a share of the rows in a block. Vectors without
#: clusters need this many for a recall of 0.9; clustered ones reach it with far fewer.
OFFERED = 1.0
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 8_192
RESULT = "query_id bigint, vec_id bigint, score double"


class Forest:
    """The sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.bits = vectors, bits
        self.longest = np.sqrt((vectors**2).sum(1).max())
        self.planes = np.random.default_rng(0).standard_normal((vectors.shape[1] + 1, trees * bits))
        # One more component gives all rows the same norm, so that the largest inner product is the smallest angle.
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        hashes = self._hashes(np.column_stack([scaled, rest]))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, 1)

    def _hashes(self, points: np.ndarray) -> np.ndarray:
        """One hash string per tree and point, as an integer."""
        signs = (points @ self.planes > 0).reshape(len(points), -1, self.bits)
        return (signs @ (1 << np.arange(self.bits, dtype=np.int64)[::-1])).T

    def descend(self, queries: np.ndarray, enough: int, different: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query its prefix length, and per tree and query the range of entries with that prefix.

        All trees together hold ``enough`` entries, which may repeat a row, and one of them ``different`` rows.
        """
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        depth = np.full(len(queries), -1)
        low, high = np.zeros_like(hashes), np.zeros_like(hashes)
        for length in range(self.bits, -1, -1):
            open_ = np.flatnonzero(depth < 0)
            if not len(open_):
                break
            step = 1 << (self.bits - length)
            start = hashes[:, open_] // step * step
            for t, entries in enumerate(self.sorted):
                low[t, open_] = np.searchsorted(entries, start[t])
                high[t, open_] = np.searchsorted(entries, start[t] + step)
            held = high[:, open_] - low[:, open_]
            depth[open_[(held.sum(0) >= enough) & (held.max(0) >= different) | (length == 0)]] = length
        return depth, low, high

    def search(self, queries: np.ndarray, k: int, enough: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per query, the rows found that may be among its ``k`` nearest, ties of the last included."""
        _, low, high = self.descend(queries, enough, k)
        found: list[list[np.ndarray]] = [[] for _ in queries]
        for t, order in enumerate(self.order):
            shared = pd.DataFrame({"low": low[t], "high": high[t]}).groupby(["low", "high"]).indices
            for (start, stop), asking in shared.items():
                if start == stop:
                    continue
                rows = order[start:stop]
                scores = queries[asking] @ self.vectors[rows].T
                last = max(0, len(rows) - k)
                least = np.partition(scores, last, axis=1)[:, last] if last else np.full(len(asking), -np.inf)
                for q, own, bound in zip(asking, scores, least):
                    found[q].append(rows[own >= bound - 1e-9 * abs(bound)] if last else rows)
        for q, rows in enumerate(found):
            if rows:
                yield q, np.unique(np.concatenate(rows))


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows that the block's forest finds for each query."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors, asked = (np.stack(x["embedding"]).astype(float) for x in (rows, queries))
    ids, parts = rows["vec_id"].to_numpy(), []
    # Rows with a query's own id are found too, but are no neighbours.
    own = int(rows["vec_id"].value_counts().reindex(queries["vec_id"], fill_value=0).max())
    for q, found in Forest(vectors).search(asked, k + own, int(OFFERED * len(rows)) + k):
        query_id = queries["vec_id"].iat[q]
        found = found[ids[found] != query_id]
        scores = np.einsum("ij,j->i", vectors[found], asked[q])  # row by row: equal rows get equal scores
        best = np.lexsort((ids[found], -scores))[:k]
        parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
    return pd.concat(parts) if parts else nearest_in_block(queries[:0], rows, k)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's ``k`` largest inner products among the rows found."""
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    own, every = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["_size", "_rows", "_queries"]
    size = F.size("embedding").alias("_size")
    dealt = rows.select("*", size, own(blocks).alias("_rows"), every(query_blocks).alias("_queries"))
    asking = asked.select("*", size, every(blocks).alias("_rows"), own(query_blocks).alias("_queries"))
    found = asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(lambda q, r: nearest_in_block(q, r, k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
