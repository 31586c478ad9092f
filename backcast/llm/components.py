"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, from pairs ``a`` and ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of them. The number of
    edges never grows, and the steps needed grow with the logarithm of the
    number of nodes. Each step is checkpointed, so a lost executor costs a reread.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        pairs = both.join(least, "a").where("b > a AND b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        linked = pairs.join(least, "a")
        pairs = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct().checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
