"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Every text gets the hashes of its n-grams, a key of the whole set, and a
   MinHash signature in bands. Texts with equal sets form one class, and only
   one of them is compared.
2. Classes that share a band meet in a bucket. Buckets with the same members
   are compared once. A large bucket is cut into blocks, and each pair of
   blocks is a task of its own, so that a bucket may hold a third of all rows.
3. A task compares the full n-gram sets of its texts. It returns, per class,
   its number of links and one class it is connected to, not the pairs. A pair
   is counted only in the first band that it shares.
4. Linked classes are joined to groups by connected components.

The number of bands and their rows follow from the similarity and the wanted
recall of pairs that are just similar enough.

A text with fewer than ``n`` words is one n-gram. A text without words has no
n-grams and links to nothing. Repeated rows are copies of each other. An empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.llm.components import connected_components
from backcast.llm.shingles import word_shingles
from backcast.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
#: Texts of one bucket that one task compares with as many others.
BLOCK = 256
COLUMNS_AT_ONCE = 4096
BUCKET = ["band", "value", "one", "other"]


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that find a pair of this similarity with this probability."""
    bands_for = lambda rows: math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
    rows = max(r for r in range(1, 20) if r == 1 or r * bands_for(r) <= most_hashes)
    return bands_for(rows), rows


def signature(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit number per band of the MinHash signature."""
    seeds = np.random.default_rng(0).integers(0, 2**32, (2, bands * rows, 1), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, (1 << 20) // len(short))
    least = [((short ^ seeds[0, i:i + step]) * (seeds[1, i:i + step] | np.uint32(1))).min(1) for i in range(0, bands * rows, step)]
    parts = np.concatenate(least).reshape(bands, rows)
    return np.array([xxhash.xxh64_intdigest(part.tobytes()) for part in parts], np.uint64).view(np.int64)


def signed(text: Column, words: int, bands: int, rows: int) -> Column:
    """Struct of ``key``, equal for equal n-gram sets, and ``bands``; both null for a text without words."""

    def sign(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            shingles = word_shingles(text.as_py(), words)
            found.append({"key": xxhash.xxh3_128_digest(shingles.tobytes()), "bands": signature(shingles, bands, rows)} if len(shingles) else {})
        return pa.array(found, pa.struct([("key", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return F.arrow_udf(sign, "key binary, bands array<bigint>")(text)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    again = values[1:] == values[:-1]
    common = np.concatenate([again, [False]]) | np.concatenate([[False], again])
    values, owners = values[common], owners[common]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else values.astype(int)
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        start, stop = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE if len(sets) > 8 else int(column[stop - 1]) - first + 1), np.float32)
        holds[owners[start:stop], column[start:stop] - first] = 1
        counts += holds @ holds.T
    return counts


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is connected to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def compare(texts: list[dict], words: int, similarity: float) -> Iterator[tuple[bytes, bytes, int]]:
    """Links within one task of a bucket: per class with links its key, a connected class and the texts it links to."""
    band, _, one, other = (texts[0][k] for k in BUCKET)
    sets = [word_shingles(t["text"], words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    a, b = np.nonzero(np.triu(shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6, 1))
    block, bands = np.array([t["block"] for t in texts]), np.array([t["bands"] for t in texts])
    first = (bands[a] == bands[b]).argmax(1) == band
    new = first & ((block[a] != block[b]) | (one == other))
    a, b = a[new], b[new]
    copies, links = np.array([t["copies"] for t in texts]), np.zeros(len(texts), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    root = roots(len(texts), a, b)
    for i in np.flatnonzero(links).tolist():
        yield texts[i]["key"], texts[int(root[i])]["key"], int(links[i])


def find_links(classes: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """``a``, ``b`` and ``links`` from classes (``key``, ``bands``, ``copies``) and their texts (``key``, ``text``)."""
    banded = classes.select("key", F.posexplode("bands").alias("band", "value"))
    members = [F.count("*").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"), F.bit_xor(F.xxhash64("key")).alias("sum")]
    buckets = banded.groupBy("band", "value").agg(*members).where("size > 1")
    # Buckets with the same members hold the same pairs; the first of them also holds each pair's first shared band.
    buckets = buckets.groupBy("size", "low", "high", "sum").agg(F.min(F.struct("band", "value")).alias("b")).select("b.*", "size")
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = (banded.join(buckets, ["band", "value"])
             .withColumn("block", F.pmod(F.xxhash64("key"), blocks))
             .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("key", "band", "value", F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other"), "block"))
    dealt = stored(dealt, "buckets")
    # Merged at every size: the keys grow with the corpus, and a broadcast would only pay on a small one.
    wanted = texts.join(dealt.select("key").distinct().hint("merge"), "key", "left_semi").dropDuplicates(["key"])
    tasks = dealt.join(classes, "key").join(wanted, "key").repartition(*BUCKET).sortWithinPartitions(*BUCKET)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.slice(i, 64).to_pylist() for batch in batches for i in range(0, len(batch), 64))
        for _, group in groupby(rows, key=lambda r: [r[k] for k in BUCKET]):
            if found := list(compare(list(group), words, similarity)):
                a, b, links = zip(*found)
                yield pa.record_batch({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "links": pa.array(links, pa.int64())})

    return tasks.mapInArrow(verify, "a binary, b binary, links bigint")


def signed_rows(docs: DataFrame, words: int, similarity: float, recall: float) -> DataFrame:
    """A stored copy of ``docs`` as a struct ``row``, with a number per row, its n-gram set's ``key`` and its ``bands``."""
    sign = signed(F.col("row.text"), words, *choose_bands(similarity, recall))
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    return stored(rows.withColumn("signed", sign).select("row", "number", "signed.*"), "signed")


def grouped_classes(rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """``key``, ``group``, ``first`` and ``links`` of each class of equal n-gram sets.

    ``first`` holds the ``doc_id`` and ``number`` of the group's row with the
    smallest doc_id; a null one comes last.
    """
    doc_id = F.col("row.doc_id")
    classes = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("bands").alias("bands"), F.count("*").alias("copies"),
        F.min(F.struct(doc_id.isNull().alias("unknown"), doc_id.alias("doc_id"), "number")).alias("first")), "classes")
    links = stored(find_links(classes.select("key", "bands", "copies"), rows.select("key", "row.text"), words, similarity), "links")
    counted = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("near"))
    connected = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    grouped = (classes.drop("bands").join(counted, "key", "left").join(connected, "key", "left")
               .withColumn("group", F.coalesce("root", "key")))
    # A group of several classes has its smallest doc_id in one of them; most groups are one class and need no join.
    smallest = grouped.where("root IS NOT NULL OR near IS NOT NULL").groupBy("group").agg(F.min("first").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "key", "group", F.coalesce("smallest", "first").alias("first"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))


def linked(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Each document as a struct ``row``, with what it links to.

    ``group`` is equal for documents that links connect, and null for those
    without words. ``first`` is the smallest doc_id of the group, and ``links``
    the number of other documents that are similar enough to this one.
    """
    rows = signed_rows(docs, words, similarity, recall)
    known = grouped_classes(rows, words, similarity).withColumn("first", F.col("first.doc_id"))
    return (rows.select("row", "key").where("key IS NOT NULL").join(known, "key").select("row", "group", "first", "links")
            .unionByName(rows.where("key IS NULL").select(
                "row", F.lit(None).cast("binary").alias("group"), F.col("row.doc_id").alias("first"), F.lit(0).cast("long").alias("links"))))


def one_of_each_group(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The documents with only that of the smallest doc_id kept of each linked group; those without words all stay."""
    rows = signed_rows(docs, words, similarity, recall)
    # Groups are settled on row numbers, so that texts are shuffled once, and by a key that never repeats.
    kept = grouped_classes(rows, words, similarity).select("first.number").distinct()
    chosen = rows.where("key IS NOT NULL").select("row", "number").join(kept.hint("merge"), "number", "left_semi")
    return chosen.select("row.*").unionByName(rows.where("key IS NULL").select("row.*"))
