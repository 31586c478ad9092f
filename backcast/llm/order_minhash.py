"""Document fingerprints that are sensitive to edit distance: order MinHash.

A text's k-mers are numbered by occurrence, so that repeated ones differ. Each
of a number of hash functions picks the few smallest numbered k-mers, puts them
back in the order of the text, and hashes that tuple to one part of the
fingerprint. Two texts agree in a part if they share the k-mers and their order,
so moved passages lower the likeness that plain MinHash would give.

A null text counts as empty. Empty texts have an all-zero fingerprint; a text
shorter than a k-mer is one k-mer. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from backcast.llm.shingles import mixed, rolling

KMER = 10
PICKED = 2
PARTS = 64
#: Hash values held at once; longer texts are hashed by fewer functions at a time.
AT_ONCE = 1 << 20


def numbered_kmers(text: str, k: int = KMER) -> np.ndarray:
    """A hash per k-mer of the text, in text order, that also depends on how often it has occurred before."""
    hashes = rolling(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64), k)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if len(starts) < len(hashes):
        occurrence = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
        hashes[order] = ordered + occurrence.astype(np.uint64)
    return mixed(hashes)


def signature(text: str | None, picked: int = PICKED, parts: int = PARTS) -> np.ndarray:
    """The parts of a text's fingerprint as unsigned 32-bit numbers."""
    if not text:
        return np.zeros(parts, np.uint32)
    kmers = numbered_kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(0).integers(0, 2**32, (2, parts), np.uint32)
    step, out = max(1, AT_ONCE // len(short)), []
    for at in range(0, parts, step):
        change, factor = seeds[0, at:at + step, None], seeds[1, at:at + step, None] | np.uint32(1)
        values = (short ^ change) * factor
        rows, places = np.arange(len(values)), []
        for _ in range(min(picked, len(short))):
            places.append(values.argmin(1))
            values[rows, places[-1]] = 0xFFFFFFFF
        tuples = np.zeros(len(values), np.uint64)
        for place in np.sort(places, axis=0):
            tuples = mixed(tuples + kmers[place])
        out.append((tuples >> np.uint64(32)).astype(np.uint32))
    return np.concatenate(out)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: eight hexadecimal digits per part."""

    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([signature(text.as_py()).astype(">u4").tobytes().hex() for text in texts], pa.string())

    return F.arrow_udf(sign, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of parts in which two fingerprints agree; null if one is null."""
    part = lambda column, i: F.substring(column, F.lit(8) * i + 1, F.lit(8))
    agree = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(one, i) == part(other, i))
    return F.when(one.isNotNull() & other.isNotNull(), F.size(agree) / PARTS)
