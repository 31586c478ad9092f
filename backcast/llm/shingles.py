"""Hashes of text pieces, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)
#: Words whose hashes are remembered per Python worker.
REMEMBERED = 300_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> SHIFT)) * MIX
    return values ^ (values >> SHIFT)


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` codes; of all codes if there are fewer."""
    n = min(n, len(codes))
    out = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n):
        out = mixed(out + codes[i:i + len(out)])
    return out


@lru_cache(maxsize=REMEMBERED)
def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def word_shingles(text: str | None, n: int) -> np.ndarray:
    """The distinct hashes, in ascending order, of runs of ``n`` words between white space, in lower case."""
    words = np.array([_word_hash(w) for w in (text or "").lower().split()], np.uint64)
    return np.unique(rolling(words, n)) if len(words) else words
