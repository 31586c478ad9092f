"""Byte-level BPE: encode texts by a table of merge ranks, and decode ids to bytes.

A text is cut by the vocabulary's split pattern, and each match is merged
separately: always the adjacent pair of lowest rank, the leftmost of equals.
A segment tree over the byte positions holds each live pair's rank and
position, so its root is the next merge, and a merge changes three leaves.
A match of n bytes therefore takes O(n log n) steps, also when it is a
megabyte without a space.

A null text counts as empty and has no ids. Every byte string can be
encoded, and decoding gives the text's UTF-8 bytes back.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the public 50k vocabularies in the rank-file format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Children per node of the segment tree: one call of min() over them costs little more than one over two.
FAN_OUT = 16
#: Matches, and words between spaces, remembered per Python worker; about 200 bytes each.
REMEMBERED = 150_000
#: Longer ones are rare and large, and are not remembered.
LONGEST_REMEMBERED = 64


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one match: merge adjacent tokens, lowest rank first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    # A leaf holds rank * n + position, so that the smallest is the leftmost of the lowest rank.
    # A pair without a rank counts as one of rank `last`, which is never merged.
    last = len(ranks)
    never = last * n
    leaves = [rank_of(piece[i:i + 2], last) * n + i for i in range(n - 1)]
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    top = levels[-1]
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token before the one that starts here starts
    while (first := min(top)) < never:
        left = first % n
        right = after[left]
        after[left] = stop = after[right]
        if stop < n:
            before[stop] = left
            leaves[right] = never
            leaves[left] = rank_of(piece[left:after[stop]], last) * n + left
        else:
            leaves[left] = never
            if right < n - 1:
                leaves[right] = never
        start = before[left]
        if left:
            leaves[start] = rank_of(piece[start:stop], last) * n + start
        if leaves is not top:
            for leaf in (right, left, start):
                _raise(levels, leaf)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


def _raise(levels: list[list[int]], at: int) -> None:
    """Carry a changed leaf up to the top level."""
    for below, above in pairwise(levels):
        at //= FAN_OUT
        if at < 0 or at >= len(above):
            return
        least = min(below[at * FAN_OUT:(at + 1) * FAN_OUT])
        if above[at] == least:
            return
        above[at] = least


class ByteVocabulary:
    """The ranks of one vocabulary, with what this process has merged lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.merged: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text.

        No match reaches from a visible character over a space, so the text
        may be cut before each space that follows one. A text with other runs
        of white space before a space is matched as a whole.
        """
        first, *words = (text or "").split(" ")
        if "" in words[:-1] or first[-1:].isspace() or not first:
            return self._encode_matches(text or "")
        known, out = self.words, [self._encode_matches(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if not word or word[-1].isspace():
                    return self._encode_matches(text)
                # A word of letters is one match, with the space before it.
                letters = word.isascii() and word.isalpha()
                ids = self._encode_match(" " + word) if letters else self._encode_matches(" " + word)
                if len(word) <= LONGEST_REMEMBERED and len(known) < REMEMBERED:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_matches(self, text: str) -> bytes:
        return b"".join(map(self._encode_match, self.matches(text)))

    def _encode_match(self, match: str) -> bytes:
        ids = self.merged.get(match)
        if ids is None:
            ids = array("i", merge(match.encode(), self.ranks)).tobytes()
            if len(match) <= LONGEST_REMEMBERED:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[match] = ids
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """Read a rank file (one base64 token and its rank a line) once per Python worker."""
    with open(path, "rb") as file:
        return ByteVocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_text(text: Column, ranks_path: str) -> Column:
    """``array<int>`` of the ids of a text column; an empty array for null."""

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = byte_vocabulary(ranks_path)
        coded = [vocabulary.encode(text.as_py()) for text in texts]
        stops = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
        return pa.ListArray.from_arrays(stops, pa.array(np.frombuffer(b"".join(coded), "<i4"), pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for; null for null."""

    def decode(rows: pa.Array) -> pa.Array:
        vocabulary = byte_vocabulary(ranks_path)
        return pa.array([vocabulary.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
