"""Token ids of whole texts with a ``tokenizers`` file, at corpus speed.

The library encodes about one megabyte a second on one core, and most of
that is spent on words it has met before. Where the tokenizer's file says
that it cuts texts by one pattern, drops what lies between the matches and
marks the end of each match, this module cuts the text by that pattern and
asks the library only for matches it has not seen lately. Any other tokenizer
encodes each text directly. Both ways give the same ids.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Repeated words between spaces that are remembered per Python worker, and matches lately found in words; about 200 bytes each.
WORDS_REMEMBERED = 150_000
MATCHES_REMEMBERED = 100_000


def _cut_pattern(spec: dict) -> str | None:
    """The pattern whose matches are encoded on their own, if the file describes such a tokenizer."""
    normal = (spec.get("normalizer") or {}).get("normalizers", [])
    cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [n["type"] for n in normal] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    split, level = cuts
    whole = split["behavior"] == "Removed" and split["invert"] and not level["use_regex"] and not level["add_prefix_space"]
    return split["pattern"].get("Regex") if whole and spec["model"].get("end_of_word_suffix") else None


class _Relearn(dict):
    """Ids by match; one that is missing is encoded on its own."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, match: str) -> bytes:
        self[match] = ids = self.encode(match)
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = _cut_pattern(spec)
        self.matches = regex.compile(pattern).findall if pattern else None
        self.known = _Relearn(self._direct)
        self.words: dict[str, bytes] = {}
        if pattern:
            suffix = spec["model"]["end_of_word_suffix"]
            vocab = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocab.values()) + 1, bool)
            self.ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; none for a null or empty one."""
        if not text:
            return b""
        if self.matches is None:
            return self._direct(text)
        # No match holds white space, so texts may be cut at every space first.
        words = self._normal(text).replace("\n", " ").split(" ")
        coded = list(map(self.words.get, words))
        if None in coded:
            self._fill(words, coded)
        return b"".join(coded)

    def _fill(self, words: list[str], coded: list[bytes | None]) -> None:
        """Put the ids of words that are not remembered in their places."""
        missing = [i for i, ids in enumerate(coded) if ids is None]
        found = {words[i]: self.matches(words[i]) for i in missing}
        unseen = {m for matches in found.values() for m in matches if m not in self.known}
        self._learn(unseen)
        new = {word: b"".join(map(self.known.__getitem__, matches)) for word, matches in found.items()}
        for i in missing:
            coded[i] = new[words[i]]
        if len(self.words) < WORDS_REMEMBERED:
            # Most words of a corpus occur once; only those met again are worth their memory.
            self.words.update((word, new[word]) for word, matches in found.items() if unseen.isdisjoint(matches))

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _normal(self, text: str) -> str:
        """Composed lower case, as the tokenizer's own normaliser gives it.

        Python lower-cases a final capital sigma by its context and the
        tokenizer does not; texts with one, and texts that composition
        changes, go through the tokenizer's normaliser.
        """
        low = text.lower()
        if "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", low):
            return low
        return self.tokenizer.normalizer.normalize_str(text)

    def _learn(self, new: set[str]) -> None:
        if len(self.known) > MATCHES_REMEMBERED:
            self.known = _Relearn(self._direct)
        ids = np.frombuffer(self._direct(" ".join(new)), "<u4")
        stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(stops) == len(new):
            raw, start = ids.tobytes(), 0
            for match, stop in zip(new, stops.tolist()):
                self.known[match] = raw[start:stop]
                start = stop


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    return TextEncoder(path)
