"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary is read from a ``tokenizers`` JSON file.  Text is encoded word by
word with a cache: a space before a word always starts a new unit, so the
ids of a text are those of its words in order.  Only where white space meets
white space across such a cut is the text encoded in one go.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOUCHING_SPACES = re.compile(r"\s (?:\s|\Z)")
#: Words that a task remembers at most; the cache then starts anew.
CACHED_WORDS = 400_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Ids of texts.

    ``token_bytes`` holds the bytes of each token, empty for special tokens.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = byte_of_character()
        ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.ordinary = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._special = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        self._between = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})")
        self._cache: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; the string of a special token gives that token."""
        if any(s in text for s in self._special):
            return b"".join(self._special.get(part) or self._ordinary_ids(part) for part in self._between.split(text))
        return self._ordinary_ids(text)

    def _ordinary_ids(self, text: str) -> bytes:
        if TOUCHING_SPACES.search(text):
            return self._bytes(text)
        first, *words = text.split(" ")
        cache = self._cache
        try:
            return self._bytes(first) + b"".join(map(cache.__getitem__, words))
        except KeyError:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for word in words:
                if word not in cache:
                    cache[word] = self._bytes(f" {word}")
        return self._bytes(first) + b"".join(map(cache.__getitem__, words))
