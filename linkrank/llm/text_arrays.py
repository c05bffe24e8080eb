"""Texts of an Arrow batch as numpy arrays: bytes, words and 64-bit word hashes.

Words are runs of bytes other than space and the five ASCII control spaces;
A-Z is lower-cased.  A word's hash is a polynomial over its bytes taken from
prefix sums modulo 2**64, so a whole batch is hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACES = b" \t\n\r\x0b\x0c"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), list(SPACES))
# Random odd 64-bit values: one per byte, and the polynomial's base.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
# Bytes handled at once; keeps temporaries near 100 MB whatever the batch holds.
BLOCK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in a new array)."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


class _Powers:
    """Powers of a base modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, U64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, BLOCK_BYTES), self.base, U64)
            steps[0] = 1
            with np.errstate(over="ignore"):
                self.values = np.cumprod(steps, dtype=U64)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(BASE), _Powers(BASE_INVERSE)


@dataclass
class Words:
    """Words of several documents, in order."""

    hashes: np.ndarray      # one 64-bit hash per word
    doc: np.ndarray         # index of the word's document within the block
    first: np.ndarray       # per document: index of its first word; one more at the end
    docs: slice             # the block's documents within the batch


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of whole documents of about ``size`` bytes; a longer document is a run of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield slice(i, min(j, n))
        i = j


def words_of(column: pa.Array | pa.ChunkedArray, separators: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """Hashed words of every text, in blocks of whole documents.

    ``separators`` says for each byte value whether it parts words.
    """
    raw, offsets = text_buffers(column)
    for docs in blocks(offsets):
        at = offsets[docs.start:docs.stop + 1] - offsets[docs.start]
        data = LOWER[raw[offsets[docs.start]:offsets[docs.stop]]]
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separators[data]
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        border = at[(at > 0) & (at < n)]
        cut = border[inside[border] & inside[border + 1]]
        opens[cut] = closes[cut] = True
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        with np.errstate(over="ignore"):
            sums = np.zeros(n + 1, U64)
            np.cumsum(BYTE_VALUES[data] * _POWERS.upto(n), out=sums[1:], dtype=U64)
            hashes = mixed((sums[end] - sums[start]) * _INVERSES.upto(n + 1)[start])
        first = np.searchsorted(start, at)
        doc = np.repeat(np.arange(len(at) - 1), np.diff(first))
        yield Words(hashes, doc, first, docs)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and per document the index of its first one.

    A document of fewer words has one shingle, its whole word sequence; one
    without words has none.  The second array has one more entry at the end.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    start = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(first[-1], U64)
    padded = np.concatenate((words.hashes, np.zeros(size, U64)))
    with np.errstate(over="ignore"):
        for k in range(size):
            total = np.where(k < length, mixed(total + padded[start + k]), total)
    return total, first


class HashTable:
    """Fixed lookup from distinct 64-bit keys to positions, by vectorised probing."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 2 + 1))))
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.append(keys, U64(0))
        left = np.arange(len(keys), dtype=np.int32)
        at = self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & ((1 << self.bits) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((keys * U64(0x9E3779B97F4A7C15)) >> U64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is missing."""
        at = self._home(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        at = at[open_]
        while len(open_):
            at = (at + 1) & ((1 << self.bits) - 1)
            found[open_] = self.slots[at]
            more = (found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])
            open_, at = open_[more], at[more]
        return found
