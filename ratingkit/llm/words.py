"""Vectorised words and hashes of Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are handled as UTF-8 bytes, a block of
documents at a time, so that the work per document is a few NumPy operations
and memory follows the block size (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def byte_set(chars: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACE = byte_set(b" \t\n\x0b\x0c\r")
CODES = np.arange(1, 257, dtype=np.uint64)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]

_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _POWERS[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


@dataclass
class Block:
    """Consecutive documents: their bytes, and the first word and last word of each."""

    first_row: int
    text: np.ndarray  # bytes of all documents, end to end
    rows: np.ndarray  # byte offset of each document, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray  # index of each document's first word, and the number of words
    solid: np.ndarray  # bytes inside words

    def __len__(self) -> int:
        return len(self.rows) - 1

    def prefix(self, codes: np.ndarray = CODES) -> np.ndarray:
        out = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(codes[self.text] * _powers(BASE, len(self.text)), out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Equal for equal byte strings, wherever they stand."""
        own = (prefix[ends] - prefix[starts]) * _powers(INVERSE, len(self.text) + 1)[starts]
        return mix(own + (ends - starts).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.starts, self.ends, self.prefix(LOWER_CODES if lower else CODES))

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column (null: empty) into blocks of about ``size`` bytes, one document at least."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        rows = offsets[lo : hi + 1] - offsets[lo]
        text = data[offsets[lo] : offsets[hi]]
        solid = ~SPACE[text]
        cut = np.zeros(len(text) + 1, bool)
        cut[rows] = True
        before = np.concatenate(([False], solid[:-1])) if len(text) else solid
        after = np.concatenate((solid[1:], [False])) if len(text) else solid
        starts = np.flatnonzero(solid & (~before | cut[:-1]))
        ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
        yield Block(lo, text, rows, starts, ends, np.searchsorted(starts, rows), solid)
        lo = hi
