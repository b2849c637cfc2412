"""Words of a text column as flat arrays.

A word is a run of bytes without ASCII white space.  A block of texts becomes one
byte array with the offsets of its words, and every word, shingle or window gets a
64-bit hash from prefix sums, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10
# Rows whose bytes are copied at a time.
ROWS_TOGETHER = 1000

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = 1 << n.bit_length()
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)])
                                  for b in (self.base, self.inverse))
        return self.up, self.down


_IN_WORD = _Powers(0x9E3779B97F4A7C13)
_IN_WINDOW = (_Powers(0xD1342543DE82EF93), _Powers(0xAF251AF3B0F025B3))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class WordBlock:
    """Consecutive documents; ``first[i]:first[i + 1]`` are the words of document i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def spans(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """Hashes of the word sequences ``starts:ends``; ``which`` picks one of two independent ones."""
        return _span_hashes(self.hashes, starts, ends, _IN_WINDOW[which])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and document of every window of ``width`` words inside one document."""
        counts = np.maximum(np.diff(self.first) - width + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(counts.sum()) - before[doc] + self.first[doc], doc


def text_blocks(texts: pa.Array, fold_case: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, WordBlock]]:
    """Cut an Arrow string array (null: empty) into word blocks of about ``block_bytes``.

    Yields the range of rows and its block.  A document is never cut, so one longer
    than a block has a block of its own.  ``fold_case`` hashes A-Z as a-z.
    """
    for at in range(0, len(texts), ROWS_TOGETHER):
        for low, high, block in _blocks(texts.slice(at, ROWS_TOGETHER), fold_case, block_bytes):
            yield at + low, at + high, block


def _blocks(texts: pa.Array, fold_case: bool, block_bytes: int) -> Iterator[tuple[int, int, WordBlock]]:
    texts = texts.fill_null("").cast(pa.large_binary())
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, side="right")) - 1)
        yield low, high, _block(content[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], fold_case)
        low = high


def _block(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> WordBlock:
    inside = ~_BREAKS[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    hashes = _span_hashes((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends, _IN_WORD)
    return WordBlock(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)
