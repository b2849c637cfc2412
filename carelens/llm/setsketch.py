"""SetSketch: locality-sensitive registers of word-shingle sets.

Register i of a set holds ``1 - log_b(m_i)`` rounded down and truncated to 16 bits,
where m_i is the least of the exponentially distributed values that hash function i
gives the set's elements.  The register of a union is the larger of two registers, and
two sets agree in a register about as often as they share elements.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 256
BASE = 1.001
_TOP = 2**16 - 1
_FACTORS = np.random.default_rng(23).integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = np.random.default_rng(29).integers(0, 2**32, REGISTERS, dtype=np.uint32)


def registers(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers (one row per set) of non-empty sets laid end to end; repeated elements change nothing."""
    keys = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.empty((REGISTERS, len(starts)), dtype=np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((keys ^ _MASKS[i]) * _FACTORS[i], starts)
    minima = -np.log1p(-(least.T + 0.5) / 2.0**32)
    return np.clip(1 - np.log(minima) / np.log(BASE), 0, _TOP).astype(np.uint16)


def band_keys(rows: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for every ``width`` neighbouring registers; the band's number is part of its key.

    Registers left over at the end, fewer than ``width``, are in no band.
    """
    count = rows.shape[1] // width
    bands = rows[:, :count * width].reshape(len(rows), count, width).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1), bands.shape[:2]).copy()
    for i in range(width):
        keys = (keys ^ bands[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def likely_jaccard(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray,
                   steps: int = 100) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs with known set sizes.

    The registers of a pair are larger left, larger right or equal with probabilities
    that depend only on the sizes and the similarity; the estimate is the similarity, on
    a grid of ``steps`` values, under which the counts seen are the likeliest.
    """
    more, less = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (left_size / (left_size + right_size))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    grid = np.linspace(0, 1, steps + 1)[None, :] * most

    def larger(x):
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    p_more, p_less = larger(u - (1 - u) * grid), larger(1 - u - u * grid)
    equal = np.clip(1 - p_more - p_less, 1e-12, 1)
    fit = more * np.log(p_more) + less * np.log(p_less) + (left.shape[1] - more - less) * np.log(equal)
    return grid[np.arange(len(grid)), fit.argmax(1)]
