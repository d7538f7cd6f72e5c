"""Hashes of many short byte ranges at once, with array arithmetic."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: One odd random number for each byte value, and the base of the position weights.
BYTES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ordered, non-empty, disjoint ranges of bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    at = np.arange(int(sizes.sum())) - np.repeat(offsets, sizes)
    weights = np.cumprod(np.concatenate(([np.uint64(1)], np.full(int(sizes.max()) - 1, BASE))), dtype=np.uint64)
    terms = BYTES[data[at + np.repeat(starts, sizes)]] * weights[at]
    return mix(np.add.reduceat(terms, offsets) + sizes.astype(np.uint64))


def overlapping_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for any ranges of bytes, which may overlap."""
    # Sums up to each byte give that of a range; the inverse of the base takes its position out again.
    weights = np.cumprod(np.append(np.uint64(1), np.full(len(data), BASE)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * weights[:-1], dtype=np.uint64))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(data), np.uint64(pow(int(BASE), -1, 2**64)))), dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
