"""Hashes of words and of runs of consecutive words, over whole texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers for two independent hashes of a run.
MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(values: np.ndarray, width: int, multiplier: np.uint64 = MULTIPLIERS[0]) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values; none if there are fewer values."""
    n = values.size - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = values[:n].copy()
    for i in range(1, width):
        mixed *= multiplier
        mixed += values[i:i + n]
    mixed ^= mixed >> np.uint64(29)
    return mixed * multiplier


def shingles(text: bytes, width: int) -> np.ndarray:
    """The text's runs of ``width`` lower-cased words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(text.lower().split())
    return runs(hashes, min(width, hashes.size)) if hashes.size else hashes
