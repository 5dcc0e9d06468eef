"""Hashes of words and word windows, for code that runs on Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

# Multiplier of the polynomial window hash: odd, so that no word loses weight.
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a UTF-8 text. ``bytes.split`` cuts at ASCII
    white space only."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every window of ``size`` consecutive words: the
    polynomial of its word hashes modulo 2**64, with its bits mixed. Empty when
    there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= BASE
        total += hashes[k : k + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total
