"""Range asymmetric numeral systems with a static frequency table.

512 coder states run side by side: token ``t`` of a block belongs to state
``t % 512``, so a whole step of 512 tokens is one array operation. A block is
decoded from its final states and its words alone.
"""

from __future__ import annotations

import numpy as np

LANES = 512
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)


class Coder:
    """Encodes and decodes ids by their frequencies, which add up to a power
    of two; an id of frequency 0 can't be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final states and the 32-bit words of a block of ids."""
        states, sent = np.full(LANES, _LOW, np.uint64), []
        for start in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            step = ids[start : start + LANES]
            frequency, x = self.frequencies[step], states[: len(step)]
            full = x >= (((_LOW >> self.bits) << _32) * frequency)
            sent.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _32, x)
            whole = x // frequency
            states[: len(step)] = (whole << self.bits) + (x - whole * frequency) + self.starts[step]
        return states, np.concatenate(sent[::-1] or [np.zeros(0, np.uint32)])

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        states, ids, at = states.copy(), np.empty(n, np.uint32), 0
        mask = np.uint64((1 << int(self.bits)) - 1)
        for start in range(0, n, LANES):
            x = states[: min(LANES, n - start)]
            slot = x & mask
            step = self.symbols[slot.astype(np.int64)]
            ids[start : start + len(step)] = step
            x = self.frequencies[step] * (x >> self.bits) + slot - self.starts[step]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _32) | words[at : at + len(low)]
            at += len(low)
            states[: len(step)] = x
        return ids


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts that add up to a power of two;
    at least 1 for every id that occurs."""
    used = int(np.count_nonzero(counts))
    total = 1 << max(20, used.bit_length() + 4)
    shares = np.floor(counts / max(1, counts.sum()) * (total - used)).astype(np.int64) + (counts > 0)
    shares[np.argmax(counts)] += total - shares.sum()
    return shares
