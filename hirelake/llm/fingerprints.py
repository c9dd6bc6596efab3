"""Vectorized rolling hashes over byte strings, and content-defined position sampling with minimizers."""

import numpy as np

# Two independent odd multipliers. Hashing a string with both gives a 128-bit fingerprint.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class RollingHash:
    """Polynomial hash modulo 2**64. ``load`` precomputes prefix sums so any range can be hashed in constant time."""

    def __init__(self, base: int = HASH_BASES[0]):
        self._base = base
        self._powers = self._inverse_powers = self._sums = np.empty(0, np.uint64)

    def load(self, data: np.ndarray) -> "RollingHash":
        if len(data) > len(self._powers):
            self._powers = np.full(len(data), self._base, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(data), pow(self._base, -1, 1 << 64), np.uint64
            ).cumprod()
            self._inverse_powers *= np.uint64(self._base)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=self._sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every window of the given length, indexed by start offset."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            : len(self._sums) - length
        ]


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, comparing only the upper 32 bits.

    Ties go to the leftmost position. The choice depends only on the window's contents, so identical strings select the
    same relative offset wherever they occur (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & position_mask).view(np.int64)
