"""Shingle sets, circulant MinHash signatures and parity sketches for near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hirelake.llm.arrays import split_words

# Number of shingle hash bits used to index into the two permutations.
POSITION_BITS = 20
# Shingles are processed in batches of this size to bound memory use on long texts.
SHINGLES_PER_BATCH = 1024
SKETCH_BITS_PER_SHINGLE = 4
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    The band count is chosen so that a pair at the threshold shares no band with probability at most ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def allows(
        self, total_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


class CirculantMinHash:
    """MinHash using two permutations instead of one per hash value (Li and Li, "C-MinHash", 2021).

    The first permutation shuffles the shingle positions. Hash ``k`` is the minimum of the second permutation,
    circularly shifted by ``k``, over those positions. A shingle's values for all shifts are contiguous in memory.
    """

    def __init__(self, n_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter, self.circle = (
            rng.permutation(1 << POSITION_BITS).astype(np.int32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.append(self.circle, self.circle[: n_hashes - 1]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.scatter[shingles >> np.uint64(64 - POSITION_BITS)]
        min_hashes = self._shifts[positions[:SHINGLES_PER_BATCH]].min(axis=0)
        for start in range(SHINGLES_PER_BATCH, len(positions), SHINGLES_PER_BATCH):
            min_hashes = np.minimum(
                min_hashes,
                self._shifts[positions[start : start + SHINGLES_PER_BATCH]].min(axis=0),
            )
        return min_hashes


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    n_words = len(words.ids)
    hashes = np.append(words.hashes()[words.ids], np.zeros(width, np.uint64))
    words_left = np.repeat(words.bounds[1:], words.counts) - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(width):
        shingles = shingles * ODD_MULTIPLIER + hashes[offset : offset + n_words] * (
            words_left > offset
        )

    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        doc_shingles = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        shingle_sets.append(
            np.append(
                doc_shingles[:1],
                doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
            )
        )
    return shingle_sets


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit bucket key. Equal values in different bands get different keys."""
    n_signatures, n_hashes = signatures.shape
    keys = np.tile(
        np.arange(1, n_hashes // band_rows + 1, dtype=np.uint64) * ODD_MULTIPLIER,
        (n_signatures, 1),
    )
    for row in range(band_rows):
        keys = (
            keys
            ^ keys >> np.uint64(29)
            ^ signatures[:, row::band_rows].astype(np.uint64)
        ) * ODD_MULTIPLIER
    return keys.view(np.int64)


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that appear in exactly one of the two sets."""
    merged = np.sort(np.concatenate([left, right]))
    return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])


def build_parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two size in which each shingle toggles the bit it hashes to.

    Shared shingles cancel, so the Hamming distance between sketches is a lower bound on the symmetric difference size.
    This prunes most non-matching pairs with no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    n_bits = 1 << max(6, (SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flips = np.bincount(
        (shingles >> np.uint64(16)).astype(np.int64) & n_bits - 1, minlength=n_bits
    )
    return np.packbits((flips & 1).astype(bool)).tobytes()


def fold_sketch(sketch: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold a sketch to ``n_words`` 64-bit words, which is equivalent to building it at that size."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, n_words), axis=0)
