"""Suffix array construction and vectorized binary search for a single shard of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import run_start_mask


class SearchStep(NamedTuple):
    """One search step: the suffixes in ``low:high`` match the first ``length`` symbols of each query.

    Those in ``next_low:next_high`` match one more symbol. If that range is empty, ``length`` is the longest match.
    """

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next_low: np.ndarray
    next_high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in sorted order, using prefix doubling. Each pass sorts only the remaining ties."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + prefix_length, size)]
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[key_order]
        is_first = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_first) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length *= 2
    return suffix_array


def search_suffixes(
    symbols: np.ndarray, suffix_array: np.ndarray, query_symbols: np.ndarray
) -> Iterator[SearchStep]:
    """Search for every suffix of ``query_symbols``, one symbol at a time, until none of them match.

    ``symbols`` must end with a sentinel absent from ``query_symbols``, which must itself end with a negative sentinel.
    """

    def lower_bound(
        low: np.ndarray, high: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = symbols[suffix_array[middle] + length] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    queries = np.flatnonzero(query_symbols >= 0)
    low, high, length = (
        np.zeros_like(queries),
        np.full_like(queries, len(suffix_array)),
        0,
    )
    while len(queries):
        targets = query_symbols[queries + length]
        next_low = lower_bound(low, high, targets)
        next_high = lower_bound(next_low, high, targets + 1)
        if length:
            yield SearchStep(length, queries, low, high, next_low, next_high)
        has_match = next_low < next_high
        queries, low, high, length = (
            queries[has_match],
            next_low[has_match],
            next_high[has_match],
            length + 1,
        )
