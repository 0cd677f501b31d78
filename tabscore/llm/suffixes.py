"""Suffix arrays over the symbols of a single shard.

Symbols are positive integers. 0 is an end-of-text sentinel that never matches any symbol, including another 0. Every
shard ends with a sentinel.
"""

import numpy as np

from tabscore.llm.texts import alone, run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all non-sentinel symbols, sorted by the suffix starting at each position.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that are still tied.
    """
    sentinels = np.flatnonzero(symbols == 0)
    suffix_array = np.flatnonzero(symbols)
    ranks = np.empty(len(symbols), np.int64)
    ranks[sentinels] = np.arange(len(sentinels))
    active = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    depth = 1
    while len(active):
        sort_order = np.argsort(keys)
        suffix_array[active] = positions = suffix_array[active[sort_order]]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[positions] = len(sentinels) + np.maximum.accumulate(active * is_run_start)
        is_tied = ~alone(is_run_start)
        active = active[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * len(symbols) + ranks[positions + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    A match that continues the match of another adjacent pair ends at the same position, so only the remaining
    (irreducible) pairs are compared. This keeps the cost near linear even when the text is one long repeat.
    """
    predecessors = np.full(len(symbols), len(symbols) - 1)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_match = (symbols == symbols[predecessors]) & (symbols != 0)
    is_reducible = np.roll(is_match, 1) & (np.roll(predecessors, 1) + 1 == predecessors)
    irreducible = np.flatnonzero(is_match & ~is_reducible)
    match_ends = np.arange(len(symbols))
    match_ends[irreducible] += _match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_patterns(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``patterns[start:start + length]``, return the range of ``suffix_array`` whose suffixes start with it.

    The search is vectorized across patterns: each additional symbol narrows the ranges with two binary searches.
    """
    first_symbols = symbols[suffix_array]
    low, high = (
        np.searchsorted(first_symbols, patterns[starts], side)
        for side in ("left", "right")
    )
    for depth in range(1, lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (lengths > depth))
        targets = patterns[starts[active] + depth]
        low[active] = _lower_bound(
            symbols[depth:], suffix_array, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            symbols[depth:], suffix_array, targets + 1, low[active], high[active]
        )
    return low, high


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_less = symbols[suffix_array[middle]] < targets[active]
        low[active[is_less]], high[active[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
        active = active[low[active] < high[active]]
    return low


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    width = 2
    while len(active):
        offsets = np.arange(width)[:, None] + lengths[active]
        left_symbols = symbols.take(left_starts[active] + offsets, mode="clip")
        is_match = (
            left_symbols == symbols.take(right_starts[active] + offsets, mode="clip")
        ) & (left_symbols != 0)
        num_matched = np.logical_and.accumulate(is_match).sum(axis=0)
        lengths[active] += num_matched
        active = active[num_matched == width]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (len(active) + 1))
    return lengths
