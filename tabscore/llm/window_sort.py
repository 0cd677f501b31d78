"""Task-local suffix sorting to a fixed depth. A *window* is a suffix truncated to that depth."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tabscore.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    alone,
    run_start_mask,
    concat_ranges,
)

_DIGIT_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 15
_MERGED_RUNS = 32
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Runs(NamedTuple):
    """Ranges of windows sharing an anchor, as offsets within a text. The anchor repeats in a ``periodic`` run."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(texts: Texts, window: int, anchor_bytes: int) -> Runs:
    """Group consecutive windows by anchor (minimizer): the lowest hash of any ``anchor_bytes``-byte substring.

    Identical windows have the same anchor at the same offset, so all windows in a non-periodic run are distinct.
    """
    change_points, anchors = _anchor_changes(texts, window, anchor_bytes)
    starts = np.union1d(change_points, texts.bounds[:-1][texts.lengths >= window])
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(texts.data))[1:], texts.bounds[text_idx + 1] - window + 1
    )
    starts, ends, text_idx = (
        column[starts < ends] for column in (starts, ends, text_idx)
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    # Merge runs in periodic text such as "ababab", where the anchor shifts almost every window but keeps its hash.
    run_idx = np.arange(len(starts))
    since_change = run_idx - np.maximum.accumulate(
        run_idx * (run_start_mask(anchors) | run_start_mask(text_idx))
    )
    heads = np.flatnonzero(since_change % _MERGED_RUNS == 0)
    tails = np.append(heads, len(starts))[1:] - 1
    text_starts = texts.bounds[text_idx[heads]]
    return Runs(
        text_idx[heads],
        starts[heads] - text_starts,
        ends[tails] - text_starts,
        anchors[heads],
        tails > heads,
    )


def find_unique_windows(
    segments: Texts, buckets: np.ndarray, occurrence_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each range of windows that occur only once in their bucket.

    Segments must be grouped by bucket. ``occurrence_counts`` gives the number of copies each segment represents.
    """
    codes = segments.numbered()
    buckets = np.cumsum(run_start_mask(buckets))
    occurs_once = np.bincount(codes, occurrence_counts)[codes] == 1
    distinct = np.unique(codes, return_index=True)[1]
    distinct = distinct[np.isin(buckets[distinct], buckets[occurs_once])]
    window_counts = segments.lengths[distinct] - window + 1
    suffixes = concat_ranges(segments.bounds[distinct], window_counts)
    is_unique = _mark_unique_suffixes(
        segments, suffixes, np.repeat(buckets[distinct], window_counts), window
    )
    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    segment_idx = np.searchsorted(segments.bounds, starts, "right") - 1
    segment_starts = segments.bounds[segment_idx]
    keep_mask = occurs_once[segment_idx]
    return (
        segment_idx[keep_mask],
        (starts - segment_starts)[keep_mask],
        (ends - segment_starts)[keep_mask],
    )


def _mark_unique_suffixes(
    segments: Texts, suffixes: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    """MSD radix-sort the suffixes in each group and return a mask of the positions that end up in singleton groups.

    The groups remaining after ``window`` bytes are exactly the duplicate windows.
    """
    octets = segments.octets().astype(np.uint64)
    is_unique = np.zeros(len(segments.data), bool)
    for depth in range(0, window, _DIGIT_BYTES):
        digits = octets[depth:][suffixes] >> 8 * max(depth + _DIGIT_BYTES - window, 0)
        is_group_start = run_start_mask(groups)
        to_sort = np.flatnonzero(
            np.isin(
                groups, groups[run_start_mask(digits) & ~is_group_start], kind="table"
            )
        )
        order = to_sort[np.lexsort((digits[to_sort], groups[to_sort]))]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
        is_group_start |= run_start_mask(digits)
        is_singleton = alone(is_group_start)
        is_unique[suffixes[is_singleton]] = True
        suffixes = suffixes[~is_singleton]
        groups = np.cumsum(is_group_start[~is_singleton])
    return is_unique


def _anchor_changes(
    texts: Texts, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes and the new hashes, ignoring text boundaries."""
    octets = texts.octets()
    gram_size = min(anchor_bytes, _DIGIT_BYTES)
    n_windows = len(texts.data) - window + 1
    results = [np.zeros((3, 0), np.int64)]
    for base in range(0, n_windows, _WINDOWS_PER_BATCH):
        grams = octets[
            base : min(base + _WINDOWS_PER_BATCH, n_windows) + window - gram_size
        ] >> 8 * (_DIGIT_BYTES - gram_size)
        hashes = (
            _widen_windows(grams, gram_size, anchor_bytes, _combine_hashes)
            * ODD_MULTIPLIER
        )
        hashes_with_position = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _widen_windows(
            hashes_with_position, 1, window - anchor_bytes + 1, np.minimum
        )
        changes = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[changes] & _POSITION_MASK).astype(np.int64)
        results.append(
            np.stack(
                [base + changes, base + positions, hashes[positions].view(np.int64)]
            )
        )
    change_points, positions, anchors = np.concatenate(results, axis=1)
    return change_points[run_start_mask(positions)], anchors[run_start_mask(positions)]


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * ODD_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += second
    return mixed
