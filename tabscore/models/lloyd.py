"""K-means for large tables: independently initialised runs share the same data passes, each until it converges.

Each block row holds a point's coordinates followed by its frequency weight.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np

from tabscore.models.matrices import MatrixBlocks, Sums

_SLICE_ROWS = 4096
# Maximum number of point-to-centre scores held at once, sized to fit in the CPU cache.
_MAX_SCORES_PER_CHUNK = 1 << 16


def fit_centres(
    blocks: MatrixBlocks, k: int, num_runs: int, tolerance: float, seed: int
) -> np.ndarray:
    """Return the centres with the lowest inertia. A run converges when no centre moves more than ``tolerance``."""
    if blocks.sum(lambda block: {"unusable": np.count_nonzero(~np.isfinite(block))})[
        "unusable"
    ]:
        raise ValueError("the columns must hold finite numbers")
    centres_by_run = _init_centres(blocks, k, num_runs, seed)
    settled, costs = set(), {}
    while running := {
        run: centres for run, centres in enumerate(centres_by_run) if run not in costs
    }:
        sums = blocks.sum(partial(_compute_cluster_sums, running, settled))
        for run, centres in running.items():
            if run in settled:
                costs[run] = sums[run, "cost"]
                continue
            shifts = sums[run, "offsets"] / np.maximum(sums[run, "sizes"], 1)[:, None]
            centres_by_run[run] = centres + shifts
            if np.linalg.norm(shifts, axis=1).max() <= tolerance:
                settled.add(run)
    return centres_by_run[min(range(num_runs), key=costs.get)]


def _init_centres(
    blocks: MatrixBlocks, k: int, num_runs: int, seed: int
) -> list[np.ndarray]:
    """Initialise each run's centres with k-means++, sampling from all rows (Arthur and Vassilvitskii, 2007)."""
    chosen = [[] for _ in range(num_runs)]
    for _ in range(k):
        candidates = blocks.sum(partial(_sample_candidate_centres, chosen, seed))
        for run, centres in enumerate(chosen):
            if candidate_keys := [key for key in candidates if key[0] == run]:
                centres.append(candidates[min(candidate_keys)])
    return [np.array(centres) for centres in chosen]


def _sample_candidate_centres(
    chosen: list[list[np.ndarray]], seed: int, block: np.ndarray
) -> Sums:
    """Return each run's point with the smallest exponential draw. The minimum across blocks is a weighted sample."""
    block_hash = zlib.crc32(block[0].tobytes())
    best_by_run = {}
    rng = np.random.default_rng([seed, block_hash, len(chosen[0])])
    for points, counts in _slices(block):
        for run, centres in enumerate(chosen):
            weights = (
                counts * _nearest(points, np.array(centres))[2] if centres else counts
            )
            if len(eligible := np.flatnonzero(weights)):
                draws = rng.standard_exponential(len(eligible)) / weights[eligible]
                if run not in best_by_run or draws.min() < best_by_run[run][0]:
                    best_by_run[run] = draws.min(), points[eligible[draws.argmin()]]
    return {
        (run, draw, block_hash): point for run, (draw, point) in best_by_run.items()
    }


def _compute_cluster_sums(
    running: dict[int, np.ndarray], settled: set[int], block: np.ndarray
) -> Sums:
    """Return each run's cluster sizes and summed offsets from the centres, or its inertia if it has converged."""
    sums = {
        (run, "cost"): sum(
            counts @ _nearest(points, running[run])[2]
            for points, counts in _slices(block)
        )
        for run in running.keys() & settled
    }
    unconverged = {
        run: centres for run, centres in running.items() if run not in settled
    }
    for k in set(map(len, unconverged.values())):
        same_k_runs = {
            run: centres for run, centres in unconverged.items() if len(centres) == k
        }
        for run, sizes, offsets in zip(
            same_k_runs, *_assign_and_sum(np.array(list(same_k_runs.values())), block)
        ):
            sums[run, "sizes"], sums[run, "offsets"] = sizes, offsets
    return sums


def _assign_and_sum(
    centres: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sizes and summed offsets by run and cluster. All runs share one matmul to assign points and one to sum."""
    num_runs, k, num_features = centres.shape
    relative_centres = centres - centres[:, :1]
    thresholds = (relative_centres * (centres + centres[:, :1])).sum(
        axis=2, keepdims=True
    ) / 2
    sizes = np.zeros((num_runs, k))
    offsets = np.zeros(centres.shape)
    for points, counts in _slices(
        block, max(_MAX_SCORES_PER_CHUNK // (num_runs * k), 1)
    ):
        scores = (relative_centres.reshape(-1, num_features) @ points.T).reshape(
            num_runs, k, -1
        )
        scores -= thresholds
        is_nearest = scores == scores.max(axis=1, keepdims=True)
        is_assigned = np.zeros((num_runs, len(points)), bool)
        # Break ties in favour of the lowest centre index.
        for cluster_mask in is_nearest.swapaxes(0, 1):
            cluster_mask &= ~is_assigned
            is_assigned |= cluster_mask
        terms = np.column_stack([counts, (points - points[0]) * counts[:, None]])
        totals = (is_nearest.reshape(num_runs * k, -1).astype(float) @ terms).reshape(
            num_runs, k, -1
        )
        sizes += totals[..., 0]
        offsets += totals[..., 1:] + totals[..., :1] * (points[0] - centres)
    return sizes, offsets


def _slices(
    block: np.ndarray, chunk_size: int = _SLICE_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in np.split(block, range(chunk_size, len(block), chunk_size)):
        yield np.ascontiguousarray(chunk[:, :-1]), np.ascontiguousarray(chunk[:, -1])


def _nearest(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centre index, its offset from that centre, and the squared distance."""
    # Work relative to the first centre to preserve precision for points far from the origin.
    relative_centres = centres - centres[0]
    clusters = (
        points @ relative_centres.T
        - (relative_centres * (centres + centres[0])).sum(axis=1) / 2
    ).argmax(axis=1)
    offsets = centres.take(clusters, axis=0)
    np.subtract(points, offsets, out=offsets)
    return clusters, offsets, np.einsum("ij,ij->i", offsets, offsets)
