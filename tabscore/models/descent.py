"""Full-batch gradient descent for a fixed number of epochs, using far fewer data passes than epochs.

One pass per epoch would scan the data a thousand times. Instead, the whole weight trajectory is estimated, one
pass evaluates the gradient at many points along it, and the trajectory is recomputed from those gradients with a
first-order correction for its distance from the estimate. The result becomes the next estimate. This is Newton's
method applied to the trajectory, as in parallel-in-time integration, and it converges in about ten passes.

An epoch is accepted only if its gradient was evaluated on all rows at weights within ``TOLERANCE`` of its own, so
the result matches sequential descent. The first remaining epoch always qualifies, so every pass makes progress.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tabscore.models.matrices import MatrixBlocks
from tabscore.session import task_count

# Takes a data matrix and a matrix with one weight vector per row; returns the summed gradient for each vector.
Gradients = Callable[[np.ndarray, np.ndarray], np.ndarray]

TOLERANCE = 1e-8
_TRUST_RADIUS = 0.75
_CURVATURE_POINTS = 12
_CURVATURE_ROWS = 4096
_MAX_CURVATURE_STRIDE = 32
_FINITE_DIFFERENCE_STEP = 1e-6
_CELLS_PER_BATCH = 32_768


def run_gradient_descent(
    df: DataFrame,
    gradient_fn: Gradients,
    initial_weights: np.ndarray,
    learning_rate: float,
    epochs: int,
) -> np.ndarray:
    """Return the weights after ``epochs`` steps on the mean gradient, or ``initial_weights`` if ``df`` is empty."""
    if epochs < 0:
        raise ValueError("the number of epochs must not be negative")
    weights = np.asarray(initial_weights, float)
    row_count = df.count()
    if not row_count:
        return weights
    estimate = np.tile(weights, (epochs, 1))
    errors = np.zeros(epochs)
    with MatrixBlocks(
        df, task_count(df.sparkSession, row_count, 512, 1_000_000)
    ) as blocks:
        while len(estimate):
            probe_epochs = _select_probe_epochs(estimate, errors)
            gradients, hessians = _compute_gradients_and_hessians(
                blocks, gradient_fn, estimate[probe_epochs]
            )
            trajectory, num_accepted = _approximate_trajectory(
                estimate, probe_epochs, gradients, hessians, learning_rate
            )
            weights = trajectory[num_accepted]
            if not np.isfinite(weights).all():
                raise ArithmeticError(
                    "gradient descent diverged; lower the learning rate"
                )
            estimate, errors = (
                trajectory[num_accepted:-1],
                np.abs(trajectory[:-1] - estimate).max(axis=1)[num_accepted:],
            )
    return weights


def _select_probe_epochs(estimate: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Select the epochs to evaluate, skipping those close to the previous probe relative to the estimate's error."""
    probe_epochs = [0]
    for epoch in range(1, len(estimate)):
        if np.abs(estimate[epoch] - estimate[probe_epochs[-1]]).max() > max(
            errors[epoch] / 3, TOLERANCE / 2
        ):
            probe_epochs.append(epoch)
    return np.array(probe_epochs)


def _compute_gradients_and_hessians(
    blocks: MatrixBlocks, gradient_fn: Gradients, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact mean gradient and an approximate Hessian at each point.

    The Hessian only guides the next estimate. It is computed by finite differences at a few anchor points, on a
    sample of each block, and interpolated between them.
    """
    num_weights = points.shape[1]
    arc_lengths = np.append(
        0, np.cumsum(np.linalg.norm(np.diff(points, axis=0), axis=1))
    )
    anchors = np.unique(
        np.searchsorted(arc_lengths, np.linspace(0, arc_lengths[-1], _CURVATURE_POINTS))
    )
    perturbed_points = (
        points[anchors, None, :]
        + _FINITE_DIFFERENCE_STEP * np.eye(num_weights + 1, num_weights, -1)
    ).reshape(-1, num_weights)

    def sum_block_gradients(block: np.ndarray) -> dict:
        sample = block[:: min(-(-len(block) // _CURVATURE_ROWS), _MAX_CURVATURE_STRIDE)]
        return {
            "rows": np.array([len(block), len(sample)]),
            "slopes": _sum_gradients_in_chunks(gradient_fn, block, points),
            "nudged": _sum_gradients_in_chunks(gradient_fn, sample, perturbed_points),
        }

    totals = blocks.sum(sum_block_gradients)
    perturbed_gradients = (
        totals["nudged"].reshape(len(anchors), num_weights + 1, num_weights)
        / totals["rows"][1]
    )
    anchor_hessians = (
        perturbed_gradients[:, 1:] - perturbed_gradients[:, :1]
    ) / _FINITE_DIFFERENCE_STEP
    interp_weights = np.column_stack(
        [
            np.interp(arc_lengths, arc_lengths[anchors], basis)
            for basis in np.eye(len(anchors))
        ]
    )
    return totals["slopes"] / totals["rows"][0], np.tensordot(
        interp_weights, anchor_hessians, 1
    )


def _approximate_trajectory(
    estimate: np.ndarray,
    probe_epochs: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Return the weights before each epoch and after the last, and the number of leading epochs within tolerance."""
    trajectory = np.tile(estimate[0], (len(estimate) + 1, 1))
    num_accepted = 0
    for epoch, probe_idx in enumerate(
        np.searchsorted(probe_epochs, np.arange(len(estimate)), side="right") - 1
    ):
        offset = trajectory[epoch] - estimate[probe_epochs[probe_idx]]
        distance = np.abs(offset).max()
        if not distance <= _TRUST_RADIUS:
            trajectory[epoch:] = trajectory[epoch]
            break
        num_accepted += int(num_accepted == epoch and distance <= TOLERANCE)
        trajectory[epoch + 1] = trajectory[epoch] - learning_rate * (
            gradients[probe_idx] + offset @ hessians[probe_idx]
        )
    return trajectory, num_accepted


def _sum_gradients_in_chunks(
    gradient_fn: Gradients, block: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Sum gradients over chunks of rows small enough for the intermediate matrices to fit in the CPU cache."""
    chunk_size = max(_CELLS_PER_BATCH // len(points), 64)
    return sum(
        gradient_fn(block[start : start + chunk_size], points)
        for start in range(0, len(block), chunk_size)
    )
