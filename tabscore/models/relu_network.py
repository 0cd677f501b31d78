"""ReLU regression networks trained with mini-batch Adam and early stopping, which MLlib does not provide.

Running a Spark job per mini-batch would take days. Instead the examples are partitioned into shards, Adam runs on
each shard for a few epochs, and the resulting weights are averaged, weighted by row count (federated averaging,
McMahan et al., 2017). This applies at every data size and is independent of the number of cores. All networks in
one call, such as folds or tuning candidates, share the same passes over the data.
"""

import logging
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tabscore.functions.literals import sql_name
from tabscore.models.examples import (
    FeatureStats,
    FeatureLayout,
    input_columns,
    aggregate_examples,
    unpack_examples,
)
from tabscore.models.matrices import MatrixBlocks, apply_matrix_udf
from tabscore.models.relu_layers import (
    adam_step,
    gradient,
    init_weights,
    layer_views,
    outputs,
)
from tabscore.models.validation import SEED, is_held_out

Name = TypeVar("Name")

VALIDATION_FRACTION = 0.1
# Above this many shards, wasted speculative epochs cost more than a validation-only pass.
_MAX_SHARDS_AHEAD = 8

logger = logging.getLogger(__name__)


class AveragingSettings(NamedTuple):
    """Use at least ``shards`` shards of up to about ``shard_examples`` examples, averaged every ``epochs`` epochs."""

    shards: int = 2
    shard_examples: int = 20_000
    epochs: int = 10


class NetworkSettings(NamedTuple):
    """Network hyperparameters. ``tolerance`` is the minimum gain in validation R^2 that counts as an improvement."""

    hidden: tuple[int, ...] = (32, 32)
    l2: float = 0.01
    rate: float = 0.001
    batch_size: int = 200
    most_epochs: int = 500
    patience: int = 10
    tolerance: float = 1e-4
    seed: int = SEED


@dataclass(frozen=True)
class ReluNetwork:
    """A network fitted to the standardised target, ``(target - centre) / spread``.

    ``epoch`` is the best epoch. ``judged_on`` records whether it was selected on held-out rows or, if there were
    too few for a holdout, on training rows.
    """

    layout: FeatureLayout
    sizes: tuple[int, ...]
    weights: list[float]
    centre: float
    spread: float
    epoch: int
    judged_on: str

    def prediction(self) -> Column:
        weights = np.array(self.weights)
        sizes = self.sizes
        num_numeric = len(self.layout.numbers)

        def predict(batch: np.ndarray) -> pa.Array:
            # Unlike a BLAS product, einsum rounds a row's result identically regardless of its position in the batch.
            matmul = partial(np.einsum, "ri,iu->ru")
            return pa.array(
                outputs(
                    weights,
                    sizes,
                    batch[:, :num_numeric],
                    batch[:, num_numeric:].astype(int),
                    matmul,
                )
            )

        return self.centre + self.spread * apply_matrix_udf(
            predict, input_columns(self.layout), "double"
        )

    def input_importances(self) -> list[float]:
        """Return the mean absolute first-layer weight of each input."""
        return (
            np.abs(layer_views(np.array(self.weights), self.sizes)[0][0])
            .mean(axis=1)
            .tolist()
        )


def build_early_stopping_report(networks: Mapping[Hashable, ReluNetwork]) -> list[dict]:
    """Return each network's best epoch and the split used to select it."""
    return [
        {"model": name, "best_epoch": net.epoch, "judged_on": net.judged_on}
        for name, net in networks.items()
    ]


def is_for_stopping(key: str = "id") -> Column:
    """Flag the 10% of rows held out from training for early stopping."""
    return is_held_out(key, VALIDATION_FRACTION, purpose="early stopping").alias(
        "is_for_stopping"
    )


def fit_network(
    rows: DataFrame,
    layout: FeatureLayout,
    label: str,
    settings: NetworkSettings = NetworkSettings(),
    weight: str | None = None,
) -> ReluNetwork:
    """Fit a single network on all labelled rows. See ``fit_networks``."""
    networks = fit_networks(
        rows, layout, {label: col(label)}, {label: (label, settings)}, weight
    )
    if not networks:
        raise ValueError("there are no rows to fit on")
    return networks[label]


def fit_networks(
    rows: DataFrame,
    layout: FeatureLayout,
    targets: Mapping[Hashable, Column],
    candidates: Mapping[Name, tuple[Hashable, NetworkSettings]],
    weight: str | None = None,
    averaging: AveragingSettings = AveragingSettings(),
) -> dict[Name, ReluNetwork]:
    """Fit one network per candidate, given as a (target name, settings) pair.

    Each network uses the rows where its target is not null; all-null targets are skipped. Numeric features are
    standardised on those rows only, and an indicator that is never set in them has no effect. If the
    ``is_for_stopping`` column is missing, it is derived from ``id``. Pooled rows must already include it, along
    with their ``weight``.
    """
    held_out = (
        col("is_for_stopping")
        if "is_for_stopping" in rows.columns
        else is_for_stopping()
    )
    split_targets = [
        when(in_split, target)
        for target in targets.values()
        for in_split in (~held_out, held_out)
    ]
    examples_df = aggregate_examples(rows, layout, split_targets, weight)
    num_examples, target_specs = _describe_targets(examples_df, list(targets))
    if not target_specs:
        return {}
    num_shards = max(averaging.shards, -(-num_examples // averaging.shard_examples))
    # Lanes only control which task trains which network.
    cores_per_shard = max(
        rows.sparkSession.sparkContext.defaultParallelism // num_shards, 1
    )
    # Cast to single precision to mask rounding noise in aggregated inputs, which depends on summation order.
    shard_keys = [
        expr(f"float({sql_name(name)})") for name in [*layout.numbers, *layout.slots]
    ]

    with MatrixBlocks(examples_df, num_shards, *shard_keys) as blocks:
        target_columns = [
            {target.fit_column, target.check_column} for target in target_specs.values()
        ]
        stats = dict(
            zip(target_specs, FeatureStats.measure(blocks, layout, target_columns))
        )
        runs = {
            (target, settings): _TrainingState(
                layout, target_specs[target], stats[target], settings, averaging.epochs
            )
            for target, settings in candidates.values()
            if target in target_specs
        }
        while active_runs := [run for run in runs.values() if not run.finished]:
            lanes = min(cores_per_shard, len(active_runs))
            tasks = [
                run.next_order(ahead=num_shards <= _MAX_SHARDS_AHEAD)
                for run in active_runs
            ]
            sums = blocks.sum_in_lanes(
                partial(_run_training_tasks, tasks, layout, lanes), lanes
            )
            for index, run in enumerate(active_runs):
                run.advance(
                    *(sums[index, field] for field in ("losses", "state", "trail"))
                )
    return {
        name: runs[candidate].best()
        for name, candidate in candidates.items()
        if candidate in runs
    }


class _TargetSpec(NamedTuple):
    """A target's pooled training and validation column indices, row counts and scaling parameters."""

    fit_column: int
    fit_rows: int
    check_column: int
    check_rows: int
    centre: float
    spread: float


class _TrainingTask(NamedTuple):
    """One network's work for one pass: validate the ``unchecked`` weights and resume training from ``state``."""

    target: _TargetSpec
    inputs: FeatureStats
    settings: NetworkSettings
    sizes: tuple[int, ...]
    state: np.ndarray
    epochs: range
    unchecked: np.ndarray


class _TrainingState:
    """Training progress of one network. Each epoch's averaged weights are validated during the next pass."""

    def __init__(
        self,
        layout: FeatureLayout,
        target: _TargetSpec,
        stats: FeatureStats,
        settings: NetworkSettings,
        epochs: int,
    ):
        self.layout = layout
        self.target = target
        self.inputs = stats
        self.settings = settings
        self.sizes = (layout.width, *settings.hidden, 1)
        self.epochs_per_pass = epochs
        weights = init_weights(self.sizes, settings.seed)
        layer_views(weights, self.sizes)[0][0][~stats.used] = 0
        self.state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        self.unchecked = self.state[:0]
        self.checked_epochs = self.last_improved = 0
        self.best_loss = np.inf
        self.best_weights = weights
        self.best_epoch = 0

    @property
    def finished(self) -> bool:
        return self.checked_epochs >= min(
            self.settings.most_epochs, self.last_improved + self.settings.patience
        )

    def next_order(self, ahead: bool) -> _TrainingTask:
        """Build the task for the next pass.

        With ``ahead``, training continues speculatively during validation, so early stopping may discard that work.
        """
        start_epoch = self.checked_epochs + len(self.unchecked)
        num_epochs = self.epochs_per_pass if ahead or not len(self.unchecked) else 0
        epochs = range(
            start_epoch, min(start_epoch + num_epochs, self.settings.most_epochs)
        )
        return _TrainingTask(
            self.target,
            self.inputs,
            self.settings,
            self.sizes,
            self.state,
            epochs,
            self.unchecked,
        )

    def advance(
        self, losses: np.ndarray, state: np.ndarray, weight_history: np.ndarray
    ) -> None:
        for loss, weights in zip(losses, self.unchecked):
            if self.finished:
                break
            self.checked_epochs += 1
            if loss < self.best_loss - self.settings.tolerance:
                self.last_improved = self.checked_epochs
            if loss < self.best_loss:
                self.best_loss, self.best_weights, self.best_epoch = (
                    loss,
                    weights,
                    self.checked_epochs,
                )
        self.state, self.unchecked = (
            state if len(weight_history) else self.state
        ), weight_history

    def best(self) -> ReluNetwork:
        """Return the best network, with standardisation folded into the first layer so it accepts unscaled features."""
        weights = self.best_weights.astype(float)
        num_numeric = len(self.layout.numbers)
        input_weights, biases = layer_views(weights, self.sizes)[0]
        input_weights[:num_numeric] /= self.inputs.deviations[:, None]
        biases -= self.inputs.means @ input_weights[:num_numeric]
        eval_split = (
            "training rows"
            if self.target.fit_column == self.target.check_column
            else "held-out rows"
        )
        scaling = self.target.centre, self.target.spread
        return ReluNetwork(
            self.layout,
            self.sizes,
            weights.tolist(),
            *scaling,
            self.best_epoch,
            eval_split,
        )


def _describe_targets(
    examples_df: DataFrame, names: list[Hashable]
) -> tuple[int, dict[Hashable, _TargetSpec]]:
    """Return the example count and a spec for each target that has rows.

    A target with too few rows to split uses the same rows for training and validation.
    """
    moments_sql = "struct(sum(copies_{0}), sum(copies_{0} * mean_{0}), sum(copies_{0} * mean_{0} * mean_{0}))"
    num_examples, *sums = examples_df.selectExpr(
        "count(*)", *map(moments_sql.format, range(2 * len(names)))
    ).first()
    target_specs = {}
    for index, name in enumerate(names):
        if nonempty := [
            column for column in (2 * index, 2 * index + 1) if sums[column][0]
        ]:
            if len(nonempty) == 1:
                logger.warning(
                    "%s has too few rows to hold any out; its networks stop on their training error",
                    name,
                )
            count, total, sum_squares = sums[nonempty[0]]
            std = max(sum_squares / count - (total / count) ** 2, 0.0) ** 0.5
            target_specs[name] = _TargetSpec(
                nonempty[0],
                count,
                nonempty[-1],
                sums[nonempty[-1]][0],
                total / count,
                std,
            )
    return num_examples, target_specs


def _run_training_tasks(
    orders: list[_TrainingTask],
    layout: FeatureLayout,
    lanes: int,
    block: np.ndarray,
    lane: int,
) -> dict:
    """Run one lane's training tasks on a block, weighting the results by the block's fraction of the rows."""
    numeric, slots, counts, means = unpack_examples(block, layout)
    sums = {}
    for index in range(lane, len(orders), lanes):
        task, target = orders[index], orders[index].target
        splits = []
        for column in (target.fit_column, target.check_column):
            mask = counts[:, column] > 0
            labels = (means[mask, column] - target.centre) / (target.spread or 1.0)
            inputs = (numeric[mask] - task.inputs.means) / task.inputs.deviations
            splits.append(
                (
                    inputs.astype(np.float32),
                    slots[mask],
                    labels.astype(np.float32),
                    counts[mask, column],
                )
            )
        state, weight_history = _train(task, *splits[0])
        row_fraction = float(counts[:, target.fit_column].sum() / target.fit_rows)
        sums[index, "state"], sums[index, "trail"] = (
            row_fraction * state,
            row_fraction * weight_history,
        )
        sums[index, "losses"] = (
            _sum_squared_errors(task, *splits[1]) / target.check_rows
        )
    return sums


def _train(
    task: _TrainingTask,
    numeric: np.ndarray,
    slots: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
):
    """Run the task's epochs and return the final optimiser state and the weights after each epoch."""
    settings, state = task.settings, task.state.copy()
    weight_history = np.empty((len(task.epochs), state.shape[1]), state.dtype)
    num_batches = -(-len(targets) // settings.batch_size)
    sample_weights = (counts * num_batches / max(counts.sum(), 1)).astype(np.float32)
    # The L2 penalty excludes the biases and is scaled relative to the summed error of one batch.
    decay = np.zeros_like(state[0])
    for matrix, _ in layer_views(decay, task.sizes):
        matrix.fill(settings.l2 * num_batches / max(len(targets), 1))
    for index, epoch in enumerate(task.epochs):
        shuffled = np.random.default_rng([settings.seed, epoch]).permutation(
            len(targets)
        )
        for batch_index in range(num_batches):
            batch = shuffled[batch_index::num_batches]
            grad = gradient(
                state[0],
                task.sizes,
                numeric[batch],
                slots[batch],
                targets[batch],
                sample_weights[batch],
            )
            grad += decay * state[0]
            adam_step(state, grad, settings.rate, epoch * num_batches + batch_index + 1)
        weight_history[index] = state[0]
    return state, weight_history


def _sum_squared_errors(
    task: _TrainingTask,
    numeric: np.ndarray,
    slots: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
):
    residuals = (
        outputs(weights, task.sizes, numeric, slots) - targets
        for weights in task.unchecked
    )
    return np.array([counts @ residual**2 for residual in residuals])
