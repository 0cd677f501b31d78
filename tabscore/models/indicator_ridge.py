"""Ridge regression on unscaled one-hot indicators, optionally preceded by a few numeric features."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tabscore.functions.rowwise import weighted_sum
from tabscore.models.examples import (
    FeatureStats,
    FeatureLayout,
    aggregate_examples,
    unpack_examples,
)
from tabscore.models.matrices import MatrixBlocks, element_of
from tabscore.session import task_count

Name = TypeVar("Name")

MAX_DIRECT_SOLVE_FEATURES = 1024
_RELATIVE_RESIDUAL = 1e-13
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class IndicatorRidge:
    """A fitted ridge model with one weight per feature in the layout."""

    layout: FeatureLayout
    weights: list[float]
    intercept: float

    def weight_of(self, slot: Column) -> Column:
        return element_of(self.weights, slot)

    def prediction(self) -> Column:
        effects = [
            coalesce(self.weight_of(col(slot)), lit(0.0)) for slot in self.layout.slots
        ]
        return sum(
            effects,
            self.intercept + weighted_sum(dict(zip(self.layout.numbers, self.weights))),
        )


def fit_indicator_ridge(
    rows: DataFrame,
    layout: FeatureLayout,
    label: str,
    weight: str | None = None,
    penalty: float = 1.0,
) -> IndicatorRidge:
    """Fit a single model on all labelled rows. See ``fit_indicator_ridges``."""
    models = fit_indicator_ridges(rows, layout, {label: col(label)}, weight, penalty)
    if not models:
        raise ValueError("there are no rows to fit on")
    return models[label]


def fit_indicator_ridges(
    rows: DataFrame,
    layout: FeatureLayout,
    targets: Mapping[Name, Column],
    weight: str | None = None,
    penalty: float = 1.0,
) -> dict[Name, IndicatorRidge]:
    """For each target, minimise squared error plus ``penalty`` times the squared weights, with an unpenalised intercept.

    Each model is fitted on the rows where its target is not null, with numeric features standardised on those rows
    only; all-null targets are skipped. Narrow layouts are solved from normal equations accumulated in one pass, wide
    ones by conjugate gradients.
    """
    if penalty <= 0:
        raise ValueError(
            "indicators are linearly dependent, so the penalty must be positive"
        )
    examples_df = aggregate_examples(rows, layout, list(targets.values()), weight)
    num_examples, *target_counts = examples_df.selectExpr(
        "count(*)", *[f"sum(copies_{i})" for i in range(len(targets))]
    ).first()
    target_indices = {name: i for i, name in enumerate(targets) if target_counts[i]}
    if not target_indices:
        return {}
    solve = (
        _solve_directly
        if layout.width <= MAX_DIRECT_SOLVE_FEATURES
        else _solve_iteratively
    )
    with MatrixBlocks(
        examples_df, task_count(rows.sparkSession, num_examples, 20_000, 100_000)
    ) as blocks:
        models = list(target_indices.values())
        penalties = np.tile(
            np.append(np.full(layout.width, penalty), 0.0), (len(models), 1)
        )
        if layout.numbers:
            # With an unpenalised intercept, standardising a feature is equivalent to scaling its penalty by its variance.
            feature_stats = FeatureStats.measure(
                blocks, layout, [[model] for model in models]
            )
            penalties[:, : len(layout.numbers)] *= [
                stats.deviations**2 for stats in feature_stats
            ]
        solutions = solve(blocks, layout, models, penalties)
    return {
        name: IndicatorRidge(layout, weights, intercept)
        for name, (*weights, intercept) in zip(target_indices, solutions.tolist())
    }


def _solve_directly(
    blocks: MatrixBlocks,
    layout: FeatureLayout,
    models: list[int],
    penalties: np.ndarray,
) -> np.ndarray:
    num_coefs = layout.width + 1

    def build_normal_equations(block: np.ndarray) -> dict:
        indices, values, counts, means = _to_sparse_rows(block, layout, models)
        pair_indices = (indices[:, :, None] * num_coefs + indices[:, None, :]).reshape(
            len(block), -1
        )
        products = (values[:, :, None] * values[:, None, :]).reshape(len(block), -1)
        return {
            "left": _scatter_add(pair_indices, products, counts, num_coefs * num_coefs),
            "right": _scatter_add(indices, values, counts * means, num_coefs),
        }

    sums = blocks.sum(build_normal_equations)
    normal_matrices = sums["left"].reshape(-1, num_coefs, num_coefs) + penalties[
        :, None
    ] * np.eye(num_coefs)
    return np.linalg.solve(normal_matrices, sums["right"][..., None])[..., 0]


def _solve_iteratively(
    blocks: MatrixBlocks,
    layout: FeatureLayout,
    models: list[int],
    penalties: np.ndarray,
) -> np.ndarray:
    """Solve by Jacobi-preconditioned conjugate gradients, with all models sharing one pass per iteration."""
    num_coefs = layout.width + 1

    def compute_diagonal_and_rhs(block: np.ndarray) -> dict:
        indices, values, counts, means = _to_sparse_rows(block, layout, models)
        return {
            "diagonal": _scatter_add(indices, values**2, counts, num_coefs),
            "right": _scatter_add(indices, values, counts * means, num_coefs),
        }

    def apply_normal_matrix(vectors: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> dict:
            indices, values, counts, _ = _to_sparse_rows(block, layout, models)
            return {
                "product": _scatter_add(
                    indices,
                    values,
                    counts * (vectors[:, indices] * values).sum(axis=2),
                    num_coefs,
                )
            }

        return blocks.sum(multiply_block)["product"] + penalties * vectors

    sums = blocks.sum(compute_diagonal_and_rhs)
    residual = sums["right"]
    diagonal = sums["diagonal"] + penalties
    solution = np.zeros_like(residual)
    direction = residual / diagonal
    error = (residual * direction).sum(axis=1, keepdims=True)
    tolerance = error * _RELATIVE_RESIDUAL**2
    for _ in range(_MAX_ITERATIONS):
        if not (unconverged := error > tolerance).any():
            return solution
        matvec = apply_normal_matrix(direction)
        step_size = _masked_divide(
            error, (direction * matvec).sum(axis=1, keepdims=True), unconverged
        )
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = (residual**2 / diagonal).sum(
            axis=1, keepdims=True
        ), error
        direction = (
            residual / diagonal
            + _masked_divide(error, previous_error, unconverged) * direction
        )
    raise ArithmeticError(
        f"the ridge fit did not converge in {_MAX_ITERATIONS} iterations"
    )


def _masked_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return np.divide(numerator, denominator, out=np.zeros_like(numerator), where=mask)


def _to_sparse_rows(block: np.ndarray, layout: FeatureLayout, models: list[int]):
    """Return each example's sparse indices and values (intercept at index ``width``), plus per-model counts and means."""
    numeric_features, slots, counts, means = unpack_examples(block, layout)
    dense_indices = np.tile(
        [*range(len(layout.numbers)), layout.width], (len(block), 1)
    )
    values = np.hstack(
        [numeric_features, np.ones((len(block), 1)), slots < layout.width]
    )
    return np.hstack([dense_indices, slots]), values, counts.T[models], means.T[models]


def _scatter_add(
    indices: np.ndarray, values: np.ndarray, factors: np.ndarray, size: int
) -> np.ndarray:
    """For each row of ``factors``, scale each example's values by its factor and sum them by index."""
    return np.stack(
        [
            np.bincount(indices.ravel(), (values * factor[:, None]).ravel(), size)
            for factor in factors
        ]
    )
