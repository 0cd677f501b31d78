"""Logistic regression trained for a fixed number of gradient steps, with no intercept or regularisation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from tabscore.functions.numeric import sigmoid
from tabscore.functions.rowwise import weighted_sum
from tabscore.models.descent import run_gradient_descent


@dataclass(frozen=True)
class LogisticModel:
    """A fixed-epoch logistic model. On separable data, a solver run to convergence gives different weights."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        rate: float = 0.1,
        epochs: int = 1000,
    ) -> Self:
        """Run gradient descent on the mean log loss of the 0/1 ``label``, starting from zero weights."""
        weights = run_gradient_descent(
            rows.select(*features, label),
            _compute_gradients,
            np.zeros(len(features)),
            rate,
            epochs,
        )
        return cls(dict(zip(features, weights.tolist())))

    def probability(self) -> Column:
        return sigmoid(weighted_sum(self.weights))


def sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function to an array in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _compute_gradients(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    features, labels = rows[:, :-1], rows[:, -1]
    return sigmoid_in_place(weights @ features.T) @ features - labels @ features
