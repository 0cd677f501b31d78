"""A small network of sigmoid layers with one linear output, trained by full-batch backpropagation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tabscore.functions.numeric import sigmoid
from tabscore.functions.rowwise import weighted_sum
from tabscore.models.descent import run_gradient_descent
from tabscore.models.logistic import sigmoid_in_place


@dataclass(frozen=True)
class SigmoidNetwork:
    """``layers[l][i][j]`` is the weight from input ``i`` (1-based) to unit ``j``; row 0 holds the biases."""

    layers: list[list[list[float]]]

    def __post_init__(self) -> None:
        shapes = [np.shape(layer) for layer in self.layers]
        if shapes[-1][1] != 1 or any(
            units + 1 != inputs for (_, units), (inputs, _) in pairwise(shapes)
        ):
            raise ValueError(f"layers of the shapes {shapes} do not lead to one output")

    @classmethod
    def from_rule(
        cls, sizes: Sequence[int], weight: Callable[[int, int, int], float]
    ) -> Self:
        """Build a network with zero biases and weights from ``weight(layer, input, unit)``, using 1-based indices."""
        layers = []
        for layer, (inputs, units) in enumerate(pairwise(sizes), start=1):
            weights = [
                [weight(layer, i, j) for j in range(1, units + 1)]
                for i in range(1, inputs + 1)
            ]
            layers.append([[0.0] * units, *weights])
        return cls(layers)

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``layer_L_unit_J`` activation column for each hidden unit, and a ``prediction`` column."""
        for layer_num, (biases, *weights) in enumerate(self.layers, start=1):
            sums = [
                bias + weighted_sum(dict(zip(features, unit_weights, strict=True)))
                for bias, unit_weights in zip(biases, zip(*weights))
            ]
            if layer_num < len(self.layers):
                outputs = {
                    f"layer_{layer_num}_unit_{unit}": sigmoid(total)
                    for unit, total in enumerate(sums, start=1)
                }
            else:
                outputs = {"prediction": sums[0]}
            rows, features = rows.withColumns(outputs), list(outputs)
        return rows

    def train(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        rate: float,
        epochs: int,
    ) -> Self:
        """Return the network after ``epochs`` gradient descent steps on the sum of squared errors.

        The step size is ``rate`` divided by the row count.
        """
        shapes = [np.shape(layer) for layer in self.layers]
        initial_weights = np.concatenate([np.ravel(layer) for layer in self.layers])
        weights = run_gradient_descent(
            rows.select(*features, label),
            partial(_compute_gradients, shapes),
            initial_weights,
            rate,
            epochs,
        )
        return type(self)(
            [layer[0].tolist() for layer in _unflatten_weights(shapes, weights[None])]
        )

    def parameters(self) -> list[dict]:
        """Return one record per weight; ``from_unit`` is 0 for a bias."""
        return [
            {
                "layer": layer_num,
                "from_unit": from_unit,
                "to_unit": unit + 1,
                "value": float(value),
            }
            for layer_num, layer in enumerate(self.layers, start=1)
            for (from_unit, unit), value in np.ndenumerate(layer)
        ]


def _unflatten_weights(
    shapes: list[tuple[int, int]], weights: np.ndarray
) -> list[np.ndarray]:
    flat_layers = np.split(
        weights, np.cumsum([inputs * units for inputs, units in shapes])[:-1], axis=1
    )
    return [
        layer.reshape(len(weights), *shape) for layer, shape in zip(flat_layers, shapes)
    ]


def _compute_gradients(
    shapes: list[tuple[int, int]], rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Backpropagate for multiple weight sets at once; activations are indexed by (weight set, unit, row)."""
    layers = _unflatten_weights(shapes, weights)
    activations = [np.ascontiguousarray(rows[:, :-1].T)]
    for layer in layers:
        sums = layer[:, 1:].mT @ activations[-1] + layer[:, 0, :, None]
        activations.append(sums if layer is layers[-1] else sigmoid_in_place(sums))
    delta = 2 * (activations.pop() - rows[:, -1])
    gradients = []
    for layer, inputs in zip(reversed(layers), reversed(activations)):
        gradients = [
            delta.sum(axis=2),
            (inputs @ delta.mT).reshape(len(weights), -1),
            *gradients,
        ]
        if layer is not layers[0]:
            delta = (layer[:, 1:] @ delta) * inputs * (1 - inputs)
    return np.hstack(gradients)
