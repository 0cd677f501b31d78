"""Forward pass, backpropagation and Adam updates for a ReLU network, run by each task on its training examples.

All weights of a network are stored in one flat vector, layer by layer, with each layer's biases after its weights.
"""

from itertools import pairwise

import numpy as np

# Default Adam hyperparameters (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
# Unused weights decay towards the subnormal range, where arithmetic is very slow on many processors.
_UNDERFLOW_THRESHOLD = 1e-12


def layer_views(
    weights: np.ndarray, layer_sizes: tuple[int, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and biases as views into ``weights``."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        layer = weights[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer[:-1], layer[-1]))
        offset += layer.size
    return layers


def init_weights(layer_sizes: tuple[int, ...], seed: int) -> np.ndarray:
    """Initialise the weights from the Glorot uniform distribution (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, (i + 1) * j) * np.sqrt(6 / (i + j))
        for i, j in pairwise(layer_sizes)
    ]
    return np.concatenate(layers).astype(np.float32)


def outputs(
    weights: np.ndarray,
    layer_sizes: tuple[int, ...],
    numeric_features: np.ndarray,
    slots: np.ndarray,
    matmul=np.matmul,
):
    """Run the forward pass for each example. Each active indicator adds its row of first-layer weights."""
    (first_matrix, biases), *later_layers = layer_views(weights, layer_sizes)
    embeddings = np.vstack([first_matrix, np.zeros_like(biases)])
    pre_activations = sum(
        (embeddings[slot] for slot in slots.T),
        matmul(numeric_features, first_matrix[: numeric_features.shape[1]]) + biases,
    )
    for matrix, biases in later_layers:
        pre_activations = matmul(np.maximum(pre_activations, 0), matrix) + biases
    return pre_activations[:, 0]


def gradient(
    weights: np.ndarray,
    layer_sizes: tuple[int, ...],
    numeric_features: np.ndarray,
    slots: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of half the weighted sum of squared errors by backpropagation."""
    active_indices, inputs = _densify_active_inputs(
        numeric_features, slots, layer_sizes[0]
    )
    (first_matrix, biases), *later_layers = layer_views(weights, layer_sizes)
    activations = []
    pre_activations = inputs @ first_matrix[active_indices] + biases
    for matrix, biases in later_layers:
        activations.append(np.maximum(pre_activations, 0))
        pre_activations = activations[-1] @ matrix + biases
    grad = np.zeros_like(weights)
    delta = (pre_activations - targets[:, None]) * sample_weights[:, None]
    (first_matrix_grad, first_bias_grad), *later_grads = layer_views(grad, layer_sizes)
    for (matrix, _), (matrix_grad, bias_grad), layer_input in reversed(
        list(zip(later_layers, later_grads, activations))
    ):
        matrix_grad[:], bias_grad[:] = layer_input.T @ delta, delta.sum(axis=0)
        delta = (delta @ matrix.T) * (layer_input > 0)
    first_matrix_grad[active_indices], first_bias_grad[:] = inputs.T @ delta, delta.sum(
        axis=0
    )
    return grad


def _densify_active_inputs(
    numeric_features: np.ndarray, slots: np.ndarray, width: int
) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return a batch's active feature indices and a dense matrix of only those features, regardless of ``width``."""
    if not slots.size:
        return slice(numeric_features.shape[1]), numeric_features
    is_active = np.zeros(width + 1, bool)
    is_active[: numeric_features.shape[1]] = is_active[slots] = is_active[width] = True
    active_indices = np.flatnonzero(is_active)
    inputs = np.zeros(
        (len(numeric_features), len(active_indices)), numeric_features.dtype
    )
    inputs[:, : numeric_features.shape[1]] = numeric_features
    inputs[np.arange(len(slots))[:, None], np.searchsorted(active_indices, slots)] = 1
    return active_indices[:-1], inputs[:, :-1]


def adam_step(
    state: np.ndarray, grad: np.ndarray, learning_rate: float, step: int
) -> None:
    """Update ``state`` in place. Its rows are the weights and the gradient's first and second moment estimates."""
    weights, first_moment, second_moment = state
    first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
    second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
    bias_corrected_rate = (
        learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
    )
    weights -= bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
    if step % 16 == 0:
        state[:2][np.abs(state[:2]) < _UNDERFLOW_THRESHOLD] = 0
