"""Machine learning models. Training data stays distributed; only sums, gradients and weights are collected."""
