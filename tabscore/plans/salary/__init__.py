"""Predict the mean salary for a role in a city from the local cost of living."""
