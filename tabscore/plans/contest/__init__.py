"""Scoring and reporting for a prediction contest."""
