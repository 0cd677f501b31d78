"""Totals, reconciliation and exam predictions for the gradebooks of two cohorts."""
