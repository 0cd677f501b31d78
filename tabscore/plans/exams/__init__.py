"""Grading the recorded answers of a coding exam."""
