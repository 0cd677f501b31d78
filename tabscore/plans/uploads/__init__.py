"""Validation, ingestion and scoring of student uploads."""
