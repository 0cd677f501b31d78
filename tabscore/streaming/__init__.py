"""Structured Streaming pipelines that update the contest's tables as files arrive.

Each class builds a stream writer, which the caller starts with any trigger, and can read the current
result. Checkpoints are stored alongside the output, so a restarted query resumes without losing or
duplicating rows.
"""
