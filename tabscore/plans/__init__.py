"""Spark jobs, with one package per domain.

A job is a function of ``(spark, data_dir)`` in a ``jobs`` module. It reads its tables from ``data_dir`` and returns
a DataFrame; jobs that also write files take an ``output_dir``. Sibling modules implement the DataFrame
transformations, and ``sql`` holds the DuckDB reference queries that the tests compare results against.
"""
