"""Test helpers for comparing results with expected rows and DuckDB reference queries."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def delivered(output_dir: str, name: str) -> list[dict]:
    """Read a job's latest CSV output in file order, as a non-Spark consumer would."""
    rows = []
    for path in sorted(max(Path(output_dir, name).glob("v*")).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += [
                row | {"folder": path.parent.name} for row in csv.DictReader(csv_file)
            ]
    return rows


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing doubles within a relative or absolute tolerance."""
    _assert_close(
        actual.collect() if isinstance(actual, DataFrame) else actual,
        expected,
        tolerance,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert [(field.name, _normalise_type(field)) for field in actual.schema] == [
        (field.name, _normalise_type(field)) for field in expected.schema
    ]
    _assert_close(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values()), 1e-9
    )


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def _normalise_type(field: pa.Field) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(field.type)
        else str(field.type).removeprefix("large_")
    )


def _assert_close(actual: Iterable, expected: Iterable, tolerance: float) -> None:
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        for idx, (actual_value, expected_value) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            if isinstance(actual_value, float) and expected_value is not None:
                is_match = math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_match = actual_value == expected_value
            assert is_match, f"column {idx}: {actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> list:
    """Return a sort key with nulls last and doubles rounded, so that floating-point error does not reorder rows."""
    cells = [(value is None, 0 if value is None else value) for value in row]
    return [
        (is_null, float(f"{value:.7g}") if isinstance(value, float) else value)
        for is_null, value in cells
    ]
