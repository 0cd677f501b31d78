import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from tabscore.functions import arrays, metrics, numeric, rowwise, text, times, vectors
from tests.comparison import assert_rows


@pytest.fixture
def apply(table):
    """Return a helper that loads inputs into column ``v``, evaluates an expression and collects the results."""

    def evaluate(data_type, inputs, build_expr):
        df = table(f"v {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(build_expr(col("v"))).collect()]

    return evaluate


def test_finite_converts_nan_and_infinities_to_null(apply):
    assert apply(
        "double", [1.5, math.nan, math.inf, -math.inf, None], numeric.finite
    ) == [1.5, None, None, None, None]


def test_clamp_preserves_null(apply):
    assert apply(
        "double", [5.0, 50.0, 500.0, None], lambda v: numeric.clamp(v, 10, 100)
    ) == [10, 50, 100, None]


def test_sigmoid_saturates_and_class_threshold_is_inclusive(apply):
    assert apply("double", [-1e4, 0.0, 1e4], numeric.sigmoid) == [0, 0.5, 1]
    assert apply("double", [0.4999, 0.5], numeric.threshold_class) == [0, 1]


def test_parse_decimal_accepts_only_finite_decimal_numbers(apply):
    valid_cases = {
        "1": 1,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "2.": 2,
        "1E-3": 0.001,
        "1" + "0" * 305: 1e305,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "1,5",
        "1\n",
        "1 2",
        "e5",
        "٣",
        None,
    ]
    assert apply("string", [*valid_cases, *invalid_inputs], text.parse_decimal) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_split_lines_does_not_split_on_bare_carriage_return(apply):
    assert apply("string", ["a\r\nb\rc\r\r\n\nd\r"], text.split_lines) == [
        ["a", "b\rc\r", "", "d\r"]
    ]


def test_formatters_round_half_to_even(apply):
    percentages = apply(
        "double", [12.3, 0.125, 1234.375, None], lambda v: text.format_fixed(v, 2, "%")
    )
    assert percentages == ["12.30%", "0.12%", "1234.38%", None]
    assert apply("double", [1234.5, -1234.5, 0.0], text.format_money) == [
        "$1,234.50",
        "$-1,234.50",
        "$0.00",
    ]


def test_group_labels_requires_exact_match(apply):
    grouped = apply(
        "string",
        ["a", "b", "A", None],
        lambda v: text.group_labels(v, {"X": ["a"], "Y": ["b"]}, "Other"),
    )
    assert grouped == ["X", "Y", "Other", "Other"]


def test_majority_label_breaks_ties_by_first_occurrence(apply):
    votes = [["B", "A", "A", "B"], [None, None, "a"], ["a", "A", "A"], [None], [], None]
    assert apply("array<string>", votes, arrays.majority_label) == [
        "B",
        "a",
        "A",
        None,
        None,
        None,
    ]


def test_interpolation_extends_boundary_values_and_ignores_incomplete_pairs(apply):
    series = [
        [[4, 0], [1, 10], [2, None], None, [None, 3], [3], [4, 40]],
        [[9, 7]],
        [[2, None]],
        [],
        None,
    ]
    interpolated = apply(
        "array<array<double>>", series, lambda v: arrays.interpolate_pairs(v, 0, 5)
    )
    assert interpolated == [[10, 10, 20, 30, 40, 40], [7] * 6, None, None, None]


def test_interpolation_matches_numpy(apply):
    rng = np.random.default_rng(1)
    series = [
        np.column_stack([rng.permutation(80)[:n] / 2 - 10, rng.normal(size=n)])
        for n in range(1, 30)
    ]
    inputs = [pairs.tolist() for pairs in series]
    interpolated = apply(
        "array<array<double>>", inputs, lambda v: arrays.interpolate_pairs(v, 0, 20)
    )
    expected = [
        np.interp(range(21), *pairs[np.argsort(pairs[:, 0])].T) for pairs in series
    ]
    np.testing.assert_allclose(interpolated, expected, atol=1e-12)


def test_row_statistics_skip_nulls_and_allow_special_characters_in_column_names(table):
    df = table(
        "a double, `b (max. 5)` double, c double",
        [(1, 2, 6), (1, None, 4), (None, 3, None), ()],
    )
    columns = df.columns
    result_df = df.select(
        rowwise.row_sum(columns),
        rowwise.row_top_n_sum(columns, 2),
        rowwise.row_mean(columns),
        rowwise.row_median(columns),
        rowwise.row_stddev(columns),
        rowwise.weighted_sum({"a": -2, "c": 0.5}),
    )
    expected = [
        (9, 8, 3, 2, 7**0.5, 1),
        (5, 5, 2.5, 2.5, 4.5**0.5, 0),
        (3, 3, 3, 3, None, 0),
        (0, 0, None, None, None, 0),
    ]
    assert_rows(result_df, expected)


def test_is_complete_rejects_short_vectors_and_missing_elements(apply):
    inputs = [[1, 2], [1], [1, None], [1, math.nan]]
    assert apply("array<double>", inputs, lambda v: vectors.is_complete(v, 2)) == [
        True,
        False,
        False,
        False,
    ]


def test_vector_geometry(table):
    pairs = [
        ([3, 4], [-4, 3]),
        ([0.1, 0.7], [0.3, 2.1]),
        ([0, 0], [1, 0]),
        ([1], [1, 2]),
    ]
    vector_cols = col("a"), col("b")
    result_df = table("a array<double>, b array<double>", pairs).select(
        vectors.norm(vector_cols[0]),
        vectors.dot(*vector_cols),
        vectors.distance(*vector_cols),
        vectors.angle(*vector_cols),
    )
    expected = [
        (5, 0, 50**0.5, 90),
        (0.5**0.5, 1.5, 2**0.5, 0),
        (0, 0, 1, None),
        (1, None, None, None),
    ]
    assert_rows(result_df, expected, tolerance=1e-5)


def test_calendar_functions_use_utc(apply):
    timestamps = [
        datetime(2025, 3, 14, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    assert apply("timestamp", timestamps, times.utc_day) == [
        date(2025, 3, 14),
        date(1969, 12, 31),
    ]
    hours = apply(
        "timestamp", timestamps, lambda v: unix_seconds(times.truncate_to_utc_hour(v))
    )
    assert hours == [datetime(2025, 3, 14, 23, tzinfo=UTC).timestamp(), -3600]


def test_regression_metrics_handle_edge_cases(table):
    df = table(
        "g string, y double, p double",
        [
            *[("plain", 100, 110), ("plain", 200, 180), ("plain", 0, 5)],
            *[("zeros", 0, 1), ("zeros", 0, 1)],
            *[("exact", 5, 5), ("exact", 5, 5)],
            *[("holed", 1, 1), ("holed", 0, math.nan)],
            ("single", 4, 2),
        ],
    )
    input_cols = col("y"), col("p")
    metrics_df = df.groupBy("g").agg(
        metrics.rmspe(*input_cols).alias("rmspe"),
        *metrics.regression_metrics(*input_cols),
    )
    expected = [
        ("plain", 10, 525, 1 - 525 / 20000),
        ("zeros", 0, 2, 0),
        ("exact", 0, 0, 1),
        ("single", 50, 4, None),
    ]
    assert_rows(
        metrics_df.select("g", "rmspe", "sse", "r2"),
        [*expected, ("holed", None, None, None)],
    )
