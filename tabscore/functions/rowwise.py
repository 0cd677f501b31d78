"""Row-wise statistics across columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    expr,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from tabscore.functions.literals import sql_double, sql_name

EXACT_DECIMAL = "decimal(31, 14)"


def row_sum(columns: Sequence[str], data_type: str = "double") -> Column:
    """Sum the columns, treating nulls as 0. Use ``EXACT_DECIMAL`` to avoid floating-point error."""
    return expr(" + ".join(_coalesce_zero_sql(name, data_type) for name in columns))


def row_top_n_sum(columns: Sequence[str], n: int, data_type: str = "double") -> Column:
    """Sum the ``n`` largest values, treating nulls as 0."""
    if not 1 <= n <= len(columns):
        raise ValueError(f"cannot take the best {n} of {len(columns)} columns")
    sorted_sql = f"sort_array(array({', '.join(_coalesce_zero_sql(name, data_type) for name in columns)}), false)"
    return expr(" + ".join(f"{sorted_sql}[{i}]" for i in range(n)))


def row_count(columns: Sequence[str]) -> Column:
    """Count the non-null values."""
    return expr(
        " + ".join(f"int({sql_name(name)} is not null)" for name in columns) or "0"
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(row_sum(columns), row_count(columns))


def row_stddev(columns: Sequence[str]) -> Column:
    """Return the sample standard deviation of the non-null values, or null if there are fewer than two."""
    values = array_compact(_columns_to_array(columns))
    count = row_count(columns)

    def sum_squared_deviations(mean: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))

    sum_of_squares = transform(array(row_mean(columns)), sum_squared_deviations)[0]
    return when(count > 1, sqrt(sum_of_squares / (count - 1)))


def row_median(columns: Sequence[str]) -> Column:
    """Return the interpolated median of the non-null values, or null if there are none."""
    sorted_sql = (
        f"sort_array(array_compact(array({', '.join(map(sql_name, columns))})))"
    )
    median_sql = "(get(v, int((size(v) - 1) div 2)) + get(v, int(size(v) div 2))) / 2"
    return expr(f"transform(array({sorted_sql}), v -> {median_sql})[0]")


def weighted_sum(
    weights: Mapping[str, float], centres: Mapping[str, float] | None = None
) -> Column:
    """Sum weight * (value - centre) over the columns in ``weights``, treating null values as 0."""
    terms = []
    for name, weight in weights.items():
        value_sql = _coalesce_zero_sql(name, "double")
        centred_sql = (
            f"({value_sql} - {sql_double(centres[name])})" if centres else value_sql
        )
        terms.append(f"{sql_double(weight)} * {centred_sql}")
    return expr(" + ".join(terms) or "0D")


def _coalesce_zero_sql(name: str, data_type: str) -> str:
    return f"coalesce(cast({sql_name(name)} as {data_type}), 0)"


def _columns_to_array(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(sql_name, columns))})")
