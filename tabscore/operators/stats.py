"""Descriptive statistics: summaries, value counts, histograms and box plots."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from tabscore.functions.literals import nested_literal, sql_double, sql_name
from tabscore.operators.columns import unpivot_columns
from tabscore.operators.quantiles import (
    Quantile,
    column_medians,
    exact_quantiles,
    quartile_specs,
)
from tabscore.sources.tables import literal_table

SUMMARY_STATS = [
    "value_count",
    "null_count",
    "min",
    "max",
    "mean",
    "median",
    "std_population",
    "std_sample",
]
WHISKER_IQR_MULTIPLIER = 1.5


def summarise(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``SUMMARY_STATS`` of ``column`` per group. The median is exact."""
    return exact_quantiles(
        df, {"median": Quantile(column)}, by, _summary_aggregates(column)
    ).select(*by, *SUMMARY_STATS)


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``SUMMARY_STATS`` of each column, returning one row per ``column_name``."""
    medians = [
        {"column_name": name, "median": median}
        for name, median in column_medians(df, columns).items()
    ]
    medians_df = literal_table(
        df.sparkSession, medians, "column_name string, median double"
    )
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(*_summary_aggregates("value"))
    )
    summary_df = medians_df.join(stats_df, "column_name", "left").fillna(
        {"value_count": 0, "null_count": 0}
    )
    return summary_df.select("column_name", *SUMMARY_STATS)


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``value``, including nulls, in a single scan."""
    unpivoted = unpivot_columns(df, columns, [weight] if weight else [])
    return unpivoted.groupBy("column_name", "value").agg(
        F.sum(weight or lit(1)).alias("row_count")
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count non-null values in equal-width bins from the minimum to the maximum. Return no rows if there are none.

    Each 1-based ``bin`` includes its ``lower_edge`` and excludes its ``upper_edge``, except the last, which
    includes both. If all values are equal, the range is widened by 0.5 on both sides.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    non_null_df = df.filter(col(column).isNotNull())
    low, high = non_null_df.agg(F.min(column), F.max(column)).first()
    num_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    edges = np.linspace(low, high, bins + 1).tolist()
    edge_indicators = [
        f"int({sql_name(column)} >= {sql_double(edge)})" for edge in edges[1:-1]
    ]
    counts = non_null_df.groupBy(
        expr(" + ".join(["1", *edge_indicators])).alias("bin")
    ).count()
    edge_array = nested_literal(edges, "array<double>")
    index = col("id").cast("int")
    all_bins = df.sparkSession.range(num_output_bins, numPartitions=1).select(
        (index + 1).alias("bin"),
        edge_array[index].alias("lower_edge"),
        edge_array[index + 1].alias("upper_edge"),
    )
    return all_bins.join(counts, "bin", "left").fillna({"count": 0})


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row of box plot statistics: quartiles, whiskers and outlier counts.

    A whisker ends at the furthest value within 1.5 interquartile ranges of the box, and never inside the box.
    """
    q1, median, q3 = (
        lit(value).cast("double")
        for value in exact_quantiles(df, quartile_specs(column)).first()
    )
    low_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    inlier = when(col(column).between(low_fence, high_fence), col(column))
    return df.agg(
        count(column).alias("value_count"),
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        least(F.min(inlier), q1).alias("lower_whisker"),
        greatest(F.max(inlier), q3).alias("upper_whisker"),
        count_if(col(column) < low_fence).alias("low_outliers"),
        count_if(col(column) > high_fence).alias("high_outliers"),
    )


def _summary_aggregates(column: str) -> list[Column]:
    return [
        count(column).alias("value_count"),
        count_if(isnull(column)).alias("null_count"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        avg(column).alias("mean"),
        stddev_pop(column).alias("std_population"),
        stddev_samp(column).alias("std_sample"),
    ]
