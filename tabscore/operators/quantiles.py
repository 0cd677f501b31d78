"""Exact quantiles for groups of any size, and approximate quantiles with a bounded rank error.

Spark's ``percentile`` holds all of a group's values in one task. Here only groups of up to ``IN_MEMORY_VALUES`` rows
are collected. Larger groups are aggregated into a histogram, and only the bucket containing the target rank is
refined. Each pass is a plain aggregation that shuffles counts; three passes are enough for a billion rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    floor,
    get,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    signum,
    transform,
    when,
)

from tabscore.functions.literals import nested_literal, sql_double, sql_name
from tabscore.operators.lookups import Lookup, attach
from tabscore.storage import materialize

IN_MEMORY_VALUES = 1 << 17
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_RANGE = 4096


class Quantile(NamedTuple):
    column: str
    fraction: float = 0.5


def median_specs(columns: Sequence[str]) -> dict[str, Quantile]:
    """Build a median spec for each column, keyed by column name."""
    return {name: Quantile(name) for name in columns}


def quartile_specs(column: str) -> dict[str, Quantile]:
    return {
        "q1": Quantile(column, 0.25),
        "median": Quantile(column),
        "q3": Quantile(column, 0.75),
    }


def exact_quantiles(
    rows: DataFrame,
    specs: Mapping[str, Quantile],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    row_count: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the interpolated quantiles of its non-null values, or nulls if it has none.

    Args:
        specs: the quantiles to compute, keyed by output column name.
        also: additional aggregates to compute for each group.
        row_count: a known upper bound on the number of rows, which may avoid a count.
        weight: a column of positive integer frequency weights.
    """
    if not by and row_count is None:
        row_count = rows.count()
    if row_count is not None and row_count <= IN_MEMORY_VALUES:
        return _small_group_quantiles(rows, specs, by, also, weight)
    if not by:
        quantiles = _histogram_quantiles(
            rows.withColumn("_group", lit(0)), specs, weight
        ).agg(*_pivot_quantiles(specs))
        return attach(rows.agg(*also), quantiles, []) if also else quantiles

    oversized = (
        rows.groupBy(*by)
        .agg(count("*").alias("_size"))
        .filter(F.col("_size") > IN_MEMORY_VALUES)
    )
    large_groups = Lookup.store(
        oversized.select(*by, monotonically_increasing_id().alias("_group"))
    )
    if not large_groups.size:
        return _small_group_quantiles(rows, specs, by, also, weight)
    tagged = large_groups.attach(rows, by)
    large_group_rows = tagged.filter("_group is not null")
    quantiles = (
        _histogram_quantiles(large_group_rows, specs, weight)
        .groupBy("_group")
        .agg(*_pivot_quantiles(specs))
    )
    large_group_stats = (
        large_group_rows.groupBy(*by, "_group").agg(*also)
        if also
        else large_groups.rows
    )
    small_group_stats = _small_group_quantiles(
        tagged.filter("_group is null"), specs, by, also, weight
    )
    return small_group_stats.unionByName(
        large_group_stats.join(quantiles, "_group", "left").drop("_group")
    )


def column_medians(
    rows: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    row_count: int | None = None,
) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    return (
        exact_quantiles(rows, median_specs(columns), row_count=row_count, weight=weight)
        .first()
        .asDict()
    )


def approx_quantiles(
    rows: DataFrame,
    specs: Mapping[str, Quantile],
    rank_error: float,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass. Each result is a value whose rank is within ``rank_error * n``."""
    if not 0 < rank_error < 1:
        raise ValueError("the rank error must lie between 0 and 1")
    fractions = sorted({quantile.fraction for quantile in specs.values()})
    # Spark deduplicates identical aggregate calls, so all quantiles of a column share one sketch.
    sketch = f"percentile_approx({{}}, array({', '.join(map(sql_double, fractions))}), {int(2 / rank_error)})"
    estimates = [
        expr(
            f"{sketch.format(sql_name(column))}[{fractions.index(fraction)}] as {sql_name(name)}"
        )
        for name, (column, fraction) in specs.items()
    ]
    return rows.groupBy(*by).agg(*also, *estimates)


def _small_group_quantiles(
    rows: DataFrame,
    specs: Mapping[str, Quantile],
    by: Sequence[str],
    also: Sequence[Column],
    weight: str | None,
) -> DataFrame:
    """Compute quantiles in memory. Without weights, sorting a list is several times faster than ``percentile``."""
    template = (
        "percentile({value}, {fraction}, {weight})"
        if weight
        else "struct(sort_array(collect_list({value})) as values, {fraction} * (count({value}) - 1) as position)"
    )
    agg_exprs = [
        template.format(
            value=f"double({sql_name(col)})",
            fraction=sql_double(fraction),
            weight=sql_name(weight or ""),
        )
        for col, fraction in specs.values()
    ]
    aggregated = rows.groupBy(*by).agg(
        *also, expr(f"array({', '.join(agg_exprs)}) as _found")
    )
    if not weight:
        aggregated = aggregated.withColumn("_found", transform("_found", _from_sorted))
    output_exprs = [
        f"_found[{index}] as {sql_name(name)}" for index, name in enumerate(specs)
    ]
    return aggregated.selectExpr("*", *output_exprs).drop("_found")


def _from_sorted(gathered: Column) -> Column:
    position = gathered["position"]
    lower, upper = (
        get(gathered["values"], round_fn(position).cast("int"))
        for round_fn in (floor, ceil)
    )
    return _interpolate(lower, upper, position)


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    fraction = position - floor(position)
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def _histogram_quantiles(
    rows: DataFrame, specs: Mapping[str, Quantile], weight: str | None
) -> DataFrame:
    """Compute exact quantiles by iterative histogram refinement.

    Returns one ``quantile`` per ``_group`` ID and ``place`` (index into ``specs``). Each such pair has a ``search`` ID.
    """
    values = expr(
        f"array({', '.join(f'double({sql_name(column)})' for column, _ in specs.values())})"
    )
    frequency = F.col(weight) if weight else lit(1)
    value = F.col("value")
    exploded = rows.select(
        "_group", frequency.alias("copies"), posexplode(values).alias("place", "value")
    )
    valid = exploded.filter(value.isNotNull()).selectExpr(
        f"_group * {len(specs)} + place as search", "copies", "value"
    )

    def build_histogram(buckets: Sequence[Column | str], df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("copies").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ]
        return df.groupBy("search", *buckets).agg(*agg_exprs)

    fractions = nested_literal(
        [fraction for _, fraction in specs.values()], "array<double>"
    )
    spec_index = (F.col("search") % len(specs)).cast("int")
    position = fractions[spec_index] * (
        F.sum("size").over(Window.partitionBy("search")) - 1
    )
    log_buckets = [signum(value), floor(log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)]
    histogram = build_histogram(log_buckets, valid).withColumn("position", position)
    resolved = []
    low, high = F.col("low"), F.col("high")
    while True:
        ranges = materialize(_range_at_position(histogram))
        resolved.append(ranges.filter(low >= high))
        pending = Lookup.measure(ranges.filter(low < high))
        if not pending.size:
            break
        linear_bucket = floor((value - low) / (high - low) * _BUCKETS_PER_RANGE)
        bucket = when(F.col("size") <= IN_MEMORY_VALUES, value).otherwise(linear_bucket)
        candidates = pending.join(valid, ["search"], "inner").filter(
            value.between(low, high)
        )
        histogram = build_histogram(["position", bucket], candidates)
    group = expr(f"search div {len(specs)}")
    quantile = _interpolate(high, low, F.col("position"))
    return (
        reduce(DataFrame.union, resolved)
        .select(group, spec_index, quantile)
        .toDF("_group", "place", "quantile")
    )


def _range_at_position(counted: DataFrame) -> DataFrame:
    """Find the bucket containing each search's zero-based ``position``, and make the position relative to it.

    A search is resolved when ``low >= high``: either the bucket holds a single distinct value, or the
    position falls between two buckets, after the ``high`` of one and before the ``low`` of the next.
    """
    window = (
        Window.partitionBy("search")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = counted.withColumn(
        "before", F.sum("size").over(window) - F.col("size")
    )
    target_buckets = with_offsets.filter(
        "before <= ceil(position) and floor(position) < before + size"
    )
    agg_exprs = [
        "max(low) as low",
        "min(high) as high",
        "sum(size) as size",
        "max(position - before) as position",
    ]
    return target_buckets.groupBy("search").agg(*map(expr, agg_exprs))


def _pivot_quantiles(specs: Mapping[str, Quantile]) -> list[Column]:
    return [
        expr(f"max(if(place = {index}, quantile, null))").alias(name)
        for index, name in enumerate(specs)
    ]
