"""Linear interpolation onto a regular grid, for time series of any length stored as one row per observation.

Only the first and last observations between two grid points affect the result, so each task pre-aggregates to
those before the shuffle. Each series' grid is split into ranges, each interpolated by its own task. A range needs
only the last observation before it and the first one after it, which are propagated by a window over one row
per range. No task processes more than one range of a series, however skewed the data is.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tabscore.functions.numeric import finite
from tabscore.storage import materialize

RANGE_POINTS = 8192


class TimeGrid(NamedTuple):
    """Integer times from ``start`` (inclusive) to ``end`` (exclusive), in increments of ``step``."""

    start: int
    end: int
    step: int

    @property
    def size(self) -> int:
        return len(range(*self))


def resample(
    rows: DataFrame,
    by: Sequence[str],
    time: Column,
    value: Column,
    grid: TimeGrid,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and grid point, with the ``by`` columns, ``time`` and the interpolated ``value``.

    Interpolates linearly between the nearest observations on each side, including those outside the grid, and holds
    the value constant beyond the first and last observations. Times are integers. Rows without a time or a finite
    value are ignored, and nulls in ``by`` are valid keys. Observations at the same time are deduplicated by keeping
    the greatest ``tiebreakers``, then the greatest value.
    """
    if grid.step < 1 or grid.end <= grid.start:
        raise ValueError("the grid needs a positive step and must end after its start")
    ends = materialize(_get_cell_endpoints(rows, by, time, value, grid, tiebreakers))
    first_point = col("range") * RANGE_POINTS
    points = sequence(
        first_point, least(first_point + RANGE_POINTS, lit(grid.size)) - 1
    )
    # A grid point sorts after the observations in its own cell and before those in the next.
    grid_df = (
        _propagate_range_endpoints(ends, grid)
        .withColumn("cell", explode(points))
        .withColumn("is_point", lit(True))
    )
    combined = ends.withColumn("is_point", lit(False)).unionByName(grid_df)
    filled = combined.withColumns(
        _nearest(["series", "range"], ["cell", "is_point"], 0)
    ).filter("is_point")

    grid_time = grid.start + col("cell") * grid.step
    left = col("last")
    right = col("first")
    fraction = (grid_time - left["closeness"]) / (
        -right["closeness"] - left["closeness"]
    )
    interpolated = when(
        left["value"] != right["value"],
        (1 - fraction) * left["value"] + fraction * right["value"],
    )
    resampled_value = coalesce(interpolated, left["value"], right["value"])
    return filled.select(
        "series.*", grid_time.alias("time"), resampled_value.alias("value")
    )


def _get_cell_endpoints(
    rows: DataFrame,
    by: Sequence[str],
    time: Column,
    value: Column,
    grid: TimeGrid,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return each cell's ``last`` and ``first`` observation. Cell i ends at point i; the outer two are unbounded.

    Both are structs selected with ``max``: ``last`` sorts by time, and ``first`` by negated time.
    """
    tiebreaker_cols = [
        col(name).alias(f"tie_{index}") for index, name in enumerate(tiebreakers)
    ]
    columns = [
        struct(*by).alias("series"),
        time.cast("long").alias("time"),
        *tiebreaker_cols,
    ]
    valid_df = rows.select(
        *columns, finite(value.cast("double")).alias("value")
    ).dropna(subset=["time", "value"])
    cell = expr(
        f"least(greatest((time - {grid.start}L + {grid.step - 1}L) div {grid.step}L, 0), {grid.size})"
    )
    last, first = (
        struct((sign * col("time")).alias("closeness"), *valid_df.columns[2:])
        for sign in (1, -1)
    )
    ends = valid_df.groupBy("series", cell.alias("cell")).agg(
        F.max(last).alias("last"), F.max(first).alias("first")
    )
    return ends.withColumn(
        "range", expr(f"least(cell, {grid.size - 1}) div {RANGE_POINTS}")
    )


def _propagate_range_endpoints(ends: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return every range of every series, with the ``last`` observation before it and the ``first`` after it."""
    ranges = explode(
        sequence(lit(0).cast("long"), lit((grid.size - 1) // RANGE_POINTS))
    )
    dense = (
        ends.select("series")
        .distinct()
        .withColumn("range", ranges)
        .unionByName(ends, allowMissingColumns=True)
    )
    range_ends = dense.groupBy("series", "range").agg(
        F.max("last").alias("last"), F.max("first").alias("first")
    )
    # Each row later explodes into thousands, so AQE must not coalesce these partitions.
    num_partitions = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return range_ends.withColumns(_nearest(["series"], ["range"], -1)).repartition(
        num_partitions, "series", "range"
    )


def _nearest(
    by: Sequence[str], order: Sequence[str], frame_end: int
) -> dict[str, Column]:
    def build_window(sort_fn: Callable[[str], Column]) -> WindowSpec:
        return (
            Window.partitionBy(*by)
            .orderBy(*map(sort_fn, order))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return {
        "last": F.max("last").over(build_window(asc)),
        "first": F.max("first").over(build_window(desc)),
    }
