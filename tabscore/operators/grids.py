"""Regular two-dimensional grids: binning points into cells and computing gradients of the counts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, floor, lag, lead, try_divide


class Axis(NamedTuple):
    """An axis of ``cells`` equal-width cells starting at 0, with ``per_unit`` cells per unit length."""

    cells: int
    per_unit: float

    @property
    def step(self) -> float:
        return 1 / self.per_unit


def grid(spark: SparkSession, x_axis: Axis, y_axis: Axis) -> DataFrame:
    """Return one row per cell, with ``x_index``, ``y_index`` and the lower-corner coordinates ``x`` and ``y``."""
    grid_df = spark.range(x_axis.cells * y_axis.cells).selectExpr(
        f"int(id div {y_axis.cells}) as x_index", f"int(id % {y_axis.cells}) as y_index"
    )
    return grid_df.withColumns(
        {"x": x_axis.step * col("x_index"), "y": y_axis.step * col("y_index")}
    )


def count_on_grid(
    points_df: DataFrame, x: str, y: str, x_axis: Axis, y_axis: Axis
) -> DataFrame:
    """Return the grid with each cell's point count as ``z``, ignoring out-of-bounds points and null coordinates."""
    binned_df = points_df.select(
        floor(x_axis.per_unit * col(x)).alias("x_index"),
        floor(y_axis.per_unit * col(y)).alias("y_index"),
    )
    in_bounds = col("x_index").between(0, x_axis.cells - 1) & col("y_index").between(
        0, y_axis.cells - 1
    )
    counts_df = (
        binned_df.filter(in_bounds)
        .groupBy("x_index", "y_index")
        .agg(count("*").alias("z"))
    )
    return (
        grid(points_df.sparkSession, x_axis, y_axis)
        .join(counts_df, ["x_index", "y_index"], "left")
        .fillna({"z": 0})
    )


def with_gradient(grid_df: DataFrame, x_axis: Axis, y_axis: Axis) -> DataFrame:
    """Add ``dz_dx`` and ``dz_dy`` to a dense grid using central differences, or one-sided differences at the edges."""
    return grid_df.withColumns(
        {
            "dz_dx": _finite_difference("x_index", "y_index", x_axis.step),
            "dz_dy": _finite_difference("y_index", "x_index", y_axis.step),
        }
    )


def _finite_difference(order_col: str, partition_col: str, step: float) -> Column:
    window = Window.partitionBy(partition_col).orderBy(order_col)
    prev_z = lag("z").over(window)
    next_z = lead("z").over(window)
    num_steps = prev_z.isNotNull().cast("int") + next_z.isNotNull().cast("int")
    return try_divide(coalesce(next_z, "z") - coalesce(prev_z, "z"), num_steps * step)
