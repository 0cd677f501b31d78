"""Spatial joins on 2D points. Points have coordinates ``x`` and ``y`` and a unique, orderable ``key``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabscore.functions.vectors import planar_length
from tabscore.operators.joins import salt_skewed_keys
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import top_n_per_group
from tabscore.storage import materialize

POINTS_PER_SLICE = 1024
_CELL_COLUMNS = ("_cell_x", "_cell_y")
# Cells are slightly wider than the search distance, so rounding cannot put matching points two cells apart.
_CELL_SLACK = 1.001
_MIN_CELL_WIDTH = 1e-9
_MAX_CELL_INDEX = 2.0**60


def box_join(
    probes: DataFrame, points: DataFrame, half_width: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Join each probe to the points of its group within a square bounding box centred on it, edges included.

    Returns the ``by`` columns, ``key`` (the probe), ``other_key`` (the point) and their Euclidean ``distance``.
    ``half_width`` must be the same on both sides of the join within a group.

    Points are bucketed into grid cells of about that width and each probe checks nine cells, so the cost scales with
    the output size. Skewed cells are salted to spread them across tasks. ``points`` is scanned
    twice, so it should be materialized if it is expensive to compute.
    """
    targets = _assign_grid_cells(points, half_width, by).select(
        *by,
        *_CELL_COLUMNS,
        *[col(name).alias(f"other_{name}") for name in ("key", "x", "y")],
    )
    probe_cells = _assign_grid_cells(probes, half_width, by)
    for column in _CELL_COLUMNS:
        probe_cells = probe_cells.withColumn(
            column, explode(expr(f"array({column} - 1, {column}, {column} + 1)"))
        )
    targets, probe_cells = salt_skewed_keys(
        targets, probe_cells, [*by, *_CELL_COLUMNS], "other_key", POINTS_PER_SLICE
    )

    dx = col("other_x") - col("x")
    dy = col("other_y") - col("y")
    return (
        probe_cells.join(targets, [*by, *_CELL_COLUMNS, "_slice"])
        .filter((F.abs(dx) <= col("_reach")) & (F.abs(dy) <= col("_reach")))
        .select(*by, "key", "other_key", planar_length(dx, dy).alias("distance"))
    )


def closest_pairs(points: DataFrame, group: str) -> DataFrame:
    """Return the closest pair of points per non-null group, with ``key`` < ``other_key``; ties go to the lowest keys.

    Pairing a group's n points consecutively in random order gives about n pairs, and in expectation only about n other
    pairs are closer than the closest of those (Rabin, "Probabilistic algorithms", 1976). A box join of that width
    therefore finds the exact result with linear work, however large or dense the group is.
    """
    valid_df = points.dropna(subset=[group, "x", "y"])
    # Among points with identical coordinates, only the two lowest keys can appear in the result.
    pruned = materialize(
        top_n_per_group(
            valid_df.select(group, "key", "x", "y"), [group, "x", "y"], ["key"], 2
        )
    )

    buckets = Lookup.store(
        pruned.groupBy(group).agg(ceil(count("*") / POINTS_PER_SLICE).alias("_chains"))
    )
    key_hash = xxhash64("key")
    window = Window.partitionBy(group, pmod(key_hash, col("_chains"))).orderBy(key_hash)
    distance = planar_length(
        col("x") - lag("x").over(window), col("y") - lag("y").over(window)
    )
    distances = (
        buckets.join(pruned, [group], "inner")
        .select(group, distance.alias("_link"))
        .filter("_link is not null")
    )
    bounds = Lookup.store(
        distances.groupBy(group).agg((F.min("_link") * _CELL_SLACK).alias("_bound"))
    )

    with_bounds = bounds.join(pruned, [group], "inner")
    pairs = box_join(with_bounds, with_bounds, col("_bound"), [group]).filter(
        "key < other_key"
    )
    closest = pairs.groupBy(group).agg(
        F.min(struct("distance", "key", "other_key")).alias("pair")
    )
    return closest.select(group, "pair.key", "pair.other_key", "pair.distance")


def _assign_grid_cells(
    points: DataFrame, half_width: Column, by: Sequence[str]
) -> DataFrame:
    width = greatest(half_width * _CELL_SLACK, lit(_MIN_CELL_WIDTH))
    cell_indices = [
        floor(
            greatest(
                least(col(axis) / width, lit(_MAX_CELL_INDEX)), lit(-_MAX_CELL_INDEX)
            )
        ).alias(name)
        for axis, name in zip("xy", _CELL_COLUMNS)
    ]
    valid_df = points.filter("x is not null and y is not null")
    return valid_df.select(
        *by, "key", "x", "y", half_width.alias("_reach"), *cell_indices
    )
