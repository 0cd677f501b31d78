"""Descent time of a bead sliding from rest down each uploaded curve.

The speed at each point follows from the energy gained, so segments can be computed independently. Each curve has a
fixed number of points and is processed within a single row.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan2,
    col,
    element_at,
    exists,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tabscore.functions.arrays import bind
from tabscore.functions.numeric import round_for_ranking, safe_sqrt
from tabscore.functions.vectors import planar_length
from tabscore.operators.ordering import rank_rows
from tabscore.sources.uploads import (
    get_curve_files,
    parse_curve_points,
    get_latest_files,
)
from tabscore.storage import materialize

# Exercise parameters: gravity, required endpoints, and the squared-speed threshold and penalty time for a stuck bead.
GRAVITY = 9.81
START_X, START_Y, END_Y = 0.0, 1.0, 0.0
MIN_SQUARED_SPEED = 0.001
STUCK_TIME = 100_000.0


def segments(uploads_df: DataFrame, friction: float = 0.0) -> DataFrame:
    """Return one row per pair of consecutive points in each well-formed curve, with its geometry and travel time."""
    segment_array = bind(
        parse_curve_points(col("body")),
        lambda points: _build_segments(points, friction),
    )
    segments_df = get_curve_files(uploads_df).select(
        "upload_id", posexplode(segment_array).alias("place", "leg")
    )
    raw_angle = atan2(-col("leg.dy"), col("leg.dx"))
    angle = (
        when(col("leg.length") == 0, 0.0)
        .when(raw_angle <= -math.pi, math.pi)
        .otherwise(raw_angle)
    )
    return segments_df.select(
        "upload_id",
        (col("place") + 1).alias("segment_no"),
        "leg.dx",
        "leg.dy",
        "leg.length",
        angle.alias("angle"),
        "leg.travel_time",
    )


def ranking(uploads_df: DataFrame, friction: float = 0.0) -> DataFrame:
    """Rank the results of ``evaluate_latest_curves`` by descent time, fastest first."""
    evaluated_df = materialize(
        evaluate_latest_curves(uploads_df, friction).drop("uploaded_at")
    )
    rank = when(isnotnull("descent_time"), col("rank").cast("int"))
    return rank_rows(evaluated_df, round_for_ranking(col("descent_time"))).select(
        *evaluated_df.columns, rank.alias("rank")
    )


def evaluate_latest_curves(uploads_df: DataFrame, friction: float = 0.0) -> DataFrame:
    """Return the ``status`` and ``descent_time`` of each student's latest curve.

    The status is ``malformed``, ``wrong_ends``, ``stuck`` or ``ok``. Only the last two have a descent time.
    """
    curves_df = get_curve_files(uploads_df).withColumn(
        "points", parse_curve_points(col("body"))
    )
    points = col("points")
    first_point = element_at(points, 1)
    last_point = element_at(points, -1)
    is_stuck = exists(
        _drop_first_point(points),
        lambda point: _squared_speed(point, friction) <= MIN_SQUARED_SPEED,
    )
    status = (
        when(points.isNull(), "malformed")
        .when(
            (first_point["x"] != START_X)
            | (first_point["y"] != START_Y)
            | (last_point["y"] != END_Y),
            "wrong_ends",
        )
        .when(is_stuck, "stuck")
        .otherwise("ok")
    )
    total_time = aggregate(
        _build_segments(points, friction),
        lit(0.0),
        lambda acc, segment: acc + segment["travel_time"],
    )
    descent_time = when(status == "ok", total_time).when(status == "stuck", STUCK_TIME)
    # Evaluate all curves before deduplicating, so the shuffle moves a few scalars instead of the file contents.
    evaluated_df = curves_df.select(
        "student_id",
        "upload_id",
        "uploaded_at",
        status.alias("status"),
        descent_time.alias("descent_time"),
    )
    return get_latest_files(evaluated_df, "student_id")


def _build_segments(points: Column, friction: float) -> Column:
    def build_segment(end: Column, index: Column) -> Column:
        start = points[index]
        dx = end["x"] - start["x"]
        dy = end["y"] - start["y"]
        mean_speed = (
            safe_sqrt(_squared_speed(start, friction))
            + safe_sqrt(_squared_speed(end, friction))
        ) / 2
        length = planar_length(dx, dy)
        travel_time = try_divide(length, mean_speed)
        return struct(
            dx.alias("dx"),
            dy.alias("dy"),
            length.alias("length"),
            travel_time.alias("travel_time"),
        )

    return transform(_drop_first_point(points), build_segment)


def _drop_first_point(points: Column) -> Column:
    return F.slice(points, 2, size(points))


def _squared_speed(point: Column, friction: float) -> Column:
    """Return the squared speed at ``point``.

    On straight segments, the energy lost to sliding friction is proportional to the horizontal distance covered.
    """
    return 2 * GRAVITY * (START_Y - point["y"] - friction * (point["x"] - START_X))
