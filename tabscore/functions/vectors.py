"""Geometry of ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    aggregate,
    degrees,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from tabscore.functions.numeric import clamp, finite


def is_complete(vector: Column, length: int | None = None) -> Column:
    """Return whether all elements are non-null and finite, and the vector has the expected ``length``, if given."""
    all_finite = forall(vector, lambda x: finite(x).isNotNull())
    return all_finite if length is None else (size(vector) == length) & all_finite


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the vectors differ in dimension."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance, or null if the vectors differ in dimension."""
    return norm(zip_with(left, right, lambda a, b: a - b))


def angle(left: Column, right: Column) -> Column:
    """Return the angle between two vectors in degrees, or null if either is a zero vector."""
    return angle_from_products(dot(left, right), dot(left, left), dot(right, right))


def angle_from_products(
    dot_product: Column, left_norm_sq: Column, right_norm_sq: Column
) -> Column:
    """Return the angle in degrees from a dot product and both squared norms, or null if either norm is zero."""
    cosine = try_divide(dot_product, sqrt(left_norm_sq) * sqrt(right_norm_sq))
    return degrees(acos(clamp(cosine, -1, 1)))


def planar_length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the 2D vector ``(dx, dy)``."""
    return sqrt(dx * dx + dy * dy)
