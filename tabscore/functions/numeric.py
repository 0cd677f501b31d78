"""Scalar numeric functions. All return null for null input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, exp, greatest, least, lit, sqrt, when

COMPARISON_PLACES = 9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to a range. Unlike ``greatest``, this preserves nulls instead of returning the bound."""
    clamped = value if low is None else greatest(value, lit(float(low)))
    clamped = clamped if high is None else least(clamped, lit(float(high)))
    return when(value.isNotNull(), clamped)


def round_for_ranking(score: Column) -> Column:
    """Round a score for ranking, so that ties do not depend on floating-point summation order."""
    return bround(score, COMPARISON_PLACES)


def sigmoid(value: Column) -> Column:
    """Compute the logistic function, 1 / (1 + exp(-value))."""
    return 1.0 / (1.0 + exp(-value))


def threshold_class(probability: Column, threshold: float = 0.5) -> Column:
    """Return class 1 if the probability is at least ``threshold``, otherwise class 0."""
    return (probability >= threshold).cast("int")


def safe_sqrt(value: Column) -> Column:
    """Return the square root, or null instead of NaN for a negative value."""
    return when(value >= 0, sqrt(value))
