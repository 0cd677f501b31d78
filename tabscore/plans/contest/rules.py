"""Contest scoring rules as column expressions. Scores are percentages, and lower is better."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, lit, when

from tabscore.functions.numeric import clamp, finite

BASELINE = 25.0
DEADLINE = datetime(2025, 3, 15, tzinfo=UTC)

# Inclusive upper score bounds for tiers 1 to 6, and letter grades for tiers 1 to 7.
TIER_LIMITS = (10, 15, 20, 25, 30, 35)
GRADES = ("A+", "A", "B+", "B", "C+", "C", "F")

# Score multiplier for each penalty flag, and the range of plausible salaries.
PENALTIES = {
    "has_negative": 1.1,
    "has_extreme": 1.05,
    "is_constant": 1.2,
    "is_late": 1.15,
}
LOWEST_PLAUSIBLE = 1_000
HIGHEST_PLAUSIBLE = 1_000_000


def validate_baseline(baseline: float) -> float:
    if not baseline > 0:
        raise ValueError(f"the baseline must be positive, not {baseline}")
    return float(baseline)


def tier(score: Column) -> Column:
    """Map a score to a tier from 1 to 7. Null scores map to the last tier."""
    tier_cases = [
        when(score <= limit, tier_number)
        for tier_number, limit in enumerate(TIER_LIMITS, start=1)
    ]
    return coalesce(*tier_cases, lit(len(GRADES)))


def grade(tier_number: Column) -> Column:
    return element_at(lit(list(GRADES)), tier_number)


def inverse_score(score: Column, max_points: float = 100.0) -> Column:
    """Convert a score to points, where higher is better."""
    return clamp(max_points - score, low=0)


def penalty_flags(predicted: Column) -> list[Column]:
    """Build aggregate expressions that flag penalties on an entrant's finite predictions. Flags are never null."""
    min_prediction = F.min(finite(predicted))
    max_prediction = F.max(finite(predicted))
    flags = {
        "has_negative": min_prediction < 0,
        "has_extreme": (min_prediction < LOWEST_PLAUSIBLE)
        | (max_prediction > HIGHEST_PLAUSIBLE),
        "is_constant": min_prediction == max_prediction,
    }
    return [coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()]


def penalty_factor() -> Column:
    """Return the product of the penalty multipliers whose flag columns are true."""
    return math.prod(
        when(col(flag), factor).otherwise(1.0) for flag, factor in PENALTIES.items()
    )
