"""Single-pass means and covariances, the sufficient statistics for least squares, ridge regression and PCA."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabscore.models.matrices import aggregate_matrices

# A direction with less than this fraction of the largest variance is treated as rounding error.
NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Column statistics. ``scatter`` sums mean-centred products to avoid the catastrophic cancellation of raw sums."""

    columns: list[str]
    rows: float
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance, exactly 0 for constant columns."""
        non_constant = self.low < self.high
        return self.scatter / self.rows * np.outer(non_constant, non_constant)


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute moments over all rows, treating nulls as 0. ``weight`` names an optional frequency weight column."""
    return combine_moments(moments_by_group(df, columns, lit(0), weight).values())


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column, weight: str | None = None
) -> dict[int, Moments]:
    """Compute moments for each of a small number of integer-keyed groups, such as cross-validation folds."""
    weight_col = col(weight) if weight else lit(1)
    numeric_df = df.select(
        group_col.cast("int").alias("_group"), weight_col.alias("_copies"), *columns
    ).fillna(0)
    stats_by_group = aggregate_matrices(numeric_df, _batch_moments, _merge_moments)
    return {
        group_id: Moments(list(columns), *stats_by_group[group_id])
        for group_id in sorted(stats_by_group)
    }


def combine_moments(group_moments: Iterable[Moments]) -> Moments:
    """Merge per-group moments into overall moments."""
    group_moments = list(group_moments)
    if not group_moments:
        raise ValueError("there are no rows to fit on")
    return Moments(
        group_moments[0].columns,
        *reduce(_merge_moments, (astuple(moments)[1:] for moments in group_moments))
    )


def _batch_moments(batch: np.ndarray) -> dict[int, tuple]:
    stats_by_group = {}
    for group_id in np.unique(batch[:, 0]):
        group_rows = batch[batch[:, 0] == group_id]
        weights = group_rows[:, 1]
        values = group_rows[:, 2:]
        mean = np.average(values, axis=0, weights=weights)
        centred = values - mean
        stats_by_group[int(group_id)] = (
            weights.sum(),
            mean,
            (centred.T * weights) @ centred,
            values.min(0),
            values.max(0),
        )
    return stats_by_group


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    left_count, left_mean, left_scatter, left_min, left_max = left
    right_count, right_mean, right_scatter, right_min, right_max = right
    count = left_count + right_count
    delta = right_mean - left_mean
    scatter = (
        left_scatter
        + right_scatter
        + np.outer(delta, delta) * (left_count * right_count / count)
    )
    mean = left_mean + delta * (right_count / count)
    return (
        count,
        mean,
        scatter,
        np.minimum(left_min, right_min),
        np.maximum(left_max, right_max),
    )
