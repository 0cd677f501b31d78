"""Principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tabscore.features.impute import MedianImputer
from tabscore.functions.rowwise import weighted_sum
from tabscore.models.moments import NEGLIGIBLE_VARIANCE, compute_moments


@dataclass(frozen=True)
class PrincipalComponents:
    """Projects median-imputed, centred (but unscaled) columns onto their top principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Columns that are all null in
    training are excluded; components beyond the number of remaining columns are empty and project to 0.
    """

    imputer: MedianImputer
    means: dict[str, float]
    directions: list[dict[str, float]]
    deviations: list[float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        count: int,
        weight: str | None = None,
        row_count: int | None = None,
    ) -> Self:
        imputer = MedianImputer.fit(rows, columns, weight, row_count)
        means = {}
        components = [{}] * count
        stddevs = [0.0] * count
        if imputer.columns:
            moments = compute_moments(imputer.transform(rows), imputer.columns, weight)
            means = dict(zip(imputer.columns, moments.mean.tolist()))
            variances, eigenvectors = np.linalg.eigh(moments.covariance)
            for i, variance, eigenvector in zip(
                range(count), variances[::-1], eigenvectors.T[::-1]
            ):
                largest_loading = eigenvector[np.argmax(np.abs(eigenvector).round(12))]
                components[i] = dict(
                    zip(
                        imputer.columns,
                        (eigenvector * np.sign(largest_loading)).tolist(),
                    )
                )
                stddevs[i] = (
                    float(np.sqrt(variance))
                    if variance > NEGLIGIBLE_VARIANCE * variances[-1]
                    else 0.0
                )
        return cls(imputer, means, components, stddevs)

    def transform(
        self, rows: DataFrame, prefix: str, standardise: bool = False
    ) -> DataFrame:
        """Add ``PREFIX1``, ``PREFIX2``, ... If standardised, each has unit training variance, or is 0 if constant."""
        loadings = self._loadings(prefix, standardise)
        projections = {
            name: weighted_sum(loadings[name], self.means) for name in loadings
        }
        return self.imputer.transform(rows).withColumns(projections)

    def of_blank_row(self, prefix: str, standardise: bool = False) -> dict[str, float]:
        """Return the component scores that ``transform`` produces for an all-null row."""
        centred_medians = {
            column: median - self.means[column]
            for column, median in self.imputer.medians.items()
        }
        return {
            name: float(
                sum(
                    loading * centred_medians[column]
                    for column, loading in loadings.items()
                )
            )
            for name, loadings in self._loadings(prefix, standardise).items()
        }

    def _loadings(self, prefix: str, standardise: bool) -> dict[str, dict[str, float]]:
        scales = [
            (1 / stddev if stddev else 0.0) if standardise else 1.0
            for stddev in self.deviations
        ]
        return {
            f"{prefix}{i}": {
                column: loading * scale
                for column, loading in component.items()
                if scale
            }
            for i, (component, scale) in enumerate(
                zip(self.directions, scales), start=1
            )
        }
