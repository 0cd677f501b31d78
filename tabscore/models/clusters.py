"""K-means clustering with multiple restarts. Small tables use MLlib; on large ones, restarts share each data pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, xxhash64

from tabscore.functions.literals import sql_name
from tabscore.models.lloyd import fit_centres
from tabscore.models.matrices import MatrixBlocks, apply_matrix_udf
from tabscore.models.validation import SEED
from tabscore.session import (
    run_concurrently,
    repartition_deterministically,
    shard_count,
)
from tabscore.storage import materialize

# A run converges only when the sum of squared centre shifts falls below this fraction of the mean column variance.
TOLERANCE = 1e-4
_UNLIMITED = 2**31 - 1
_MOST_MLLIB_ROWS = 50_000
_BLOCK_ROWS = 45_000, 250_000


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Centres are indexed from 0 by mean coordinate, so higher ids mean higher values."""

    columns: list[str]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        count: int,
        starts: int = 10,
        seed: int = SEED,
    ) -> Self:
        """Fit k-means and keep the restart with the lowest sum of squared distances. Columns must not contain nulls."""
        names = [sql_name(name) for name in columns]
        row_count, *variances = rows.selectExpr(
            "count(*)", *[f"var_pop({name})" for name in names]
        ).first()
        if not row_count or not columns:
            return cls(list(columns), [[0.0] * len(columns)])
        weighted_points = rows.groupBy(array(*names).alias("point")).count()
        tolerance = float(np.sqrt(TOLERANCE * np.mean(variances) / count))
        if row_count <= _MOST_MLLIB_ROWS:
            centres = _fit_best_mllib_centres(
                weighted_points, count, starts, tolerance, seed
            )
        else:
            coordinates = {f"_{i}": col("point")[i] for i in range(len(names))}
            points = weighted_points.withColumns(coordinates).select(
                *coordinates, "count"
            )
            with MatrixBlocks(
                points, shard_count(row_count, *_BLOCK_ROWS), xxhash64(*coordinates)
            ) as blocks:
                centres = fit_centres(blocks, count, starts, tolerance, seed)
        return cls._numbered(columns, centres.tolist())._filled(rows, count)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the Euclidean ``distance`` to its centre."""
        if not self.columns:
            return rows.withColumns({"cluster": lit(0), "distance": lit(0.0)})
        centres = np.array(self.centres)

        def find_nearest(batch: np.ndarray) -> pa.Array:
            distances = np.stack(
                [np.linalg.norm(batch - centre, axis=1) for centre in centres]
            )
            fields = [
                pa.array(distances.argmin(axis=0), pa.int32()),
                pa.array(distances.min(axis=0)),
            ]
            return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

        inputs = [expr(sql_name(name)) for name in self.columns]
        assigned = rows.withColumn(
            "_nearest",
            apply_matrix_udf(find_nearest, inputs, "cluster int, distance double"),
        )
        return assigned.select("*", "_nearest.*").drop("_nearest")

    @classmethod
    def _numbered(cls, columns: Sequence[str], centres: list[list[float]]) -> Self:
        return cls(
            list(columns), sorted(centres, key=lambda centre: (sum(centre), centre))
        )

    def _filled(self, rows: DataFrame, count: int) -> Self:
        """Reseed missing or empty clusters, which heavily duplicated data can cause, with the farthest points."""
        clusters, point = self, array(*map(sql_name, self.columns)).alias("point")
        while True:
            by_cluster = clusters.transform(rows).groupBy("cluster")
            farthest = dict(by_cluster.agg(F.max(struct("distance", point))).collect())
            active_centres = [clusters.centres[cluster_id] for cluster_id in farthest]
            distance, outlier = max(farthest.values())
            if len(active_centres) == count or distance == 0:
                return self._numbered(self.columns, active_centres)
            clusters = self._numbered(self.columns, [*active_centres, outlier])


def _fit_best_mllib_centres(
    weighted_df: DataFrame, count: int, starts: int, tolerance: float, seed: int
) -> np.ndarray:
    repartitioned_df = repartition_deterministically(weighted_df, 1, "point")
    points = materialize(
        repartitioned_df.select(array_to_vector("point").alias("features"), "count")
    )
    # MLlib's block solver fails when there are fewer distinct rows than clusters.
    options = {
        "k": count,
        "maxIter": _UNLIMITED,
        "tol": tolerance,
        "solver": "row",
        "weightCol": "count",
    }
    estimators = [KMeans(seed=seed + restart, **options) for restart in range(starts)]
    points.persist()
    try:
        models = run_concurrently(
            points.sparkSession,
            *[partial(estimator.fit, points) for estimator in estimators],
        )
    finally:
        points.unpersist()
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )
