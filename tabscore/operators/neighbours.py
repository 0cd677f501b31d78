"""A k-nearest-neighbour join for low-dimensional points, where both sides can be of any size.

The space is partitioned into cells with similar point counts. Each query first searches its own cell to get an upper
bound on its k-th neighbour distance, then searches only the cells within that bound.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from tabscore.operators.joins import salt_skewed_keys
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import top_n_per_group
from tabscore.operators.space_cells import SpaceCells, nearest_in_memory
from tabscore.session import shard_count
from tabscore.storage import materialize

FEWEST_CELL_POINTS = 4_000
MOST_CELL_POINTS = 200_000
_SAMPLE_PER_CELL = 256
_MAX_SAMPLE_POINTS = 2_000_000


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slack: float = 0.0,
    seed: int = 42,
) -> DataFrame:
    """Join each query to its ``k`` nearest candidates by Euclidean distance, or to all if there are fewer.

    Both sides need a ``point`` column of equal-length arrays of finite doubles. Candidates also need a unique integer
    ``neighbour_id``; ties are broken by the lowest ID. The result has the query columns, the remaining candidate
    columns, ``distance`` and a 1-based ``neighbour_rank``.

    With ``slack`` 0 the result is exact. Otherwise fewer cells are searched, and the distance at each rank
    is at most ``1 + slack`` times the exact distance.
    """
    if k < 1 or slack < 0:
        raise ValueError("k must be positive and slack must not be negative")
    # Duplicate query points are searched only once, and at most k candidates at the same point can be returned.
    pruned_df = materialize(top_n_per_group(candidates, ["point"], ["neighbour_id"], k))
    cells = queries.sparkSession.sparkContext.broadcast(
        tuple(_partition_space(pruned_df, k, seed))
    )
    may_be_skewed = queries.count() > MOST_CELL_POINTS

    @arrow_udf("bigint")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(SpaceCells(*cells.value).home(_to_matrix(points)), pa.int64())

    def find_cells_within_bound(
        cell_queries: pa.Table, cell_candidates: pa.Table
    ) -> pa.Table:
        query_idx, _, distances = _search_cell(
            cell_queries,
            cell_candidates,
            np.full(cell_queries.num_rows, np.inf),
            k,
            slack,
        )
        bound = np.zeros(cell_queries.num_rows)
        np.maximum.at(bound, query_idx, distances)
        bound[np.bincount(query_idx, minlength=cell_queries.num_rows) < k] = np.inf
        query_idx, cell_ids = SpaceCells(*cells.value).within(
            _to_matrix(cell_queries["point"]), bound / (1 + slack)
        )
        return pa.table(
            {
                "point": cell_queries["point"].take(query_idx),
                "bound": bound[query_idx],
                "cell": cell_ids,
            }
        )

    def find_nearest_in_cell(
        cell_queries: pa.Table, cell_candidates: pa.Table
    ) -> pa.Table:
        query_idx, match_idx, distances = _search_cell(
            cell_queries, cell_candidates, cell_queries["bound"].to_numpy(), k, slack
        )
        match_columns = {
            name: cell_candidates[name].take(match_idx) for name in candidate_columns
        }
        return pa.table(
            match_columns
            | {"point": cell_queries["point"].take(query_idx), "distance": distances}
        )

    candidate_columns = candidates.columns
    indexed_df = pruned_df.withColumn("cell", assign_cell("point"))
    query_df = (
        queries.select("point").distinct().withColumn("cell", assign_cell("point"))
    )
    probes_df = _cogroup_by_cell(
        query_df, indexed_df.select("point", "neighbour_id", "cell"), may_be_skewed
    ).applyInArrow(
        find_cells_within_bound, "point array<double>, bound double, cell bigint"
    )
    match_schema = StructType(
        [*candidates.schema.toNullable(), StructField("distance", DoubleType())]
    )
    matches_df = _cogroup_by_cell(probes_df, indexed_df, may_be_skewed).applyInArrow(
        find_nearest_in_cell, match_schema
    )
    nearest_df = top_n_per_group(
        matches_df, ["point"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )
    return Lookup.store(nearest_df).join(queries, ["point"], "inner")


def _cogroup_by_cell(
    query_df: DataFrame, candidate_df: DataFrame, may_be_skewed: bool
) -> PandasCogroupedOps:
    """Cogroup queries and candidates by cell. Cells balance only the candidates, so skewed queries may need salting."""
    keys = ["cell", "_slice"] if may_be_skewed else ["cell"]
    if may_be_skewed:
        query_df, candidate_df = salt_skewed_keys(
            materialize(query_df), candidate_df, ["cell"], "point", MOST_CELL_POINTS
        )
    return query_df.groupBy(*keys).cogroup(
        candidate_df.toDF(*candidate_df.columns).groupBy(*keys)
    )


def _partition_space(candidates: DataFrame, k: int, seed: int) -> SpaceCells:
    """Choose cell boundaries from a bounded sample.

    With nonzero slack the boundaries affect the result, so the cell count and sample derive only from the candidates.
    """
    num_candidates = candidates.count()
    num_cells = shard_count(num_candidates, FEWEST_CELL_POINTS, MOST_CELL_POINTS)
    if num_cells == 1:
        return SpaceCells.around(np.empty((0, 0)), most=1, fewest=k)
    sample_size = min(num_cells * max(_SAMPLE_PER_CELL, 4 * k), _MAX_SAMPLE_POINTS)
    sample_df = candidates.where(
        pmod(xxhash64(lit(seed), "neighbour_id"), lit(num_candidates)) < sample_size
    )
    sample = _to_matrix(
        sample_df.select("neighbour_id", "point")
        .toArrow()
        .sort_by("neighbour_id")["point"]
    )
    return SpaceCells.around(sample, most=int(1.4 * len(sample) / num_cells), fewest=k)


def _search_cell(
    cell_queries: pa.Table,
    cell_candidates: pa.Table,
    bound: np.ndarray,
    k: int,
    slack: float,
):
    points = _to_matrix(cell_candidates["point"])
    ids = cell_candidates["neighbour_id"].to_numpy()
    return nearest_in_memory(
        _to_matrix(cell_queries["point"]), bound, points, ids, k, slack
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return (
        array.flatten().to_numpy().reshape(len(array), -1)
        if len(array)
        else np.empty((0, 0))
    )
