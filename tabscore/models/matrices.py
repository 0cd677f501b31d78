"""Numeric columns as NumPy matrices inside tasks, with the tasks' results combined in a tree.

RDDs are used here because an iterative fit makes many passes over the same cached matrices, and
would otherwise plan a query and convert every row again for each pass.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, get

from tabscore.functions.literals import nested_literal, sql_name

Sums = dict[Any, np.ndarray]
MAX_LITERAL_VALUES = 10_000
_RESULTS_PER_MERGE = 64
_GC_FREEZE_THRESHOLD = 10_000


def aggregate_matrices(
    rows: DataFrame,
    summarise: Callable[[np.ndarray], dict],
    merge: Callable[[Any, Any], Any],
) -> dict:
    """Summarise every batch of rows as a dict, and ``merge`` the values that batches have under one key."""

    def combine(left: dict, right: dict) -> dict:
        return _merge_dicts(left, right, merge)

    return _tree_aggregate(
        _summarise_partitions(
            rows, lambda batches: reduce(combine, map(summarise, batches), {})
        ),
        combine,
    )


def apply_matrix_udf(
    compute: Callable[[np.ndarray], pa.Array], inputs: list[Column], data_type: str
) -> Column:
    """A column that ``compute`` makes from batches of ``inputs``, one element per matrix row."""

    @arrow_udf(data_type)
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return compute(_as_matrix(columns))

    return apply_to_batch(*inputs)


def element_of(values: list[float], place: Column) -> Column:
    """The value at a place from 0, or null for a null. Many values are broadcast instead of written into the plan."""
    if len(values) <= MAX_LITERAL_VALUES:
        return get(nested_literal(values, "array<double>"), place)
    shared = SparkSession.active().sparkContext.broadcast(
        pa.array(values, pa.float64())
    )

    @arrow_udf("double")
    def look_up(places: pa.Array) -> pa.Array:
        return shared.value.take(places)

    return look_up(place)


def freeze_long_lived_objects() -> None:
    """A worker collects garbage after each task. Going through all imported modules would take longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


class MatrixBlocks:
    """Rows dealt evenly into ``count`` cached matrices, for use in a ``with`` statement.

    A block that is lost with its executor is rebuilt, with the same rows, from the DataFrame. Given a ``key``, its hash
    decides on a row's block, which then does not depend on how the rows were partitioned before.
    """

    def __init__(self, rows: DataFrame, count: int, *key: Column):
        self.count = count
        self._blocks = _summarise_partitions(
            rows.repartition(count, *key), _to_sorted_matrix
        )

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exception: object) -> None:
        self._blocks.unpersist()

    def sum(self, measure: Callable[[np.ndarray], Sums]) -> Sums:
        """Add up, key by key, what ``measure`` gives for each block."""
        return self.sum_in_lanes(lambda block, lane: measure(block), 1)

    def sum_in_lanes(
        self, measure: Callable[[np.ndarray, int], Sums], lanes: int
    ) -> Sums:
        """Like ``sum``, with every block visited once per lane, so that few blocks can keep many cores busy."""
        count = self.count

        def visit(task: int, blocks: Iterator[np.ndarray]) -> Iterator[Sums]:
            freeze_long_lived_objects()
            return (measure(block, task // count) for block in blocks if len(block))

        visits = (
            self._blocks
            if lanes == 1
            else self._blocks.context.union([self._blocks] * lanes)
        )
        return _tree_aggregate(
            visits.mapPartitionsWithIndex(visit),
            lambda left, right: _merge_dicts(left, right, np.add),
        )


def _summarise_partitions(
    rows: DataFrame, summarise: Callable[[Iterator[np.ndarray]], Any]
) -> RDD:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = summarise(
            _as_matrix(batch.columns) for batch in batches if batch.num_rows
        )
        yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    doubles = rows.selectExpr(*[f"double({sql_name(name)})" for name in rows.columns])
    return doubles.mapInArrow(run, "summary binary").rdd.map(
        lambda row: pickle.loads(row.summary)
    )


def _as_matrix(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def _to_sorted_matrix(batches: Iterator[np.ndarray]) -> np.ndarray:
    """All batches in sorted order, because the order in which shuffled rows arrive varies from run to run."""
    matrix = np.concatenate(list(batches) or [np.empty((0, 1))])
    return matrix[np.lexsort(matrix.T[::-1])]


def _merge_dicts(left: dict, right: dict, merge: Callable[[Any, Any], Any]) -> dict:
    return left | {
        key: merge(left[key], value) if key in left else value
        for key, value in right.items()
    }


def _tree_aggregate(results: RDD, combine: Callable[[dict, dict], dict]) -> dict:
    if not results.getNumPartitions():
        return {}
    depth = max(math.ceil(math.log(results.getNumPartitions(), _RESULTS_PER_MERGE)), 1)
    return results.treeAggregate({}, combine, combine, depth)
