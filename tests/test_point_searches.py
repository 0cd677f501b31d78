"""Compare k-NN, box and closest-pair searches with brute force on clustered, gridded and duplicate points."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabscore.operators import neighbours, spatial
from tabscore.operators.neighbours import nearest_neighbours
from tabscore.operators.spatial import box_join, closest_pairs
from tests.comparison import assert_rows


def edge_case_points(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random points with duplicates (about a third), a coarse grid, a tight cluster, an edge and outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, dimensions))
    category = rng.integers(12, size=count)
    points[category < 4] = 0.5
    points[(category == 4) | (category == 5)] = points[
        (category == 4) | (category == 5)
    ].round()
    points[category == 6] *= 1e-6
    points[category == 7, 0] = 3.0
    points[:3] *= 1000
    return points


def search(table, queries: np.ndarray, points: np.ndarray, k: int, slack: float = 0.0):
    queries_df = table(
        "query int, point array<double>", list(enumerate(queries.tolist()))
    )
    candidates_df = table(
        "neighbour_id bigint, point array<double>", list(enumerate(points.tolist()))
    )
    return nearest_neighbours(queries_df, candidates_df, k, slack).select(
        "query", "neighbour_rank", "neighbour_id", "distance"
    )


def brute_force_knn(queries: np.ndarray, points: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id, query in enumerate(queries):
        distances = np.sqrt(((points - query) ** 2).sum(axis=1))
        nearest_ids = np.argsort(distances, kind="stable")[:k]
        results += [
            (query_id, rank, int(point_id), float(distances[point_id]))
            for rank, point_id in enumerate(nearest_ids, start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("dimensions", "cell_points"), [(2, 100), (5, 700), (2, 1_000_000)]
)
def test_nearest_neighbours_are_exact(table, monkeypatch, dimensions, cell_points):
    monkeypatch.setattr(neighbours, "MOST_CELL_POINTS", cell_points)
    queries = edge_case_points(400, dimensions, 1)
    points = edge_case_points(6000, dimensions, 2)
    assert_rows(search(table, queries, points, 7), brute_force_knn(queries, points, 7))


def test_nearest_neighbours_with_queries_skewed_to_one_cell(table, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_CELL_POINTS", 50)
    queries = 40 + np.random.default_rng(3).normal(size=(400, 2))
    points = edge_case_points(1000, 2, 4)
    assert_rows(search(table, queries, points, 3), brute_force_knn(queries, points, 3))


def test_slack_bounds_distance_error_and_keeps_recall_high(table, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_CELL_POINTS", 300)
    queries = np.random.default_rng(3).normal(size=(300, 5))
    points = edge_case_points(8000, 5, 4)
    approx_distances = np.array(
        sorted(search(table, queries, points, 7, slack=0.25).collect())
    )[:, 3].reshape(-1, 7)
    exact_distances = np.array(brute_force_knn(queries, points, 7))[:, 3].reshape(-1, 7)
    assert (approx_distances <= 1.25 * exact_distances + 1e-12).all()
    assert (approx_distances <= exact_distances[:, -1:]).mean() > 0.97


@pytest.mark.parametrize(("query_count", "point_count"), [(5, 3), (5, 0), (0, 5)])
def test_nearest_neighbours_with_fewer_than_k_points(table, query_count, point_count):
    queries = edge_case_points(query_count, 2, 5)
    points = edge_case_points(point_count, 2, 6)
    assert_rows(search(table, queries, points, 7), brute_force_knn(queries, points, 7))


@pytest.mark.parametrize("half_width", [0.0, 0.08, 1.0])
def test_box_join_finds_every_pair_once(table, monkeypatch, half_width):
    monkeypatch.setattr(spatial, "POINTS_PER_SLICE", 16)
    probes = edge_case_points(120, 2, 7).tolist()
    points = edge_case_points(300, 2, 8).tolist()
    schema = "key int, x double, y double"
    input_dfs = [
        table(schema, [(key, *coords) for key, coords in enumerate(side)])
        for side in (probes, points)
    ]
    expected = [
        (probe_key, point_key, math.dist(probe, point))
        for probe_key, probe in enumerate(probes)
        for point_key, point in enumerate(points)
        if abs(probe[0] - point[0]) <= half_width
        and abs(probe[1] - point[1]) <= half_width
    ]
    assert_rows(box_join(*input_dfs, lit(half_width)), expected)


def test_closest_pairs(table, monkeypatch):
    monkeypatch.setattr(spatial, "POINTS_PER_SLICE", 16)
    rng = np.random.default_rng(9)
    groups = {
        "scattered": rng.normal(size=(400, 2)).tolist(),
        "repeated": edge_case_points(200, 2, 10).tolist(),
        "lattice": rng.permutation(
            [(x, y) for x in range(12) for y in range(12)]
        ).tolist(),
        "upright": [(2.0, y) for y in rng.normal(size=100)],
        "twins": [(1.0, 1.0)] * 2,
        "far": [(-170.0, -80.0), (170.0, 80.0)],
        "alone": [(0.0, 0.0)],
        None: [(0.0, 0.0), (0.0, 1.0)],
    }
    rows = [
        (name, key, *coords)
        for name, points in groups.items()
        for key, coords in enumerate(points)
    ]
    expected = []
    for name, points in groups.items():
        if name and len(points) > 1:
            pairs = combinations(range(len(points)), 2)
            distance, *pair = min(
                (math.dist(points[a], points[b]), a, b) for a, b in pairs
            )
            expected.append((name, *pair, distance))
    assert_rows(
        closest_pairs(table("g string, key int, x double, y double", rows), "g"),
        expected,
    )


def test_approximate_neighbours_do_not_depend_on_cores_or_partitioning(
    spark, monkeypatch
):
    points_df = spark.range(6000).selectExpr(
        "id", "transform(sequence(1, 5), axis -> hash(id, axis) / 1e9) as point"
    )
    monkeypatch.setattr(neighbours, "FEWEST_CELL_POINTS", 700)

    def collect_neighbours(cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        candidates_df = (
            points_df.filter("id >= 300")
            .withColumnRenamed("id", "neighbour_id")
            .repartition(cores)
        )
        return neighbours.nearest_neighbours(
            points_df.filter("id < 300"), candidates_df, 7, slack=2.0
        ).collect()

    assert_rows(collect_neighbours(2), collect_neighbours(7), tolerance=0)
