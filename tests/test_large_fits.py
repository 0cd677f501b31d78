"""Tests for model training on large tables, using synthetic data."""

from pathlib import Path

import numpy as np
import pytest

from tabscore.models import clusters
from tabscore.plans.salary.area_features import AreaCosts
from tabscore.storage import shared_folder

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def grid(spark):
    """Return training data with low-cardinality features, so every threshold is a split candidate."""
    return spark.range(0, 6000, numPartitions=3).selectExpr(
        "id",
        "1 + pmod(hash(id, 1), 13) as a",
        "1 + pmod(hash(id, 2), 7) as b",
        "nullif(pmod(hash(id, 3), 3), 0) as c",
        "1000 * sin(a) + 40 * a * b + 90 * coalesce(c, 0) + hash(id, 4) / 1e7 as y",
    )


def test_kmeans_restarts_share_passes_over_large_table(spark, monkeypatch):
    monkeypatch.setattr(clusters.KMeans, "fit", None)
    df = spark.range(100_000).selectExpr(
        *[f"if(id % 3 = 0, 1, hash(id, {n}) / 1e9) as v{n}" for n in range(3)]
    )
    model = clusters.Clusters.fit(df, df.columns, 8, starts=3)
    means_df = (
        model.transform(df)
        .groupBy("cluster")
        .avg(*df.columns)
        .orderBy("cluster")
        .drop("cluster")
    )
    assert len(model.centres) == 8
    np.testing.assert_allclose(means_df.collect(), model.centres, atol=0.01)


def test_area_cost_types_use_shared_pass_kmeans(table, monkeypatch):
    monkeypatch.setattr(clusters.KMeans, "fit", None)
    monkeypatch.setattr(clusters, "_MOST_MLLIB_ROWS", 0)
    costs_df = table(
        "cost_of_living",
        [(n, "X", f"s{n % 8}", f"c{n}", *[1000 * (n % 8) + n] * 24) for n in range(40)],
    )
    clustered_df = AreaCosts.with_cost_types(costs_df).transform(
        costs_df.select("country", "state").distinct()
    )
    assert {row.state: row.cluster for row in clustered_df.collect()} == {
        f"s{n}": n for n in range(8)
    }


def test_shared_pass_kmeans_handles_fewer_distinct_points_than_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(clusters.KMeans, "fit", None)
    df = spark.range(60_000).selectExpr("1e9 + if(id = 0, 7, id % 2) as v")
    assert clusters.Clusters.fit(df, ["v"], 8, starts=2).centres == [
        [1e9],
        [1e9 + 1],
        [1e9 + 7],
    ]
