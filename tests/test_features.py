"""Tests for fitted transformers: learned parameters and applying saved models unchanged to new data."""

import numpy as np
import pytest

from tabscore.features.components import PrincipalComponents
from tabscore.features.encode import CountEncoder, FrequencyEncoder, OneHotEncoder
from tabscore.features.impute import MedianImputer
from tabscore.features.scale import Standardizer
from tabscore.models.clusters import Clusters
from tabscore.plans.costs import jobs, sql
from tabscore.plans.salary.feature_jobs import area_cost_types
from tabscore.sources.outputs import Outputs
from tests import plain_models as plain
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def reloaded(spark, output_dir):
    def save_and_load(model):
        store = Outputs(spark, output_dir)
        store.write_model("model", model)
        return store.read_model("model", type(model))

    return save_and_load


def read_imputed_prices(data_dir: str):
    prices = (
        plain.read(data_dir, "cost_of_living").set_index("cost_id").filter(like="col_")
    )
    return prices.fillna(prices.median()).dropna(axis=1)


def test_imputer_fills_nulls_with_fitted_median(table, reloaded):
    imputer = reloaded(
        MedianImputer.fit(
            table("a double, b double", [(1, None), (4, None)]), ["a", "b"]
        )
    )
    assert_rows(
        imputer.transform(table("a double, b double", [(None, None), (9, 9)])),
        [(2.5, None), (9, 9)],
    )


def test_integer_column_median_is_not_truncated(table):
    df = table("a int", [(1,), (4,), (None,)])
    assert_rows(MedianImputer.fit(df, ["a"]).transform(df), [(1,), (4,), (2.5,)])


def test_read_model_rejects_wrong_model_type(spark, output_dir):
    Outputs(spark, output_dir).write_model("model", MedianImputer({"a": 1.0}))
    with pytest.raises(ValueError, match="MedianImputer, not a Standardizer"):
        Outputs(spark, output_dir).read_model("model", Standardizer)


def test_standardizer_uses_unit_scale_for_constant_column(table, reloaded):
    scaler = reloaded(
        Standardizer.fit(
            table("a double, b double", [(1, 0.1), (3, 0.1), (None, 0.1)]), ["a", "b"]
        )
    )
    scaled_df = scaler.transform(
        table("a double, b double", [(1, 0.1), (5, 2.1), (None, None)])
    )
    assert_rows(scaled_df, [(-1, 0), (3, 2), (None, None)])


def test_unseen_categories_default_to_median_category_frequency(table, reloaded):
    train_df = table(
        "v string, blank string",
        [(value, None) for value in ["a", "a", "a", "a", "b", "", None, None]],
    )
    encoder = reloaded(FrequencyEncoder.fit(train_df, ["v", "blank"]))
    encoded_df = encoder.transform(
        table("v string, blank string", [("a", "x"), ("A", "x"), (None, None)])
    )
    expected = [("a", 0.5, None), ("A", 0.125, None), (None, 0.125, None)]
    assert_rows(encoded_df.select("v", "v_freq", "blank_freq"), expected)


def test_count_encoder(table, reloaded):
    encoder = reloaded(
        CountEncoder.fit(table("v string", [("a",), ("a",), (None,)]), "v", 10)
    )
    assert_rows(
        encoder.transform(table("v string", [("a",), ("z",), (None,)])),
        [("a", 2), ("z", 10), (None, 10)],
    )


def test_one_hot_indices_use_code_point_order_with_nulls_last(table, reloaded):
    train_df = table(
        "u string, v string",
        [("a", "x"), (None, "x"), ("B", "x"), ("😀", "x"), ("～", "x")],
    )
    encoder = reloaded(OneHotEncoder.fit(train_df, ["u", "v"], first_slot=1))
    df = table(
        "n double, u string, v string",
        [(7, "a", "x"), (8, None, None), (9, "😀", "new")],
    )
    encoded_rows = (
        encoder.with_vector(encoder.transform(df), ["n"]).orderBy("n").collect()
    )
    assert [(row.u_slot, row.v_slot) for row in encoded_rows] == [
        (2, 6),
        (5, None),
        (4, None),
    ]
    expected = [[7, 0, 1, 0, 0, 0, 1], [8, 0, 0, 0, 0, 1, 0], [9, 0, 0, 0, 1, 0, 0]]
    assert [row.features.toArray().tolist() for row in encoded_rows] == expected


def test_null_numeric_feature_is_zero_in_vector(table):
    df = table("n double, u string", [(None, "a")])
    encoder = OneHotEncoder.fit(df, ["u"], first_slot=1)
    assert encoder.with_vector(
        encoder.transform(df), ["n"]
    ).first().features.toArray().tolist() == [0, 1]


def test_cost_principal_components_match_numpy(spark, medium_data, output_dir):
    prices = read_imputed_prices(medium_data)
    expected = (prices - prices.mean()) @ plain.principal_axes(prices, 5)
    assert_rows(
        jobs.cost_principal_components(spark, medium_data, output_dir),
        expected.itertuples(),
        tolerance=1e-7,
    )
    saved_model = Outputs(spark, output_dir).read_model(
        "components", PrincipalComponents
    )
    assert saved_model.means == pytest.approx(dict(prices.mean()))


def test_zero_variance_components_are_zero(table, reloaded):
    df = table(
        "a double, b double, c double, d double",
        [(0, 0, 0.1, None), (2, -4, 0.1, None)],
    )
    pca = reloaded(PrincipalComponents.fit(df, df.columns, 4))
    assert_rows(
        pca.transform(df, "z", standardise=True).drop(*df.columns),
        [(1, 0, 0, 0), (-1, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.cost_column_profile, sql.COLUMN_PROFILE),
        (jobs.cost_group_medians, sql.AREA_MEDIANS),
        (jobs.impute_cost_medians, sql.IMPUTED_PRICES),
        (jobs.cost_indices, sql.COST_INDICES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_cost_jobs_handle_all_null_prices(spark, data_folder, job, statement):
    rows = [
        (1, "c", "s", "t", 1, 5),
        (2, "c", None, "t", 4, None, None, 2),
        (3, None, "s"),
        (4, "c", "s", "t", 1, 5),
    ]
    data_dir = data_folder(cost_of_living=rows)
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_approx_medians_are_within_rank_error_bound(spark, medium_data):
    costs_by_country = dict(
        list(plain.read(medium_data, "cost_of_living").groupby("country"))
    )
    actual = jobs.approx_cost_medians(spark, medium_data).collect()
    assert len(actual) == 24 * len(costs_by_country)
    for row in actual:
        prices = np.sort(costs_by_country[row.country][row.column_name].dropna())
        assert row.n == len(prices)
        assert (row.median_value is None) == (row.n == 0)
        ranks = np.flatnonzero(prices == row.median_value) + 1
        assert not row.n or np.abs(ranks - row.n / 2).min() <= 0.001 * row.n + 1


def test_cost_clusters_are_a_converged_kmeans_solution(spark, small_data, output_dir):
    prices = read_imputed_prices(small_data)
    actual = (
        jobs.cost_clusters(spark, small_data, output_dir)
        .toPandas()
        .set_index("cost_id")
        .loc[prices.index]
    )
    centroids = np.array(
        Outputs(spark, output_dir).read_model("centres", Clusters).centres
    )
    distances = np.linalg.norm(prices.to_numpy()[:, None] - centroids, axis=2)
    assert actual.city_cluster.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)
    np.testing.assert_allclose(
        prices.groupby(actual.city_cluster).mean(), centroids, rtol=0.02
    )
    assert len(centroids) == 8 and (np.diff(centroids.mean(axis=1)) > 0).all()


def test_area_cost_types_use_truncated_median_cluster(spark, small_data):
    clustered_costs = (
        jobs.cost_clusters(spark, small_data)
        .toPandas()
        .merge(plain.read(small_data, "cost_of_living"))
    )
    state_medians = (
        clustered_costs.groupby(["country", "state"]).city_cluster.median().to_dict()
    )
    country_medians = clustered_costs.groupby("country").city_cluster.median().to_dict()
    expected = [
        (
            row.id,
            int(
                state_medians.get(
                    (row.country, row.state), country_medians.get(row.country, 4)
                )
            ),
        )
        for row in plain.read(small_data, "salary_test").itertuples()
    ]
    assert_rows(
        area_cost_types(spark, small_data)
        .where("split = 'test'")
        .select("id", "city_cluster"),
        expected,
    )


@pytest.mark.parametrize(("distinct", "clusters"), [(8, 8), (3, 3), (1, 1)])
def test_duplicate_rows_do_not_produce_empty_clusters(table, distinct, clusters):
    df = table(
        "v double", [(0,)] * 500 + [(100.0**power,) for power in range(1, distinct)]
    )
    clustered_df = Clusters.fit(df, ["v"], 8, starts=2).transform(df)
    assert_rows(
        clustered_df.select("cluster", "distance").distinct(),
        [(cluster_id, 0) for cluster_id in range(clusters)],
    )
