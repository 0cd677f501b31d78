"""Compare deterministic salary jobs with in-memory reference implementations on stored and edge-case tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from tabscore.models.validation import (
    best_model,
    is_held_out,
    ordered_fold,
    shuffled_fold,
)
from tabscore.plans.salary import feature_jobs, sql
from tabscore.sources.outputs import Outputs
from tests import plain_models as plain
from tests.comparison import assert_matches_sql, assert_rows, delivered
from tests.plain_models import CATEGORICAL_COLUMNS, LABEL


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    """Write tables with null and empty names, skewed and duplicate locations, a zero salary and an all-null price."""
    folder = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(1)

    def generate_locations(count: int) -> pd.DataFrame:
        names = {
            "country": ["A", "a", "B", None],
            "state": ["p", "q", "r", "missing", "", None],
            "city": ["x", "y", None],
        }
        locations = pd.DataFrame(
            {
                column: rng.choice(np.array(values), count)
                for column, values in names.items()
            }
        )
        locations.iloc[: count // 3] = ["A", "p", None]
        return locations

    prices = pd.DataFrame(
        rng.lognormal(3, 0.5, (90, 24)),
        columns=[f"col_{index}" for index in range(1, 25)],
    )
    costs = generate_locations(90).join(
        prices.mask(rng.random(prices.shape) < 0.3).assign(col_2=np.nan)
    )
    train = generate_locations(203).assign(
        role=rng.choice(np.array(["r1", "r1", "r1", "r2", "r2", "r3", None]), 203)
    )
    train[LABEL] = [0, None, None, *rng.uniform(0, 4000, 200)]
    test = generate_locations(40).assign(
        role=rng.choice(np.array(["r1", "new", None]), 40)
    )
    test.loc[39, "country"] = "Elsewhere"
    costs.reset_index(names="cost_id").to_parquet(folder / "cost_of_living.parquet")
    train.assign(id=rng.permutation(203) - 50).to_parquet(
        folder / "salary_train.parquet"
    )
    test.reset_index(names="id").to_parquet(folder / "salary_test.parquet")
    return str(folder)


@pytest.fixture(params=["small_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (feature_jobs.enrich_city_costs, sql.CITY_COSTS),
        (feature_jobs.enrich_state_costs, sql.STATE_COSTS),
        (feature_jobs.enrich_fallback_costs, sql.FALLBACK_COSTS),
        (feature_jobs.salary_group_stats, sql.GROUP_STATS),
        (feature_jobs.one_hot_encode, sql.INDICATORS),
        (feature_jobs.standardize_features, sql.STANDARDISED_FEATURES),
        (feature_jobs.engineered_features, sql.ENGINEERED_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feature_jobs_match_sql_on_edge_cases(spark, odd_data, job, statement):
    assert_matches_sql(job(spark, odd_data), odd_data, statement)


def test_design_matrix(spark, data, output_dir):
    train, test, _ = plain.read_salary_tables(data)
    combined = pd.concat({"train": train, "test": test}, names=["split"]).reset_index()
    combined = combined.fillna(dict.fromkeys(CATEGORICAL_COLUMNS, "missing"))
    categories = [
        (column, value)
        for column in CATEGORICAL_COLUMNS
        for value in sorted(set(combined[column][combined.split == "train"]))
    ]
    slot_by_category = {
        category: slot for slot, category in enumerate(categories, start=5)
    }
    expected = [
        (
            row["split"],
            row["id"],
            *components,
            *[
                slot_by_category.get((column, row[column]))
                for column in CATEGORICAL_COLUMNS
            ],
            5 + len(categories),
        )
        for row, components in zip(
            combined.to_dict("records"),
            np.vstack(plain.state_components(data, 15, False)),
        )
    ]
    assert_rows(feature_jobs.design_matrix(spark, data, output_dir), expected, 1e-7)

    stored_rows = spark.read.parquet(
        Outputs(spark, output_dir).current("vectors")
    ).collect()
    vectors = {(row["split"], row["id"]): row.features.toArray() for row in stored_rows}
    for row in expected:
        indicators = [slot in row[7:10] for slot in range(5, row[10])]
        np.testing.assert_allclose(
            vectors[row[:2]], [*row[2:7], *indicators], atol=1e-7
        )


@pytest.mark.parametrize(("count", "folds"), [(13, 5), (3, 5), (0, 2), (12, 3)])
def test_ordered_fold_assigns_remainder_to_first_folds(table, count, folds):
    df = table("id bigint", [(2**62 + 3 * index,) for index in reversed(range(count))])
    assignments = df.select("id", ordered_fold(df, "id", folds)).orderBy("id").collect()
    assert [fold for _, fold in assignments] == plain.ordered_folds(
        count, folds
    ).tolist()


def test_random_splits_are_balanced_independent_and_deterministic(spark):
    def assign_splits(df, seed):
        return df.select(
            "id",
            is_held_out("id", 0.2, seed).alias("held"),
            shuffled_fold("id", 5, seed).alias("fold"),
        )

    df = spark.range(50_000)
    fold_counts_df = (
        assign_splits(df, 42)
        .groupBy("fold")
        .agg(F.count("*").alias("size"), count_if("held").alias("held"))
    )
    for row in fold_counts_df.collect():
        assert abs(row.size - 10_000) < 2 * 50_000**0.5
        assert abs(row.held - 0.2 * row.size) < 2 * row.size**0.5
    assert (
        assign_splits(df, 42).exceptAll(assign_splits(df.repartition(3), 42)).isEmpty()
    )
    assert assign_splits(df, 42).exceptAll(assign_splits(df, 43)).count() > 35_000


def test_best_model_returns_first_on_tie():
    errors = [
        {"model": name, "rmspe": error}
        for name, error in zip("abcd", [None, 2.0, 1.0, 1.0])
    ]
    assert best_model(errors) == "c"
