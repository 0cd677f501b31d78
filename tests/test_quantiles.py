import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tabscore.operators import quantiles
from tabscore.operators.quantiles import Quantile, column_medians, exact_quantiles
from tabscore.operators.stats import box_stats, histogram, summarise
from tests.comparison import assert_rows

FRACTIONS = [0.75, 0.0, 0.5, 0.3723, 1.0]
QUANTILES = {f"at {fraction}": Quantile("v", fraction) for fraction in FRACTIONS}


@pytest.fixture(scope="module")
def large(spark):
    """Groups over the in-memory limit (high-cardinality, skewed and two-valued), plus a small and an all-null group."""
    return spark.range(0, 5 * quantiles.IN_MEMORY_VALUES, numPartitions=5).selectExpr(
        "if(id < 10, if(id < 4, 'small', 'empty'), array('heaped', 'two', null)[int(id % 3)]) as g",
        """case when g = 'empty' then null when g = 'two' then id % 2 when g = 'heaped' and id % 9 = 0 then 0.25D
                else hash(id) / 1e9 end as v""",
    )


def test_quantiles_of_large_groups_are_exact(large):
    expected = [
        (
            name or None,
            *(
                np.quantile(values.dropna(), FRACTIONS)
                if values.count()
                else [None] * len(FRACTIONS)
            ),
        )
        for name, values in large.toPandas().fillna({"g": ""}).groupby("g")["v"]
    ]
    assert_rows(exact_quantiles(large, QUANTILES, ["g"]), expected, tolerance=1e-14)


@pytest.mark.parametrize("claimed_rows", [None, 10**12])
def test_quantiles_are_exact_for_any_number_of_refinement_passes(large, claimed_rows):
    expected = [np.quantile(large.toPandas()["v"].dropna(), FRACTIONS)]
    assert_rows(
        exact_quantiles(large, QUANTILES, row_count=claimed_rows),
        expected,
        tolerance=1e-14,
    )


def test_per_task_data_is_bounded_for_large_groups(large, monkeypatch):
    range_at_position = quantiles._range_at_position
    max_bucket_counts = []

    def spy_range_at_position(bucket_counts_df):
        max_bucket_counts.append(
            bucket_counts_df.groupBy("search").count().agg(F.max("count")).first()[0]
        )
        return range_at_position(bucket_counts_df)

    monkeypatch.setattr(quantiles, "_range_at_position", spy_range_at_position)
    monkeypatch.setattr(
        quantiles, "_from_sorted", lambda collected: size(collected["values"])
    )
    max_collected = max(
        max(row[1:]) for row in exact_quantiles(large, QUANTILES, ["g"]).collect()
    )
    assert max_collected == 4
    assert max(max_bucket_counts) <= large.count() // 128


def test_bucketed_quantiles_handle_infinities_and_all_null_groups(table, monkeypatch):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", 1)
    values = {
        "vast": [1, np.inf, np.inf],
        "mixed": [-np.inf, 1, 2, np.inf],
        "none": [None, None],
        "one": [7],
    }
    df = table(
        "g string, v double",
        [(name, value) for name in values for value in values[name]],
    )
    result_df = exact_quantiles(df, {"median": Quantile("v")}, ["g"], [count("v")])
    assert_rows(
        result_df,
        [("vast", 3, np.inf), ("mixed", 4, 1.5), ("none", 0, None), ("one", 1, 7)],
    )


def test_medians_of_large_columns_are_exact(large):
    wide_df = large.selectExpr(
        "v",
        "if(g = 'heaped', v, null) as heaped",
        "round(v) as coarse",
        "double(null) as unknown",
    )
    medians = column_medians(wide_df, wide_df.columns)
    assert medians.pop("unknown") is None
    assert medians == pytest.approx(
        wide_df.drop("unknown").toPandas().median().to_dict(), rel=1e-14
    )


@pytest.mark.parametrize("limit", [2, 1000])
def test_weights_count_as_repeated_rows(table, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", limit)
    df = table(
        "v double, copies bigint",
        [(1, 30_000), (2, 10_000), (4, 39_999), (9, 1), (None, 5)],
    )
    assert column_medians(df, ["v"], weight="copies") == {"v": 3}
    assert column_medians(df.where("v < 9"), ["v"], weight="copies") == {"v": 2}


def test_bucketed_medians_of_extreme_and_tightly_clustered_values(table, monkeypatch):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", 0)
    rng = np.random.default_rng(1)
    columns = {
        "vast": rng.choice([-1, 1], 400) * 10 ** rng.uniform(-300, 300, 400),
        "crowded": 1 + np.append(rng.integers(50, size=399) * 2.0**-52, 0.001),
        "zeros": rng.choice([-1.0, -0.0, 0.0, 5e-324], 400),
    }
    df = table(
        "vast double, crowded double, zeros double", list(zip(*columns.values()))
    )
    assert column_medians(df, df.columns) == {
        name: np.median(values) for name, values in columns.items()
    }


@pytest.mark.parametrize("limit", [-1, 1000])
def test_column_medians_interpolate_and_skip_nulls(table, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", limit)
    df = table(
        "a double, b double",
        [(1, None), (2, None), (3, None), (10, None), (None, None)],
    )
    assert column_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}
    assert column_medians(df.limit(0), ["a"]) == {"a": None}


def test_summarise_distinguishes_population_and_sample_stddev(table):
    df = table(
        "g string, v double",
        [("two", 1), ("two", 3), ("two", None), ("one", 7), ("none", None)],
    )
    expected = [
        ("two", 2, 1, 1, 3, 2, 2, 1, 2**0.5),
        ("one", 1, 0, 7, 7, 7, 7, 0, None),
        ("none", 0, 1, *[None] * 6),
    ]
    assert_rows(summarise(df, "v", ["g"]), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 1, 2, 3, 4, None], [(1, 0, 2, 2), (2, 2, 4, 3)]),
        ([7, 7], [(1, 6.5, 7, 0), (2, 7, 7.5, 2)]),
        ([None], []),
    ],
)
def test_histogram(table, values, expected):
    assert_rows(
        histogram(table("v double", [(value,) for value in values]), "v", 2), expected
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-50, 2, 3, 4, 7], (5, 2, 3, 4, 2, 7, 1, 0)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 0, 1)),
        ([None], (0, None, None, None, None, None, 0, 0)),
    ],
)
def test_box_stats(table, values, expected):
    assert_rows(
        box_stats(table("v double", [(value,) for value in values]), "v"), [expected]
    )
