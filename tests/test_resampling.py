import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tabscore.operators import resampling
from tabscore.operators.resampling import TimeGrid, resample
from tests.comparison import assert_rows
from tests.query_plans import assert_scalable

OBSERVATIONS_SCHEMA = "series string, t long, cell long, v double"


def resample_observations(df, grid: TimeGrid):
    return resample(df, ["series"], col("t"), col("v"), grid, ["cell"])


@pytest.mark.parametrize(
    "grid", [TimeGrid(-700, 701, 7), TimeGrid(3, 35, 1), TimeGrid(0, 1, 50)]
)
def test_interpolation_matches_numpy_across_empty_ranges(
    table, monkeypatch, many_partitions, grid
):
    monkeypatch.setattr(resampling, "RANGE_POINTS", 16)
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    times = {
        "dense": rng.integers(-900, 900, 2000),
        "sparse": [-650, 14, 15, 420],
        None: [-5000, 9000],
    }
    for series, series_times in (
        times | {"lone": [0], "early": [-9000, -8000], "late": [8000, 9000]}
    ).items():
        observations = [
            (int(time), int(rng.integers(3)), rng.normal()) for time in series_times
        ]
        rows += [(series, *row) for row in observations]
        value_by_time = {time: value for time, _, value in sorted(observations)}
        values = np.interp(
            range(*grid), list(value_by_time), list(value_by_time.values())
        )
        expected += [(series, *point) for point in zip(range(*grid), values)]
    assert_rows(
        resample_observations(table(OBSERVATIONS_SCHEMA, rows + rows[::3]), grid),
        expected,
    )


def test_invalid_rows_are_ignored_and_extreme_values_do_not_overflow(table):
    invalid_rows = [
        (series, *row)
        for series in "ab"
        for row in [(None, 1, 5), (1, 1, None), (1, 1, math.nan)]
    ]
    df = table(
        OBSERVATIONS_SCHEMA,
        [
            ("a", 0, None, -1.5e308),
            ("a", 2, None, 1.5e308),
            ("a", 2, 9, math.inf),
            *invalid_rows,
        ],
    )
    assert_rows(
        resample_observations(df, TimeGrid(0, 3, 1)),
        [("a", 0, -1.5e308), ("a", 1, 0), ("a", 2, 1.5e308)],
    )
    assert (
        resample_observations(df.filter("series = 'b'"), TimeGrid(0, 3, 1)).collect()
        == []
    )


def test_skewed_series_is_split_across_partitions(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(resampling, "RANGE_POINTS", 100)
    df = spark.range(300_000).selectExpr(
        "'hot' as series", "id as t", "0 as cell", "2D * id as v"
    )
    result_df = resample_observations(df, TimeGrid(0, 300_000, 30))
    assert_scalable(result_df)
    correct_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(count_if(expr("value = 2 * time")))
        .collect()
    )
    assert (
        sum(count for _, count in correct_counts) == 10_000
        and max(count for _, count in correct_counts) < 2500
    )


@pytest.mark.parametrize("grid", [TimeGrid(0, 0, 1), TimeGrid(0, 5, 0)])
def test_rejects_empty_or_zero_step_grid(table, grid):
    with pytest.raises(ValueError, match="grid"):
        resample_observations(table(OBSERVATIONS_SCHEMA, []), grid)
