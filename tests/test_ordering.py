"""Distributed ordering operators match Spark window functions, even when one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from tabscore.operators import ordering
from tabscore.operators.ordering import (
    top_n_per_group,
    add_row_numbers,
    rank_rows,
    with_running_sums,
)
from tests.comparison import assert_rows
from tests.query_plans import get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "id",
        "case when id % 3 = 0 then 'hot' when id % 17 > 0 then string(id % 29) end as owner",
        "case when id % 3 = 1 then 5D when id % 13 > 0 then double(pmod(hash(id), 400)) end as value",
    )


def test_add_row_numbers_matches_window_function(skewed):
    numbered_df, count = add_row_numbers(skewed, [desc("value"), "id"])
    expected_df = skewed.withColumn(
        "position", row_number().over(Window.orderBy(desc("value"), "id"))
    )
    assert count == 3000
    assert_rows(numbered_df, expected_df.collect())


def test_add_row_numbers_splits_ties_across_partitions(spark):
    numbered_df, _ = add_row_numbers(
        spark.range(0, 4000, numPartitions=16).selectExpr("id div 100000 as value"),
        ["value"],
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 4001))
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 1000
    )


@pytest.mark.parametrize("by", [[], ["owner"]])
def test_rank_rows_matches_window_function(skewed, by):
    group_window = Window.partitionBy(*by)
    rank = F.rank().over(group_window.orderBy(asc_nulls_last("value")))
    expected_df = skewed.select(
        "id",
        rank,
        F.count("*").over(Window.partitionBy(*by, "value")),
        F.count("*").over(group_window),
    )
    assert_rows(
        rank_rows(skewed, col("value"), by).select("id", "rank", "tied", "out_of"),
        expected_df.collect(),
    )


@pytest.mark.parametrize("by", [[], ["owner"]])
def test_running_sums_match_window_function(skewed, by):
    increment = coalesce("value", lit(0.0))
    running_window = Window.partitionBy(*by).orderBy("id")
    expected_df = skewed.select(
        "id", F.sum(increment).over(running_window), F.count("*").over(running_window)
    )
    result_df = with_running_sums(
        skewed, ["id"], {"total": increment, "seen": lit(1)}, by
    )
    assert_rows(result_df.select("id", "total", "seen"), expected_df.collect())


def test_running_sums_partition_a_single_group_evenly(spark):
    result_df = with_running_sums(
        spark.range(0, 8000, numPartitions=4), ["id"], {"seen": lit(1)}
    )
    sizes = [
        row.size
        for row in result_df.groupBy(spark_partition_id())
        .agg(F.count("seen").alias("size"))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1500


@pytest.mark.parametrize(
    "order",
    [
        lambda df: rank_rows(df, col("value")),
        lambda df: with_running_sums(df, ["value"], {"n": lit(1)}),
    ],
)
def test_rows_are_shuffled_once_into_balanced_range_partitions(
    skewed, monkeypatch, order
):
    plans, materialize = [], ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    ordered_df = order(skewed)
    assert [plan.count("Exchange") for plan in plans] == [1]
    sizes = [
        row.size
        for row in ordered_df.groupBy(spark_partition_id())
        .agg(F.count("id").alias("size"))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.3 * 3000 / 8


def test_running_sums_accumulate_duplicates_row_by_row(spark):
    duplicates_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id div 1000 as time"
    )
    result_df = with_running_sums(duplicates_df, ["time"], {"seen": lit(1)})
    assert sorted(row.seen for row in result_df.collect()) == list(range(1, 601))


def test_top_n_per_group_treats_null_as_a_group(table):
    df = table("g string, v int", [("a", 3), ("a", 1), ("a", 2), (None, 9)])
    assert_rows(
        top_n_per_group(df, ["g"], ["v"], 2, "place"),
        [("a", 1, 1), ("a", 2, 2), (None, 9, 1)],
    )


def test_empty_input_returns_no_rows(skewed):
    empty_df = skewed.filter("id < 0")
    assert rank_rows(empty_df, col("value")).collect() == []
    assert with_running_sums(empty_df, ["id"], {"seen": lit(1)}).collect() == []
