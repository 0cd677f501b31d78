import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tabscore.operators import joins, lookups
from tabscore.operators.columns import align_to_schema, find_columns, union_with_source
from tabscore.operators.lookups import FallbackLevel, Lookup, attach, join_with_fallback
from tests.comparison import assert_rows
from tests.query_plans import get_query_plan


def assert_same_rows_without_skew(actual_df, expected_df):
    assert (
        actual_df.count() == expected_df.count()
        and actual_df.exceptAll(expected_df).isEmpty()
    )
    partition_sizes = [
        row.size
        for row in actual_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"))
        .collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    key_expr = (
        "int(case id % 3 when 0 then 7 when 1 then null else id % 5000 end) as key"
    )
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        key_expr, "string(key % 2) as side", "id"
    )


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_int_and_long_keys(spark, facts, how):
    lookup_df = spark.range(4000).selectExpr("id as key", "-id as value")
    assert_same_rows_without_skew(
        Lookup.measure(lookup_df).join(facts, ["key"], how),
        facts.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
def test_salted_attach_is_null_safe(spark, facts):
    lookup_df = spark.range(4000).selectExpr(
        "nullif(id, 0) as key", "string(key % 2) as side", "-id as value"
    )
    join_keys = ["key", "side"]
    assert_same_rows_without_skew(
        Lookup.store(lookup_df).attach(facts, join_keys),
        attach(facts, lookup_df, join_keys),
    )


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
def test_high_fanout_key_is_split_across_partitions(table, facts, monkeypatch):
    monkeypatch.setattr(joins, "MATCHES_PER_SLICE", 500)
    left_df = table(
        "key int, name string",
        [(7, "hot"), (None, "blank"), (2, "rare"), (-1, "unmatched")],
    )
    assert_same_rows_without_skew(
        joins.left_join_null_safe(left_df, facts, ["key"], "id"),
        attach(left_df, facts, ["key"]),
    )


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"),
    [(100, 10, True), (100, 1000, False), (1000, 0, False)],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, no_broadcasts, rows, width, is_broadcast
):
    spark.conf.set(lookups.BROADCAST_SETTING, "10000")
    lookup = Lookup.store(
        spark.range(rows).selectExpr("id", f"repeat('x', {width}) as name")
    )
    assert (
        "BroadcastHashJoin" in get_query_plan(lookup.join(spark.range(9000), ["id"]))
    ) == is_broadcast


@pytest.mark.parametrize(
    ("rows", "strategy"), [(600, "ShuffledHashJoin"), (6000, "SortMergeJoin")]
)
def test_large_lookup_uses_shuffled_hash_join_only_if_partitions_fit(
    spark, no_broadcasts, rows, strategy
):
    spark.conf.set(lookups.BROADCAST_SETTING, "10000")
    joined_df = Lookup.measure(spark.range(rows).selectExpr("id", "-id as value")).join(
        spark.range(9000), ["id"]
    )
    assert strategy in get_query_plan(joined_df)
    assert joined_df.filter("value = -id").count() == rows


def test_attach_matches_null_to_null_but_not_to_empty_string(table):
    df = table("k string", [(None,), ("",), ("a",)])
    lookup_df = table("k string, v int", [(None, 1), ("a", 2)])
    assert_rows(attach(df, lookup_df, ["k"]), [(None, 1), ("", None), ("a", 2)])


def test_attach_without_keys_cross_joins_single_row(table):
    df = table("k int", [(1,), (2,)])
    single_row_df = table("a int, b string", [(9, "x")])
    assert_rows(attach(df, single_row_df, []), [(1, 9, "x"), (2, 9, "x")])


def test_fallback_uses_most_specific_matching_level(table):
    df = table("a string, b string", [("x", "p"), ("x", "q"), ("x", None), (None, "p")])
    fine_lookup = Lookup.measure(
        table("a string, b string, v int", [("x", "p", 1), ("x", None, 8)])
    )
    coarse_lookup = Lookup.measure(table("a string, v int", [("x", 2), (None, 9)]))
    levels = [
        FallbackLevel("fine", ["a", "b"], fine_lookup),
        FallbackLevel("coarse", ["a"], coarse_lookup),
    ]
    result_df = join_with_fallback(df, levels, {"v": lit(3)})
    expected = [
        ("x", "p", 1, "fine"),
        ("x", "q", 2, "coarse"),
        ("x", None, 2, "coarse"),
        (None, "p", 3, "global"),
    ]
    assert_rows(result_df, expected)


def test_align_to_schema_fills_missing_columns_but_preserves_nulls(table):
    first_df = table("a int, b double", [(1, 2)])
    second_df = table("extra int, a int", [(5, None)])
    assert find_columns(second_df, containing="a", excluding=["a"]) == ["extra"]
    assert_rows(
        union_with_source(
            {"one": first_df, "two": align_to_schema(second_df, first_df.schema)}, "tag"
        ),
        [("one", 1, 2), ("two", None, 0)],
    )
