import math
import random

import numpy as np
import pytest

from tabscore.llm.mixing import Mixture, mix, assign_cyclic_weights, get_document_sizes
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_WITH_SOURCE_SCHEMA,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.query_plans import get_query_plan

WEIGHTS_SCHEMA = "source string, weight double"
SIZES_SCHEMA = "doc_id long, source string, size long"


def build_mixing_plan(sizes_df, weights_df, budget: float):
    plan = Mixture.fit(sizes_df, weights_df, budget).assign(sizes_df).toPandas()
    return plan.assign(
        taken=plan["size"] * plan.copies, expected=plan["size"] * plan.rate
    )


def solve_by_bisection(target: float, func, low: float, high: float) -> float:
    """Find where the non-decreasing function `func` reaches `target`, using bisection."""
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) < target else (low, mid)
    return high


def reference_balanced_mix(sizes: dict, weights: dict, budget: float) -> dict:
    """Return the target size and per-document sampling rates for each source."""

    def compute_targets(scale: float) -> dict:
        return {
            source: min(scale * weights[source], 2 * sum(doc_sizes))
            for source, doc_sizes in sizes.items()
        }

    def compute_rates(source: str | None, tilt: float) -> list[float]:
        return [min(2, math.exp(tilt * size)) for size in sizes[source]]

    def solve_rates(source: str | None, target: float) -> list[float]:
        return compute_rates(
            source,
            solve_by_bisection(
                target,
                lambda tilt: math.sumprod(compute_rates(source, tilt), sizes[source]),
                -1,
                1,
            ),
        )

    scale = solve_by_bisection(
        budget * sum(map(sum, sizes.values())),
        lambda scale: sum(compute_targets(scale).values()),
        0,
        1e9,
    )
    return {
        source: (target, solve_rates(source, target))
        for source, target in compute_targets(scale).items()
    }


@pytest.mark.parametrize("budget", [0.6, 1.5])
def test_targets_and_rates_match_reference(table, budget):
    rng = random.Random(1)
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    sizes = {
        source: rng.choices(range(1, 300), k=count)
        for source, count in zip(weights, (9, 60, 120, 150))
    }
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    sizes_df = table(SIZES_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    plan = build_mixing_plan(
        sizes_df, table(WEIGHTS_SCHEMA, list(weights.items())), budget
    ).sort_values("doc_id")
    expected = reference_balanced_mix(sizes, weights, budget).values()
    assert plan.target.tolist() == pytest.approx(
        [target for target, rates in expected for _ in rates]
    )
    assert plan.rate.tolist() == pytest.approx(
        [rate for _, rates in expected for rate in rates], rel=5e-3
    )


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(table):
    docs_df = table(
        "source string", [(source,) for source in ["b", None, "😀", "B", "￮", "b"]]
    )
    assert_rows(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        [("B", 5), ("b", 2), ("￮", 1), ("😀", 5), (None, 2)],
    )


def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(table):
    sizes_df = table(
        SIZES_SCHEMA,
        [
            (1, "a", 10),
            (2, "b", 100),
            (3, None, 290),
            (4, "empty", 0),
            (5, "unweighted", 0),
        ],
    )
    weights_df = table(
        WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 5.0)]
    )
    assert build_mixing_plan(sizes_df, weights_df, 1.5).sort_values(
        "doc_id"
    ).target.tolist() == pytest.approx([20, 200, 380, 0, 0])


def test_rates_are_exponentially_tilted_and_rounded_to_meet_targets(
    table, many_partitions
):
    rng = random.Random(0)
    rows = [
        (doc_id, "abcd"[doc_id % 4], int(rng.lognormvariate(5, 1)) + 1)
        for doc_id in range(800)
    ]
    weights_df = table(WEIGHTS_SCHEMA, [("a", 0.1), ("b", 1.2), ("c", 1.9)])
    plan = build_mixing_plan(table(SIZES_SCHEMA, rows), weights_df, 0.8)
    for source, group in plan.groupby("source"):
        assert group.expected.sum() == pytest.approx(group.target.iloc[0], rel=1e-3)
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], rel=5e-3)
        uncapped = group[group.rate < 2]
        assert source == "d" or np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
    assert (
        plan.copies.between(0, 2).all() and (plan.copies - plan.rate).abs().mean() < 0.5
    )
    repartitioned_plan = build_mixing_plan(
        table(SIZES_SCHEMA, rows[::-1]).repartition(3), weights_df, 0.8
    )
    assert dict(zip(repartitioned_plan.doc_id, repartitioned_plan.copies)) == dict(
        zip(plan.doc_id, plan.copies)
    )


def test_skewed_source_with_equal_size_documents_meets_target(table, no_broadcasts):
    plan = build_mixing_plan(
        table(SIZES_SCHEMA, [(doc_id, "hot", 7) for doc_id in range(9000)]),
        table(WEIGHTS_SCHEMA, [("hot", 1.0)]),
        1.3,
    )
    assert plan.taken.sum() == pytest.approx(1.3 * 63_000, rel=2e-3) and set(
        plan.copies
    ) == {1, 2}


def test_rows_with_duplicate_ids_meet_quota_exactly(table, many_partitions):
    rows = (
        [(None, None, 3)] * 500
        + [(1, "a", 3)] * 400
        + [(doc_id, "a", 3) for doc_id in range(2, 102)]
    )
    plan = build_mixing_plan(
        table(SIZES_SCHEMA, rows).repartition(5),
        table(WEIGHTS_SCHEMA, [(None, 1.0), ("a", 3.0)]),
        1.0,
    )
    assert plan.groupby("source", dropna=False).copies.agg(
        ["sum", "min", "max"]
    ).values.tolist() == [
        [750, 1, 2],
        [250, 0, 1],
    ]


def test_mix_does_not_shuffle_or_sort_documents(table):
    docs_df = table(
        DOCS_WITH_SOURCE_SCHEMA, [(doc_id, "one two", "a") for doc_id in range(40)]
    )
    mixed_df = mix(docs_df, table(WEIGHTS_SCHEMA, [("a", 1.0)]), budget=1.25)
    assert "partitioning" not in get_query_plan(mixed_df).replace(
        "UnknownPartitioning", ""
    ) and "Sort" not in get_query_plan(mixed_df)
    assert mixed_df.count() == 50


def test_mix_replicates_full_rows_and_handles_edge_cases(table):
    rows = [(*row, None) for row in edge_case_rows()] + [(1, "word " * 400_000, "long")]
    docs_df = with_conflicting_columns(
        table(DOCS_WITH_SOURCE_SCHEMA, rows), "size", "copies", "target", "copy"
    )
    mixed_df = mix(docs_df, assign_cyclic_weights(docs_df, (1,)), budget=2)
    assert mixed_df.columns == docs_df.columns
    non_blank_rows = [row for row in rows if (row[1] or "").strip()]
    assert_rows(
        mixed_df.select("doc_id", "text", "source", "copy"),
        [(*row, copy) for row in non_blank_rows for copy in (1, 2)],
    )


def test_handles_empty_input_and_null_text(table):
    assert (
        mix(table(DOCS_WITH_SOURCE_SCHEMA, []), table(WEIGHTS_SCHEMA, [])).collect()
        == []
    )
    plan = build_mixing_plan(
        get_document_sizes(table(DOCS_WITH_SOURCE_SCHEMA, [(1, None, "a")])),
        table(WEIGHTS_SCHEMA, [("a", 1.0)]),
        1.5,
    )
    assert plan[["size", "source_size", "target", "taken"]].values.tolist() == [
        [0, 0, 0, 0]
    ]
