"""Test jobs on small inputs against hand-calculated results, independently of the reference SQL."""

import math
from datetime import UTC, date, datetime

import pytest

from tabscore.plans.contest import jobs as contest
from tabscore.plans.costs.jobs import cost_indices
from tabscore.plans.movies.jobs import naive_bayes_genre
from tabscore.plans.salary import feature_jobs
from tabscore.streaming.jobs import stream_pass_rates
from tests.comparison import assert_rows

# When the Nth price equals N, the basket means are 7, 18, 5, 8.5 and 22.5, and the first 20 prices have variance 35.
EXPECTED_COST_FEATURES = [7, 18, 5, 8.5, 22.5, 12.2, math.sqrt(35), 20, 1, 19]
# Maps (split, id) to the location's price multiplier and the role, country and state frequencies. An unmatched location
# falls back to the median of 1, 1 and 3; an unseen role falls back to the median of 1/2 and 1/4.
EXPECTED_ROWS = {
    ("train", 1): (1, 0.5, 0.75, 0.5),
    ("train", 2): (1, 0.5, 0.75, 0.5),
    ("train", 3): (3, 0.25, 0.75, 0.25),
    ("train", 4): (1, 0.375, 0.25, 0.375),
    ("test", 1): (3, 0.5, 0.75, 0.25),
    ("test", 2): (1, 0.375, 0.5, 0.375),
}
MONDAY = datetime(2025, 3, 3, 23, 59, tzinfo=UTC)
TUESDAY = datetime(2025, 3, 4, tzinfo=UTC)


@pytest.fixture
def salaries(data_folder) -> str:
    surveys = [(1, "s", "low", 1), (2, "t", "high", 2), (3, "t", "high", 4)]
    return data_folder(
        cost_of_living=[
            (row_id, "X", state, city, *range(step, 25 * step, step))
            for row_id, state, city, step in surveys
        ],
        salary_train=[
            (1, "X", "s", "low", "accountant", 10),
            (2, "X", "s", "low", "accountant", 0),
            (3, "X", "t", "high", "automation-analyst", 30),
            (4, "Y", None, "low", None, 40),
            (5, "Y", "t", "high", "cook", None),
        ],
        salary_test=[(1, "X", "t", "high", "accountant"), (2, "Z", "u", "new", "cook")],
        country_macro=[("X", 1000, 2), ("Y", 3000, None)],
    )


@pytest.fixture
def contest_data(data_folder) -> str:
    return data_folder(
        salary_truth=[(1, 100), (2, 200), (3, 0)],
        salary_test=[(row_id, "X", None, None, "cook") for row_id in (1, 2, 3)],
        submissions=[
            *[
                ("a", 1, 110, MONDAY),
                ("a", 2, 60, TUESDAY),
                ("a", 3, 5, TUESDAY),
                ("a", None, 1, MONDAY),
            ],
            *[
                ("b", 1, 125, None),
                ("b", 1, 125, None),
                ("b", 9, 1, MONDAY),
                ("b", 9, 1, MONDAY),
            ],
            *[("c", 1, 100, MONDAY), ("c", 2, math.nan, TUESDAY), ("d", 2, 200, None)],
        ],
    )


def test_cost_indices(spark, salaries):
    expected = [
        (row_id, *[step * value for value in (*EXPECTED_COST_FEATURES, 12.5)])
        for row_id, step in [(1, 1), (2, 2), (3, 4)]
    ]
    assert_rows(cost_indices(spark, salaries), expected)


def test_engineered_features(spark, salaries):
    def compute_features(
        scale: int, role_freq: float, country_freq: float, state_freq: float
    ) -> list[float]:
        interactions = [role_freq * scale * cost_index for cost_index in (12.2, 18, 5)]
        nonlinear_terms = [
            math.log(1 + 12.2 * scale),
            math.log(1 + 18 * scale),
            math.sqrt(7 * scale),
        ]
        return [
            *[scale * value for value in EXPECTED_COST_FEATURES],
            role_freq,
            *interactions,
            *nonlinear_terms,
            country_freq,
            state_freq,
        ]

    expected = [
        (*key, *compute_features(*values)) for key, values in EXPECTED_ROWS.items()
    ]
    assert_rows(feature_jobs.engineered_features(spark, salaries), expected)


def test_compact_features(spark, salaries):
    features_df = (
        feature_jobs.compact_features(spark, salaries)
        .filter("split = 'test' and id = 1")
        .drop("split", "id")
    )
    indices = {
        "cost_basic": 6,
        "cost_housing": 45,
        "cost_transport": 13.5,
        "cost_overall": 21.5,
    }
    frequencies = {"role_freq": 0.5, "country_freq": 0.75, "state_freq": 0.25}
    interactions = {"cost_role_interaction": 10.75, "cost_housing_role": 22.5}
    nonlinear_terms = {
        "log_cost_overall": math.log(22.5),
        "sqrt_cost_basic": math.sqrt(6),
    }
    assert features_df.first().asDict() == pytest.approx(
        indices | frequencies | interactions | nonlinear_terms
    )


def test_baseline_features(spark, salaries):
    expected = {
        key: (5.5 * scale, 7 * scale, role_freq, 5.5 * scale * role_freq)
        for key, (scale, role_freq, _, _) in EXPECTED_ROWS.items()
    }
    expected["train", 4] = (5.5, 7, 0.5, 2.75)
    assert_rows(
        feature_jobs.baseline_features(spark, salaries),
        [(*key, *values) for key, values in expected.items()],
    )


def test_country_role_features(spark, salaries):
    accountant = (1000, 2, 2000, "Finance", 2)
    expected = [
        accountant,
        accountant,
        (1000, 2, 2000, "Tech", 1),
        (3000, 5, 15_000, "Other", 10),
        accountant,
    ]
    expected.append((35_000, 5, 175_000, "Other", 10))
    assert_rows(
        feature_jobs.country_role_features(spark, salaries),
        [(*key, *values) for key, values in zip(EXPECTED_ROWS, expected)],
    )


def test_category_value_counts(spark, salaries):
    counts_by_column = {
        "country": {"X": 3, "Y": 1},
        "state": {"s": 2, "t": 1},
        "city": {"low": 3, "high": 1},
        "role": {"accountant": 2, "automation-analyst": 1},
    }
    expected = [
        (column, value, count, count / 4, 2)
        for column, counts in counts_by_column.items()
        for value, count in counts.items()
    ]
    assert_rows(feature_jobs.category_value_counts(spark, salaries), expected)


def test_error_by_segment(spark, contest_data):
    # The scorable predictions have errors of +10%, -70%, +25%, +25%, 0 and 0.
    assert_rows(
        contest.error_by_segment(spark, contest_data),
        [("X", "cook", 6, 4, 2, math.sqrt(6250 / 6), -10 / 6)],
    )


def test_daily_score_history(spark, contest_data):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    expected = [
        ("a", monday, 1, 1, 10),
        ("a", tuesday, 2, 3, 50),
        ("c", monday, 1, 1, 0),
        ("c", tuesday, 1, 2, None),
    ]
    assert_rows(contest.daily_score_history(spark, contest_data), expected)


def test_submission_coverage_audit(spark, contest_data):
    expected = [
        ("a", 4, 1, 0, 3, 3, 0, 0, 1, True),
        ("b", 4, 0, 2, 2, 1, 2, 0, 0, True),
        ("c", 2, 0, 0, 2, 2, 0, 1, 0, False),
        ("d", 1, 0, 0, 1, 1, 0, 0, 0, True),
    ]
    assert_rows(contest.submission_coverage_audit(spark, contest_data), expected)


def test_baseline_comparison(spark, contest_data):
    expected = [("a", 50, 2, "above", False, True), ("b", 25, 1, "equal", False, False)]
    expected.append(("d", 0, 0, "below", True, False))
    assert_rows(contest.baseline_comparison(spark, contest_data), expected)


def test_stream_pass_rates(spark, data_folder):
    answers = [
        (student_id, "q3", 1, None, "1", actual)
        for student_id, actual in zip("abcd", ["1", "1.0", "2", " 1 "])
    ]
    data_dir = data_folder(
        check_outputs=[*answers, ("a", "q2", 1, ["x", "y"], None, "y")]
    )
    assert_rows(
        stream_pass_rates(spark, data_dir), [("q3", 1, 3, 4, 75), ("q2", 1, 0, 1, 0)]
    )


def test_naive_bayes_scores(spark, data_folder):
    # For every feature, A has mean 1 and variance 1, and B has mean 12 and variance 4. C has one row and is never predicted.
    samples = [
        (0, "A"),
        (2, "A"),
        (10, "B"),
        (14, "B"),
        (1, "C"),
        (1, None),
        (16, None),
    ]
    data_dir = data_folder(
        movies=[
            (movie_id, 0, 0, [value] * 5, genre)
            for movie_id, (value, genre) in enumerate(samples)
        ]
    )
    log_pdf_at_mean = -2.5 * math.log(2 * math.pi)
    log_pdf_at_two_sigma = -2.5 * math.log(8 * math.pi) - 10
    expected = [
        (5, "A", math.log(0.4) + log_pdf_at_mean),
        (6, "B", math.log(0.4) + log_pdf_at_two_sigma),
    ]
    assert_rows(naive_bayes_genre(spark, data_dir), expected)
