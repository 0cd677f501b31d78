import math
from datetime import timedelta

import numpy as np
import pytest

from tabscore.plans.contest import jobs, rules, sql
from tabscore.plans.contest.evaluation import Evaluation, UnknownEntrant
from tabscore.plans.contest.latest import LatestPredictions
from tests.comparison import assert_matches_sql, assert_rows, delivered, run_sql

TRUTH = [(1, 2000), (2, 4000), (3, 0), (4, 10000)]
PREDICTIONS = {
    "a": [2250, 3500, 5000, 11250],
    "b": [1750, 4500, 5000, 8750],
    "c": [4000, 4000, 4000, 4000],
    "d": [-2000, 4000, 5000, 10000],
}
EARLY = rules.DEADLINE - timedelta(hours=1)
LATE = rules.DEADLINE + timedelta(microseconds=1)
BASIC_SUBMISSIONS = [
    (name, row, value, EARLY)
    for name, values in PREDICTIONS.items()
    for row, value in enumerate(values, start=1)
]
EDGE_CASE_SUBMISSIONS = [
    *[
        ("A", 1, 2000, rules.DEADLINE),
        ("A", 1, 2000, rules.DEADLINE),
        ("A", 2, 4400, None),
        ("A", 99, -5, LATE),
    ],
    *[
        ("holed", 1, 2100, EARLY),
        ("holed", 3, math.nan, LATE),
        ("holed", 3, 1, LATE),
        ("blank", 1, None, EARLY),
    ],
    *[
        ("endless", 2, math.inf, None),
        ("zero", 3, 7, LATE),
        ("lost", 99, 5000, EARLY),
        ("lost", None, 5000, EARLY),
    ],
]


@pytest.fixture
def odd_data(data_folder):
    return data_folder(
        submissions=BASIC_SUBMISSIONS + EDGE_CASE_SUBMISSIONS, salary_truth=TRUTH
    )


def test_results_match_hand_calculated_values(table):
    submissions_df = table(
        "student_id string, row int, guess double",
        [row[:3] for row in BASIC_SUBMISSIONS],
    )
    evaluation = Evaluation(
        submissions_df, table("row int, guess double", TRUTH), 25, "row", "guess"
    )
    assert_rows(
        evaluation.results(),
        [
            ("a", 12.5, 1, 0, 0.5, 2, 12.5, 87.5, 4, 5500, 3459.59),
            ("b", 12.5, 1, 0, 0.5, 2, 12.5, 87.5, 4, 5000, 2493.74),
            ("c", 67.33, 3, 50, 2.6932, 7, 80.796, 32.67, 4, 4000, 0),
            ("d", 115.4701, 4, 75, 4.6188, 7, 133.3679, 0, 4, 4250, 4264.68),
        ],
    )


def test_avg_prediction_rounds_half_to_even(table):
    half_cent_cases = {
        "down": (1000.01, 1000.04),
        "up": (1000.02, 1000.05),
        "noisy": (0.1, 0.35),
    }
    rows = [
        (name, 1, value, None)
        for name, values in half_cent_cases.items()
        for value in values
    ]
    scores_df = Evaluation(
        table("submissions", rows), table("salary_truth", TRUTH)
    ).scores
    assert_rows(
        scores_df.select("student_id", "avg_prediction"),
        [("down", 1000.02), ("up", 1000.04), ("noisy", 0.22)],
    )


def test_tier_upper_bounds_are_inclusive(table):
    scores_df = table("s double", [(10,), (10.0001,), (35,), (35.0001,), (None,)])
    assert [row[0] for row in scores_df.select(rules.tier(scores_df.s)).collect()] == [
        1,
        2,
        6,
        7,
        7,
    ]


def test_scoring_writes_ranked_results_and_unmatched_entrants(
    spark, odd_data, output_dir
):
    results_df = jobs.score_submissions(spark, odd_data, output_dir)
    assert_matches_sql(results_df, odd_data, sql.ENTRANT_RESULTS)
    assert_rows(
        results_df.filter("student_id = 'holed'"),
        [("holed", None, 7, 66.67, None, 7, None, None, 3, None, None)],
    )
    student_ids = [row["student_id"] for row in delivered(output_dir, "results")]
    assert student_ids == ["zero", "A", "a", "b", "c", "d", "blank", "endless", "holed"]
    assert [
        row["student_id"] for row in delivered(output_dir, "unmatched_entrants")
    ] == ["lost"]


@pytest.mark.parametrize("baseline", [0, -1, math.nan])
def test_baseline_must_be_positive(spark, odd_data, baseline):
    with pytest.raises(ValueError, match="baseline"):
        jobs.score_submissions(spark, odd_data, baseline=baseline)


@pytest.mark.parametrize(
    "submissions",
    [BASIC_SUBMISSIONS + EDGE_CASE_SUBMISSIONS, [("blank", 1, None, EARLY)], []],
    ids=["odd", "blank", "empty"],
)
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.competition_dashboard, sql.CLASS_SUMMARY),
        (jobs.leaderboard_top_ten, sql.TOP_TEN),
        (jobs.grade_distribution, sql.GRADE_DISTRIBUTION),
        (jobs.entrant_reports, sql.ENTRANT_REPORTS),
        (jobs.submission_penalties, sql.PENALTIES),
        (jobs.submission_coverage_audit, sql.COVERAGE),
        (jobs.entrant_regression_metrics, sql.REGRESSION_METRICS),
        (jobs.daily_score_history, sql.DAILY_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_match_sql_on_edge_cases(
    spark, data_folder, job, statement, submissions
):
    data_dir = data_folder(submissions=submissions, salary_truth=TRUTH)
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_dashboard_writes_all_reports(spark, odd_data, output_dir):
    jobs.competition_dashboard(
        spark, odd_data, output_dir, baseline=12.5, student_id="b"
    )
    (summary,), (report,) = delivered(output_dir, "summary"), delivered(
        output_dir, "report"
    )
    assert summary["winner"] == "zero"
    assert (
        summary["students_below_baseline"] == summary["students_above_baseline"] == "2"
    )
    assert (report["grade"], report["better_students"], report["vs_baseline"]) == (
        "A",
        "2",
        "Worse",
    )
    assert [row["position"] for row in delivered(output_dir, "leaderboard")] == list(
        "123456"
    )
    assert (
        sum(int(row["students"]) for row in delivered(output_dir, "grade_distribution"))
        == 9
    )
    assert len(delivered(output_dir, "results")) == 9


def test_report_for_unknown_entrant_raises(table):
    with pytest.raises(UnknownEntrant, match="nobody"):
        Evaluation(
            table("submissions", BASIC_SUBMISSIONS), table("salary_truth", TRUTH)
        ).report_for("nobody")


@pytest.mark.parametrize(
    ("places", "shown"),
    [(3, ["zero", "A", "a"]), (0, ["zero", "A", "a", "b", "c", "d"])],
)
def test_leaderboard_row_limit(spark, odd_data, places, shown):
    leaderboard_df = jobs.leaderboard_top_ten(spark, odd_data, places, details=True)
    assert [row.student_id for row in sorted(leaderboard_df.collect())] == shown
    assert "penalty_rmspe" in leaderboard_df.columns


def test_rank_counts_better_entrants_excluded_by_name_tiebreak(spark, data_folder):
    near_ties = [
        ("a", 1, 2200.0003, EARLY),
        ("b", 1, 2200.0002, EARLY),
        ("c", 1, 2200.0001, EARLY),
    ]
    leaderboard_df = jobs.leaderboard_top_ten(
        spark, data_folder(submissions=near_ties, salary_truth=TRUTH), places=1
    )
    assert_rows(
        leaderboard_df.select("position", "rank", "student_id", "rmspe"),
        [(1, 3, "a", 10)],
    )


def test_only_matched_rows_after_configured_deadline_are_late(spark, odd_data):
    late_df = jobs.submission_penalties(spark, odd_data).filter("is_late")
    assert {row.student_id for row in late_df.collect()} == {"holed", "zero"}
    assert (
        jobs.submission_penalties(spark, odd_data, deadline=None)
        .filter("is_late")
        .isEmpty()
    )


def test_upsert_is_idempotent_across_different_batches(
    spark, table, odd_data, output_dir
):
    latest = LatestPredictions(spark, output_dir)
    latest.merge(table("submissions", EDGE_CASE_SUBMISSIONS))
    assert_matches_sql(
        jobs.upsert_latest_predictions(spark, odd_data, output_dir, 4),
        odd_data,
        sql.LATEST_PREDICTIONS,
    )
    assert_rows(latest.quarantine.read().select("student_id", "id"), [("lost", None)])


def test_quarantine_counts_duplicates_but_ignores_replayed_batches(
    spark, table, output_dir
):
    latest = LatestPredictions(spark, output_dir)
    for _ in range(2):
        latest.merge(
            table(
                "submissions", [("a", None, 5, EARLY)] * 3 + [("b", None, None, None)]
            )
        )
    assert_rows(
        latest.quarantine.read().select("student_id", "copies"), [("a", 3), ("b", 1)]
    )


def test_top_n_leaderboard_avoids_global_ranking(table, monkeypatch):
    # These three tie with the leaders "a" and "b" after rounding, but "z" has a better unrounded score.
    near_ties = [
        (name, 1, 2250 + offset, EARLY)
        for name, offset in [("aa", 1e-4), ("y", 2e-4), ("z", -1e-4)]
    ]
    inputs = table(
        "submissions", BASIC_SUBMISSIONS + EDGE_CASE_SUBMISSIONS + near_ties
    ), table("salary_truth", TRUTH)
    full_leaderboard = (
        Evaluation(*inputs).leaderboard(details=True).orderBy("position").collect()
    )
    monkeypatch.delattr("tabscore.plans.contest.evaluation.rank_rows")
    for top_n in (4, 50):
        assert_rows(
            Evaluation(*inputs).leaderboard(top_n, details=True),
            full_leaderboard[:top_n],
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_data):
    statement = """SELECT role, list_sort(list(salary_average)) FROM submissions JOIN salary_test USING (id)
                   WHERE isfinite(salary_average) GROUP BY role"""
    sorted_salaries = dict(zip(*run_sql(medium_data, statement).to_pydict().values()))
    actual = jobs.approx_salary_quartiles(spark, medium_data).collect()
    assert {row.role: row.n for row in actual} == {
        role: len(values) for role, values in sorted_salaries.items()
    }
    for row in actual:
        for quantile, value in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            ranks = np.flatnonzero(np.array(sorted_salaries[row.role]) == value) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_approx_distinct_counts_are_within_five_percent(spark, medium_data):
    statement = """SELECT country, count(*) AS n, count(DISTINCT student_id) AS entrants, count(DISTINCT id) AS ids
                   FROM submissions JOIN salary_test USING (id) GROUP BY country"""
    exact_counts = {
        row["country"]: row for row in run_sql(medium_data, statement).to_pylist()
    }
    actual = jobs.approx_distinct_entrants(spark, medium_data).collect()
    assert {row.country: row.predictions for row in actual} == {
        country: row["n"] for country, row in exact_counts.items()
    }
    for row in actual:
        expected = (
            exact_counts[row.country]["entrants"],
            exact_counts[row.country]["ids"],
        )
        assert (row.entrants, row.test_rows) == pytest.approx(expected, rel=0.05, abs=2)
