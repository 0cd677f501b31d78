from collections import Counter

import pytest

from tabscore.plans.exams import jobs, sql
from tests.comparison import assert_matches_sql, assert_rows, delivered, run_sql

# Fields: question, votes, expected, actual, class, failure reason. The error messages are synthetic.
CASES = [
    ("q1", None, "0", " 9e-5 ", None, None),
    ("q1", None, "0", "0.0001", None, "mismatch"),
    ("q1", None, "inf", "inf", None, "error"),
    ("q1", None, None, "1", None, "mismatch"),
    ("q1", None, "1", 'Failed: "x",\nsee above', None, "error"),
    ("q2", ["B", "A", None, "A", "B"], None, "B", None, None),
    ("q2", ["B"], None, " B", None, "mismatch"),
    ("q2", ["B"], None, "eRRor: none", None, "error"),
    ("q2", [], None, "", None, "no_answer"),
    ("q2", None, None, None, None, "no_answer"),
    ("q3", None, "1", "1.0", None, None),
    ("q4", None, "0.5", "0.46", "1.0", None),
    ("q4", None, "0.5", "0.49", "0", "mismatch"),
    ("q4", None, "0.2", "0.2", None, "mismatch"),
    ("q5_train", None, "1", "1.005", None, None),
    ("../q9 é", None, "1", "1", None, "mismatch"),
]


@pytest.fixture
def data(data_folder):
    rows = [
        ("ann", question, test_id, *rest)
        for test_id, (question, *rest, _) in enumerate(CASES)
    ]
    return data_folder(check_outputs=[*rows, rows[0]])


def test_failed_checks_include_failure_reason(spark, data):
    failed_df = jobs.failed_check_rows(spark, data)
    expected = [
        (test_id, reason) for test_id, (*_, reason) in enumerate(CASES) if reason
    ]
    assert_rows(failed_df.select("test_id", "reason"), expected)
    assert_matches_sql(failed_df, data, sql.FAILED_CASES)


def test_summary_matches_check_files(spark, data, output_dir):
    pass_rates_df = jobs.grade_exam_checks(spark, data, output_dir)
    assert_matches_sql(pass_rates_df, data, sql.STUDENT_PASS_RATES)
    checks = delivered(output_dir, "checks")
    outcome_counts = Counter((row["question"], row["correct"]) for row in checks)
    for _, question, passed, total, _ in pass_rates_df.collect():
        assert (
            outcome_counts[question, "true"],
            outcome_counts[question, "false"],
        ) == (passed, total - passed)
    sheets = {row["folder"].removeprefix("sheet=") for row in checks}
    assert sheets == {"q1", "q2", "q3", "q4", "q5_train", "other"}
    assert [row["question"] for row in delivered(output_dir, "missing_questions")] == [
        "q5_fwd"
    ]


def test_check_files_include_votes_and_classes(spark, data, output_dir):
    checks_df = jobs.exam_check_files(spark, data, output_dir)
    expected = [
        (5, "['B', 'A', None, 'A', 'B']", "B", "B", None, None, True),
        (8, "[]", None, "", None, None, False),
        (9, None, None, None, None, None, False),
        (12, None, "0.5", "0.49", 1, "0", False),
        (13, None, "0.2", "0.2", 0, None, False),
    ]
    assert_rows(
        checks_df.filter("test_id in (5, 8, 9, 12, 13)").drop("student_id", "question"),
        expected,
    )
    csv_options = """header = true, quote = '"', escape = '"', all_varchar = true, allow_quoted_nulls = false"""
    csv_source = f"read_csv('{output_dir}/checks/*/*/*.csv', {csv_options})"
    written = run_sql(data, f"SELECT {', '.join(checks_df.columns)} FROM {csv_source}")
    assert_rows(
        checks_df.selectExpr(*map("string({})".format, checks_df.columns)),
        zip(*written.to_pydict().values()),
    )


def test_majority_vote_handles_large_arrays(spark, data_folder):
    vote_arrays = [
        [None, "z", *map(str, range(100_000)), "7", "z", None],
        ["a", "b", "b"] * 200,
        [None] * 300,
    ]
    data_dir = data_folder(
        check_outputs=[
            ("ann", "q2", test_id, votes) for test_id, votes in enumerate(vote_arrays)
        ]
    )
    expected = [
        (0, "z", 2, 100_003, True),
        (1, "b", 400, 600, False),
        (2, None, 0, 0, False),
    ]
    assert_rows(jobs.majority_vote(spark, data_dir).drop("student_id"), expected)


def test_majority_vote_handles_ties_and_missing_votes(spark, data):
    expected = [
        (5, "B", 2, 4, True),
        (6, "B", 1, 1, False),
        (7, "B", 1, 1, False),
        (8, None, 0, 0, False),
    ]
    assert_rows(
        jobs.majority_vote(spark, data).drop("student_id"),
        [*expected, (9, None, 0, 0, False)],
    )


def test_marks_scale_with_pass_rate_and_are_compared_with_gradebook(
    spark, data_folder, output_dir
):
    answers = [("a", "q3", 1, None, "1", actual, None) for actual in ("1", "1", "2")]
    answers += [
        ("a", "q1", 1, None, "0", "0", None),
        ("A", "q3", 1, None, "1", "1", None),
    ]
    answers += [("b", "Q1", 1, None, "0", "0", None)]
    gradebook = [
        {"student_id": "a", "ct_q2": 4, "ct_q3": 3.333333},
        {"student_id": "b"},
        {"student_id": "absent"},
    ]
    data_dir = data_folder(check_outputs=answers, gradebook_second=gradebook)
    marks_df = jobs.coding_test_marks(spark, data_dir, output_dir)
    assert_matches_sql(marks_df, data_dir, sql.COMPARED_MARKS)
    expected = [
        ("a", "q1", 12, 12, 46 / 3, None, -12),
        ("a", "q2", 10, 0, 46 / 3, 4, 4),
    ]
    expected += [
        ("a", "q3", 5, 10 / 3, 46 / 3, 3.333333, 0),
        ("A", "q3", 5, 5, 5, None, None),
    ]
    assert_rows(marks_df.filter("auto_marks > 0 or difference != 0"), expected)
    assert len(delivered(output_dir, "coding_test_marks")) == 18
