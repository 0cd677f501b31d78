"""DuckDB reference queries for the gradebook jobs."""


def _sum_marks_sql(*columns: str) -> str:
    return (
        "("
        + " + ".join(f"coalesce({column}, 0)::DECIMAL(24, 10)" for column in columns)
        + ")"
    )


_TEST_1, _TEST_2, _CODING = (
    _sum_marks_sql(*[f"{test}_q{number}" for number in range(1, 7)])
    for test in ("t1", "t2", "ct")
)
_MIDTERM = _sum_marks_sql("mid_idea", "mid_depth", "mid_code")
_FINAL = _sum_marks_sql("fin_progress", "fin_depth", "fin_code")
_WORST_TEST = f"least({_sum_marks_sql('test_0')}, {_sum_marks_sql('test_1')}, {_sum_marks_sql('test_2')})"

FINAL_TOTALS = f"""
WITH parts AS (
    SELECT student_id, {_sum_marks_sql("test_0", "test_1", "test_2")} - {_WORST_TEST} AS tests,
           {_sum_marks_sql("project_proposal", "project_midterm", "project_final")} AS project,
           {_sum_marks_sql("exam_a", "exam_b")} AS exam
    FROM gradebook_first
)
SELECT student_id, tests::DOUBLE AS best_two_tests, (tests + project)::DOUBLE AS pre_exam_total,
       exam::DOUBLE AS exam_total, round(tests + project + exam)::BIGINT AS final_total
FROM parts"""

SECTION_TOTALS = f"""
SELECT student_id, {_TEST_1}::DOUBLE AS test_1, {_TEST_2}::DOUBLE AS test_2,
       1.75 * {_sum_marks_sql("project_midterm", "project_final")}::DOUBLE AS project_total,
       1.75 * ({_MIDTERM} + {_FINAL})::DOUBLE AS rubric_project_total
FROM gradebook_second"""

DISAGREEING_TOTALS = f"""
WITH checks (student_id, total_name, entered, computed) AS (
    SELECT student_id, 'coding_test', coding_test, {_CODING}::DOUBLE FROM gradebook_second UNION ALL
    SELECT student_id, 'project_midterm', project_midterm, round({_MIDTERM})::DOUBLE FROM gradebook_second UNION ALL
    SELECT student_id, 'project_final', project_final, round({_FINAL})::DOUBLE FROM gradebook_second
)
SELECT *, coalesce(entered, 0) - computed AS difference FROM checks WHERE abs(difference) > 0.000001"""

ALIGNED_COHORTS = f"""
SELECT 1 AS cohort, student_id, dual_degree, coding_test, hw_1, hw_2, test_0, test_1, test_2,
       project_proposal, project_midterm, project_final
FROM gradebook_first
UNION ALL
SELECT 2, student_id, dual_degree, coding_test, 0, 0, 0, {_TEST_1}::DOUBLE, {_TEST_2}::DOUBLE,
       0, project_midterm, project_final
FROM gradebook_second"""
