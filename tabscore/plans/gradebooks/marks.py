"""Mark calculations for each cohort. A null mark is treated as 0 in every total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tabscore.features.impute import MedianImputer
from tabscore.features.scale import Standardizer
from tabscore.functions.rowwise import EXACT_DECIMAL, row_top_n_sum, row_sum
from tabscore.models.linear import LinearModel
from tabscore.operators.columns import align_to_schema, find_columns, union_with_source
from tabscore.session import run_concurrently
from tabscore.sources.tables import numbered

# First cohort: tests (only the best two count), project stages and exam parts.
TESTS = ["test_0", "test_1", "test_2"]
TESTS_COUNTED = 2
PROJECT_STAGES = ["project_proposal", "project_midterm", "project_final"]
EXAM_PARTS = ["exam_a", "exam_b"]

# Second cohort: question columns per test, rubric columns per project stage, and the project weight.
TEST_QUESTIONS = {
    "test_1": numbered("t1_q", *range(1, 7)),
    "test_2": numbered("t2_q", *range(1, 7)),
}
CODING_QUESTIONS = numbered("ct_q", *range(1, 7))
RUBRICS = {
    "project_midterm": ["mid_idea", "mid_depth", "mid_code"],
    "project_final": ["fin_progress", "fin_depth", "fin_code"],
}
PROJECT_WEIGHT = 1.75

SHARED_MARKS = [
    "dual_degree",
    "coding_test",
    "test_1",
    "test_2",
    "project_midterm",
    "project_final",
]
ENTRY_TOLERANCE = 1e-6


def with_final_totals(first_cohort: DataFrame) -> DataFrame:
    """Add ``best_two_tests``, ``pre_exam_total``, ``exam_total`` and the rounded ``final_total``.

    Marks are summed as decimals, because floating-point error could leave a total just below .5 and round it down.
    """
    test_total = row_top_n_sum(TESTS, TESTS_COUNTED, EXACT_DECIMAL)
    exam_total = row_sum(EXAM_PARTS, EXACT_DECIMAL)
    pre_exam_total = test_total + row_sum(PROJECT_STAGES, EXACT_DECIMAL)
    return first_cohort.withColumns(
        {
            "best_two_tests": test_total.cast("double"),
            "pre_exam_total": pre_exam_total.cast("double"),
            "exam_total": exam_total.cast("double"),
            "final_total": F.round(pre_exam_total + exam_total).cast("bigint"),
        }
    )


def with_test_totals(second_cohort: DataFrame) -> DataFrame:
    """Add ``test_1`` and ``test_2`` as the sums of their question marks."""
    return second_cohort.withColumns(
        {test: row_sum(questions) for test, questions in TEST_QUESTIONS.items()}
    )


def with_project_totals(second_cohort: DataFrame) -> DataFrame:
    """Add the weighted ``project_total`` from the entered marks, and ``rubric_project_total`` from the rubrics."""
    rubric_columns = [column for rubric in RUBRICS.values() for column in rubric]
    return second_cohort.withColumns(
        {
            "project_total": PROJECT_WEIGHT * row_sum(list(RUBRICS)),
            "rubric_project_total": PROJECT_WEIGHT * row_sum(rubric_columns),
        }
    )


def find_mismatched_totals(second_cohort: DataFrame) -> DataFrame:
    """Return entered totals that differ from the sum of their components. Project marks are entered as integers."""
    expected_totals = {"coding_test": row_sum(CODING_QUESTIONS, EXACT_DECIMAL)}
    expected_totals |= {
        stage: F.round(row_sum(rubric, EXACT_DECIMAL))
        for stage, rubric in RUBRICS.items()
    }
    checks = [
        struct(
            lit(name).alias("total_name"),
            col(name).alias("entered"),
            total.cast("double").alias("computed"),
        )
        for name, total in expected_totals.items()
    ]
    exploded = second_cohort.select("student_id", inline(array(*checks)))
    comparison = exploded.withColumn(
        "difference", coalesce("entered", lit(0.0)) - col("computed")
    )
    return comparison.filter(F.abs("difference") > ENTRY_TOLERANCE)


def align_coursework(first_cohort: DataFrame, second_cohort: DataFrame) -> DataFrame:
    """Union both cohorts using the first cohort's coursework schema, filling missing columns with 0."""
    coursework = first_cohort.select(
        *find_columns(first_cohort, excluding=["team_number", *EXAM_PARTS])
    )
    return union_with_source(
        {
            1: coursework,
            2: align_to_schema(with_test_totals(second_cohort), coursework.schema),
        },
        "cohort",
    )


def predicted_exam_totals(
    first_cohort: DataFrame, second_cohort: DataFrame
) -> DataFrame:
    """Regress the first cohort's exam totals on the features both cohorts share, and predict the second cohort's.

    The cohorts were marked on different scales, so each is standardised separately.
    """
    first_scaled, second_scaled = run_concurrently(
        first_cohort.sparkSession,
        lambda: _standardise_cohort(first_cohort),
        lambda: _standardise_cohort(with_test_totals(second_cohort)),
    )
    train_df = first_scaled.dropna(subset=EXAM_PARTS).withColumn(
        "exam_total", row_sum(EXAM_PARTS)
    )
    model = LinearModel.fit(train_df, SHARED_MARKS, "exam_total")
    return second_scaled.select(
        "student_id", model.prediction().alias("predicted_exam_total")
    )


def _standardise_cohort(cohort: DataFrame) -> DataFrame:
    marks = cohort.withColumn("dual_degree", col("dual_degree").cast("double"))
    imputed = MedianImputer.fit(marks, SHARED_MARKS).transform(marks)
    return (
        Standardizer.fit(imputed, SHARED_MARKS)
        .transform(imputed)
        .fillna(0.0, SHARED_MARKS)
    )
