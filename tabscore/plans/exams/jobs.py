"""Jobs over ``check_outputs``, the output of each student's exam code for each test case."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.exams import grading, marks
from tabscore.session import run_concurrently, spread
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tabscore.storage import materialize


def grade_exam_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade every recorded answer, and return the pass rate per student and question.

    Writes the graded answers to ``checks``, with one partition per question, and the ``missing_questions`` report.
    """
    graded = _grade_answers(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def summarise() -> DataFrame:
        rates = materialize(grading.pass_rates(graded, "student_id", "question"))
        outputs.write_csv("missing_questions", grading.missing_questions(rates))
        return rates

    return run_concurrently(spark, summarise, lambda: _write_checks(graded, outputs))[0]


def exam_check_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each test case's input, expected and actual output, and pass/fail result. Writes them to ``checks``."""
    graded = _grade_answers(spark, data_dir)
    _write_checks(graded, Outputs(spark, output_dir))
    return graded


def coding_test_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute coding test marks from the recorded answers, and compare them with the gradebook.

    Writes the comparison to ``coding_test_marks``.
    """
    computed_marks = marks.auto_marks(grading.grade(_read_answers(spark, data_dir)))
    comparison = materialize(
        marks.compare_marks(
            computed_marks, read_table(spark, data_dir, "gradebook_second")
        )
    )
    Outputs(spark, output_dir).write_csv("coding_test_marks", comparison)
    return comparison


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed test case for feedback, with the student's output split into numeric and text columns."""
    return grading.get_failed_answers(read_table(spark, data_dir, "check_outputs"))


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent label in each list of votes, breaking ties by first occurrence."""
    return grading.vote_outcomes(read_table(spark, data_dir, "check_outputs"))


def _read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "check_outputs"), "student_id", "test_id")


def _grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(grading.grade(_read_answers(spark, data_dir)))


def _write_checks(graded: DataFrame, outputs: Outputs) -> None:
    outputs.write_csv(
        "checks", grading.with_sheet(graded), partition_by=["sheet"], quote_empty=True
    )
