"""Jobs over ``gradebook_first`` and ``gradebook_second``, stored as Parquet or CSV with a header. Marks may be null."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.gradebooks import marks
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table


def gradebook_final_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the first cohort's rounded final totals from the best two of three tests, the project and the exam.

    Writes the full gradebook, including the totals, to ``gradebook``.
    """
    gradebook = marks.with_final_totals(read_table(spark, data_dir, "gradebook_first"))
    Outputs(spark, output_dir).write_csv("gradebook", gradebook)
    return gradebook.select(
        "student_id", "best_two_tests", "pre_exam_total", "exam_total", "final_total"
    )


def gradebook_section_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the second cohort's question marks per test, and compute its weighted project totals.

    Writes the full gradebook, including the totals, to ``gradebook``.
    """
    gradebook = marks.with_project_totals(
        marks.with_test_totals(read_table(spark, data_dir, "gradebook_second"))
    )
    Outputs(spark, output_dir).write_csv("gradebook", gradebook)
    return gradebook.select(
        "student_id", "test_1", "test_2", "project_total", "rubric_project_total"
    )


def gradebook_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually entered totals that do not match their component marks."""
    return marks.find_mismatched_totals(read_table(spark, data_dir, "gradebook_second"))


def align_gradebook_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both gradebooks using the first cohort's coursework schema."""
    return marks.align_coursework(*_read_cohorts(spark, data_dir))


def predict_exam_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the second cohort's exam totals with a least-squares model fitted on the first cohort.

    Writes the predictions to ``predicted_exam_totals``.
    """
    predictions = marks.predicted_exam_totals(*_read_cohorts(spark, data_dir))
    Outputs(spark, output_dir).write_csv("predicted_exam_totals", predictions)
    return predictions


def _read_cohorts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "gradebook_first"), read_table(
        spark, data_dir, "gradebook_second"
    )
