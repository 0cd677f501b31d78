"""Compute coding test marks from graded answers, and reconcile them with the manually entered marks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tabscore.plans.exams.grading import pass_counts

# Maximum marks per question. The order must match the gradebook columns ct_q1 to ct_q6.
MAX_MARKS = {"q1": 12, "q2": 10, "q3": 5, "q4": 5, "q5_fwd": 6, "q5_train": 7}
MARK_TOLERANCE = 0.000001


def auto_marks(graded: DataFrame) -> DataFrame:
    """Pivot to a row per student and a column per question: maximum marks times pass rate, or 0 with no test cases."""

    def compute_mark(question: str, max_marks: int) -> Column:
        marks = when(
            col("question") == question, max_marks * col("passed") / col("total")
        )
        return coalesce(F.max(marks), lit(0.0)).alias(question)

    counts = pass_counts(graded, "student_id", "question")
    return counts.groupBy("student_id").agg(
        *[compute_mark(*item) for item in MAX_MARKS.items()]
    )


def compare_marks(marks: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Return one row per student and question, where ``difference`` is the entered mark minus the computed mark.

    A null mark is treated as 0. The difference is null for students missing from the gradebook.
    """
    entered_marks = array(*[f"ct_q{number}" for number in range(1, len(MAX_MARKS) + 1)])
    joined = marks.join(
        gradebook.select("student_id", entered_marks.alias("entered")),
        "student_id",
        "left",
    )
    question_structs = [
        struct(
            lit(question).alias("question"),
            lit(max_marks).alias("max_marks"),
            col(question).alias("auto_marks"),
            sum(map(col, MAX_MARKS)).alias("auto_total"),
            col("entered")[index].alias("entered_marks"),
        )
        for index, (question, max_marks) in enumerate(MAX_MARKS.items())
    ]
    exploded = joined.select(
        "student_id",
        isnotnull("entered").alias("is_listed"),
        inline(array(*question_structs)),
    )
    raw_diff = coalesce("entered_marks", lit(0.0)) - col("auto_marks")
    difference = when(
        col("is_listed"),
        when(F.abs(raw_diff) <= MARK_TOLERANCE, 0.0).otherwise(raw_diff),
    )
    return exploded.withColumn("difference", difference).drop("is_listed")
