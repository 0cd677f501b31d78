"""Grade recorded answers against the reference solution. Error messages count as incorrect answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    transform,
    when,
)

from tabscore.functions.arrays import majority_label, count_votes
from tabscore.functions.numeric import threshold_class
from tabscore.functions.text import parse_decimal

QUESTIONS = ("q1", "q2", "q3", "q4", "q5_fwd", "q5_train")
VOTE_QUESTION = "q2"
CLASS_QUESTION = "q3"
PROBABILITY_QUESTION = "q4"

# A numeric answer's absolute error must be strictly less than its question's tolerance.
TOLERANCES = {"q1": 0.0001, "q4": 0.05, "q5_fwd": 0.0001, "q5_train": 0.01}


def is_correct() -> Column:
    """Return a non-null flag for whether an answer is correct. Unknown questions and unparseable numbers fail."""
    question = col("question")
    expected = parse_decimal(col("expected"))
    abs_error = F.abs(expected - parse_decimal(col("actual")))
    tolerance = coalesce(
        *[when(question == name, limit) for name, limit in TOLERANCES.items()]
    )
    class_matches = parse_decimal(col("actual_class")) == threshold_class(expected)
    passed = (
        when(question == VOTE_QUESTION, col("actual") == majority_label(col("votes")))
        .when(question == CLASS_QUESTION, abs_error == 0)
        .otherwise(
            (abs_error < tolerance)
            & ((question != PROBABILITY_QUESTION) | class_matches)
        )
    )
    return coalesce(passed, lit(False))


def grade(answers: DataFrame) -> DataFrame:
    """Return the answers with a ``correct`` flag and the values used to compute it.

    Vote questions include ``input_votes`` as text and use the majority label as ``expected``.
    Probability questions include the expected and actual classes.
    """
    is_vote, is_probability = (
        col("question") == name for name in (VOTE_QUESTION, PROBABILITY_QUESTION)
    )
    quoted = transform("votes", lambda label: concat(lit("'"), label, lit("'")))
    return answers.select(
        "student_id",
        "question",
        "test_id",
        when(
            is_vote, concat(lit("["), array_join(quoted, ", ", "None"), lit("]"))
        ).alias("input_votes"),
        when(is_vote, majority_label(col("votes")))
        .otherwise(col("expected"))
        .alias("expected"),
        "actual",
        when(is_probability, threshold_class(parse_decimal(col("expected")))).alias(
            "expected_class"
        ),
        when(is_probability, col("actual_class")).alias("actual_class"),
        is_correct().alias("correct"),
    )


def with_sheet(graded: DataFrame) -> DataFrame:
    """Add ``sheet``, the output directory name for each question. Unknown questions map to "other"."""
    return graded.withColumn(
        "sheet",
        when(col("question").isin(*QUESTIONS), col("question")).otherwise("other"),
    )


def pass_counts(graded: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``passed`` and ``total`` graded answers per group."""
    return graded.groupBy(*group_columns).agg(
        count_if("correct").alias("passed"), count("*").alias("total")
    )


def with_pass_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("pass_pct", 100.0 * col("passed") / col("total"))


def pass_rates(graded: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``passed``, ``total`` and ``pass_pct`` per group of graded answers."""
    return with_pass_rate(pass_counts(graded, *group_columns))


def missing_questions(answers: DataFrame) -> DataFrame:
    """Return one row per student and exam question with no recorded answer."""
    missing_exprs = [
        when(~bool_or(col("question") == name), name) for name in QUESTIONS
    ]
    per_student = answers.groupBy("student_id").agg(
        array_compact(array(*missing_exprs)).alias("missing")
    )
    return per_student.select("student_id", explode("missing").alias("question"))


def get_failed_answers(answers: DataFrame) -> DataFrame:
    """Return failed answers, split into numeric and text columns, with a ``reason``: no_answer, error or mismatch."""
    actual = col("actual")
    number = col("actual_number")
    is_error = when(
        col("question") == VOTE_QUESTION, actual.rlike(r"\A(?i)error")
    ).otherwise(number.isNull())
    reason = (
        when(actual.isNull() | (actual == ""), "no_answer")
        .when(is_error, "error")
        .otherwise("mismatch")
    )
    failed = answers.filter(~is_correct()).withColumn(
        "actual_number", parse_decimal(actual)
    )
    text = when(number.isNull(), actual)
    return failed.select(
        "student_id",
        "question",
        "test_id",
        number,
        text.alias("actual_text"),
        reason.alias("reason"),
    )


def vote_outcomes(answers: DataFrame) -> DataFrame:
    """Compute the reference solution for each vote question: winning label, its votes, total votes and a tie flag."""
    vote_counts = answers.filter(col("question") == VOTE_QUESTION).withColumn(
        "tally", count_votes(col("votes"))
    )
    winner = get("tally", 0)
    runner_up = get("tally", 1)
    outcomes = vote_counts.select(
        "student_id",
        "test_id",
        winner["label"].alias("winner"),
        winner["votes"].alias("winner_votes"),
        aggregate("tally", lit(0), lambda acc, entry: acc + entry["votes"]).alias(
            "total_votes"
        ),
        (winner["votes"] == runner_up["votes"]).alias("is_tie"),
    )
    return outcomes.fillna({"winner_votes": 0, "total_votes": 0, "is_tie": False})
