"""Streaming scores and pass rates. Map-side aggregation limits skew from hot student or test case keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tabscore.functions.numeric import round_for_ranking, finite
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import rank_rows
from tabscore.plans.exams.grading import grade, pass_counts, with_pass_rate
from tabscore.storage import materialize
from tabscore.streaming.tables import LiveAggregate


class StreamingLeaderboard:
    """Maintains each student's RMSPE over all submissions so far, using four running aggregates per student."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "student_id string, num_predictions bigint, unusable bigint, errors bigint, squares double"
        self.scores = LiveAggregate(spark, f"{folder}/scores", schema, _compute_scores)

    def writer(
        self, submissions: DataFrame, ground_truth: DataFrame
    ) -> DataStreamWriter:
        actuals = Lookup.measure(
            ground_truth.select("id", col("salary_average").alias("actual"))
        )
        actual = col("actual")
        predicted = col("salary_average")
        relative_error = try_divide(actual - predicted, actual)
        by_student = actuals.join(submissions, ["id"], "inner").groupBy("student_id")
        sums = by_student.agg(
            count("*").alias("num_predictions"),
            count_if(finite(predicted).isNull()).alias("unusable"),
            count(relative_error).alias("errors"),
            F.sum(relative_error * relative_error).alias("squares"),
        )
        return self.scores.writer(sums)

    def read(self) -> DataFrame:
        """Return the ranked scores. Ranks are computed on read because one new score can change all of them."""
        scores = materialize(self.scores.read())
        return rank_rows(scores, round_for_ranking(col("rmspe"))).select(
            *scores.columns, col("rank").cast("int")
        )


class StreamingPassRates:
    """Maintains the pass rate per question and test case over all answers so far."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "question string, test_id bigint, passed bigint, total bigint"
        self.rates = LiveAggregate(
            spark, f"{folder}/pass_rates", schema, with_pass_rate
        )

    def writer(self, answers: DataFrame) -> DataStreamWriter:
        return self.rates.writer(pass_counts(grade(answers), "question", "test_id"))

    def read(self) -> DataFrame:
        return self.rates.read()


def _compute_scores(sums: DataFrame) -> DataFrame:
    rmspe = when(
        col("unusable") == 0,
        100 * sqrt(coalesce(try_divide("squares", "errors"), lit(0.0))),
    )
    return sums.select("student_id", "num_predictions", rmspe.alias("rmspe"))
