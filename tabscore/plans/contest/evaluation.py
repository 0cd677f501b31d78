"""Score submitted predictions per entrant and build reports from the results."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    bround,
    col,
    count_if,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from tabscore.functions.metrics import has_complete_predictions, rmspe
from tabscore.functions.numeric import round_for_ranking
from tabscore.functions.text import format_fixed, format_money
from tabscore.functions.times import is_after
from tabscore.operators.lookups import Lookup, attach
from tabscore.operators.ordering import add_row_numbers, rank_rows
from tabscore.operators.quantiles import Quantile, exact_quantiles
from tabscore.plans.contest import rules
from tabscore.session import run_concurrently
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import literal_table
from tabscore.storage import materialize

_LEADERBOARD_ORDER = ["rmspe", "student_id"]
_MAX_COLLECTED_POSITIONS = 100


class UnknownEntrant(LookupError):
    """Raised when a report is requested for an entrant who was not evaluated."""


def join_ground_truth(
    predictions: DataFrame,
    ground_truth: DataFrame,
    id_column: str = "id",
    prediction_column: str = "salary_average",
    how: str = "inner",
) -> DataFrame:
    """Join predictions to the ground truth (one row per id), adding ``predicted`` and ``actual`` columns."""
    actuals = Lookup.measure(
        ground_truth.select(id_column, col(prediction_column).alias("actual"))
    )
    return actuals.join(
        predictions.withColumn("predicted", col(prediction_column)), [id_column], how
    )


def score_entrants(matched: DataFrame, deadline: datetime | None = None) -> DataFrame:
    """Compute each entrant's unrounded ``score``, prediction statistics and penalty flags.

    All metrics support partial aggregation, so even heavily skewed entrants are reduced before the shuffle.
    """
    actual = col("actual")
    predicted = when(actual.isNotNull(), col("predicted"))
    is_complete = has_complete_predictions(actual, predicted)
    return matched.groupBy("student_id").agg(
        rmspe(actual, predicted).alias("score"),
        F.count(actual).alias("num_predictions"),
        when(is_complete, avg(predicted)).alias("avg_prediction"),
        when(is_complete, stddev_pop(predicted)).alias("std_prediction"),
        *rules.penalty_flags(predicted),
        bool_or(actual.isNotNull() & is_after(col("submitted_at"), deadline)).alias(
            "is_late"
        ),
    )


def round_score(score: Column) -> Column:
    """Round a score to its published precision. Class statistics use rounded scores so entrants can reproduce them."""
    return bround(score, 4)


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Return the count and percentage of entrants in each non-empty tier."""
    counts = scores.groupBy(rules.tier(col("score")).alias("tier")).agg(
        F.count("*").alias("students")
    )
    percentage = 100.0 * col("students") / counts.agg(F.sum("students")).scalar()
    return counts.select(
        "tier",
        rules.grade(col("tier")).alias("grade"),
        "students",
        percentage.alias("percentage"),
    )


def _with_percentile(ranked: DataFrame) -> DataFrame:
    percentile = bround(100.0 * (col("rank") - 1) / col("out_of"), 2)
    return ranked.withColumns(
        {"percentile": percentile, "rank": col("rank").cast("int")}
    )


class Evaluation:
    """Contest scores and reports. Submissions are read once; all reports use the materialized entrant table.

    Args:
        submissions: rows with ``student_id``, the id column and the prediction column.
        ground_truth: one row per id, with the actual value in the column named by ``prediction_column``.
        baseline: the score to beat, in percent. Must be positive.
    """

    def __init__(
        self,
        submissions: DataFrame,
        ground_truth: DataFrame,
        baseline: float = rules.BASELINE,
        id_column: str = "id",
        prediction_column: str = "salary_average",
    ):
        self.baseline = rules.validate_baseline(baseline)
        matched = join_ground_truth(
            submissions, ground_truth, id_column, prediction_column, "left"
        )
        self._entrants = materialize(score_entrants(matched))
        score = col("score")
        self.scores = self._entrants.filter("num_predictions > 0").select(
            "student_id",
            "score",
            round_score(score).alias("rmspe"),
            round_score(score / self.baseline).alias("competition_score"),
            rules.tier(score).alias("tier"),
            round_score(score * rules.penalty_factor()).alias("penalty_rmspe"),
            bround(rules.inverse_score(score), 2).alias("inverse_score"),
            "num_predictions",
            # Means often fall on a half cent. Round off floating-point error first so that ties round half-even.
            bround(bround("avg_prediction", 7), 2).alias("avg_prediction"),
            bround("std_prediction", 2).alias("std_prediction"),
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        return _with_percentile(rank_rows(self.scores, round_for_ranking(col("score"))))

    def _leaders(self, places: int) -> DataFrame:
        """Return the top ``places`` entrants with ``position`` and ``rank``, using counts to avoid a full sort."""
        scores = self.scores.withColumn("level", round_for_ranking(col("score")))
        ranking_score = col("level")
        top_rows = (
            scores.filter("score is not null").orderBy(*_LEADERBOARD_ORDER).take(places)
        )
        total, *better_counts = scores.agg(
            F.count("*"), *[count_if(ranking_score < row.level) for row in top_rows]
        ).first()
        records = [
            row.asDict()
            | {"position": index + 1, "rank": better_counts[index] + 1, "out_of": total}
            for index, row in enumerate(top_rows)
        ]
        schema = (
            ", ".join(map(" ".join, scores.dtypes))
            + ", position int, rank bigint, out_of bigint"
        )
        return _with_percentile(literal_table(scores.sparkSession, records, schema))

    def results(self) -> DataFrame:
        """Return one row per matched entrant. Those with an invalid prediction get a null score and tie for last."""
        return self._ranked.select(
            "student_id",
            "rmspe",
            "rank",
            "percentile",
            "competition_score",
            "tier",
            "penalty_rmspe",
            "inverse_score",
            "num_predictions",
            "avg_prediction",
            "std_prediction",
        )

    def unmatched_entrants(self) -> DataFrame:
        """Return the entrants with no submitted id in the ground truth."""
        return self._entrants.filter("num_predictions = 0").select("student_id")

    def export(self, outputs: Outputs) -> None:
        """Write ``results``, sorted by rank, and ``unmatched_entrants`` as CSV with headers."""
        run_concurrently(
            outputs.spark,
            lambda: outputs.write_csv(
                "results", self.results().orderBy("rank", "student_id")
            ),
            lambda: outputs.write_csv("unmatched_entrants", self.unmatched_entrants()),
        )

    def leaderboard(
        self, places: int | None = None, details: bool = False
    ) -> DataFrame:
        """Return the top scored entrants with ``position`` and display text, or all if ``places`` is None or 0."""
        if places is not None and places < 0:
            raise ValueError("the number of places must not be negative")
        if places and places <= _MAX_COLLECTED_POSITIONS:
            top_entrants = self._leaders(places)
        else:
            numbered, count = add_row_numbers(
                self._ranked.filter("score is not null"), _LEADERBOARD_ORDER
            )
            top_entrants = numbered.filter(col("position") <= (places or count))
        return top_entrants.select(
            col("position").cast("int"),
            "rank",
            "student_id",
            "rmspe",
            rules.grade(col("tier")).alias("grade"),
            "percentile",
            col("competition_score").alias("vs_baseline"),
            format_fixed(col("score"), 2, "%").alias("rmspe_text"),
            format_fixed(col("score") / self.baseline, 3, "x").alias("baseline_text"),
            *(
                [
                    "tier",
                    "penalty_rmspe",
                    "num_predictions",
                    "avg_prediction",
                    "std_prediction",
                ]
                if details
                else []
            ),
        )

    def grade_distribution(self) -> DataFrame:
        return tier_distribution(self.scores)

    def summary(self) -> DataFrame:
        """Return one summary row: best and worst entrants, score statistics, and counts below and above baseline."""
        score = col("rmspe")

        def student_with_min(value: Column) -> Column:
            return F.min(
                when(score.isNotNull(), struct(value.alias("value"), "student_id"))
            )["student_id"]

        overview_aggs = {
            "total_students": F.count("*"),
            "winner": student_with_min(score),
            "worst_student": student_with_min(-score),
            "best_rmspe": F.min(score),
            "worst_rmspe": F.max(score),
        }
        distribution_aggs = {
            "mean_rmspe": avg(score),
            "std_rmspe": stddev_samp(score),
            "students_below_baseline": count_if(col("competition_score") < 1),
            "students_above_baseline": count_if(col("competition_score") > 1),
        }
        extra_aggs = [
            expr.alias(name)
            for name, expr in (overview_aggs | distribution_aggs).items()
        ]
        stats = exact_quantiles(
            self.scores, {"median_rmspe": Quantile("rmspe")}, also=extra_aggs
        )
        return stats.select(*overview_aggs, "median_rmspe", *distribution_aggs)

    def reports(self) -> DataFrame:
        """Compare each scored entrant with their peers, the baseline and the class statistics."""
        scored = self.scores.filter("score is not null")
        score = col("rmspe")
        class_stats = exact_quantiles(
            scored, {"median": Quantile("rmspe")}, also=[avg(score).alias("class_mean")]
        )
        ranked = attach(rank_rows(scored, score), class_stats, [])
        return ranked.select(
            "student_id",
            "rmspe",
            (col("rank") - 1).alias("better_students"),
            F.expr("out_of - (rank - 1) - tied").alias("worse_students"),
            "class_mean",
            col("median").alias("class_median"),
            (col("penalty_rmspe") > score).alias("penalty_applied"),
            when(col("competition_score") < 1, "Better")
            .otherwise("Worse")
            .alias("vs_baseline"),
            when(score > col("median"), "above").otherwise("below").alias("vs_median"),
            "avg_prediction",
            format_money(col("avg_prediction")).alias("avg_prediction_text"),
        )

    def against_baseline(self) -> DataFrame:
        """Return each scored entrant's ``side`` of the baseline (below is better), flagging the best and worst."""
        ratio = col("competition_score")
        side = when(ratio < 1, "below").when(ratio > 1, "above").otherwise("equal")
        joined = attach(
            self.scores.filter("score is not null"),
            self.summary().select("winner", "worst_student"),
            [],
        )
        flags = [
            F.expr("student_id = winner as is_best"),
            F.expr("student_id = worst_student as is_worst"),
        ]
        return joined.select("student_id", "rmspe", ratio, side.alias("side"), *flags)

    def report_for(self, student_id: str) -> dict:
        """Return one entrant's result, grade and peer comparison."""
        student_filter = col("student_id") == student_id
        result = (
            self.results()
            .filter(student_filter)
            .withColumn("grade", rules.grade(col("tier")))
            .first()
        )
        if result is None:
            raise UnknownEntrant(f"{student_id!r} is not among the evaluated entrants")
        report = self.reports().filter(student_filter).first()
        return result.asDict() | (report.asDict() if report else {})
