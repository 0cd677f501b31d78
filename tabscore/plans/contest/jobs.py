"""Jobs over ``submissions`` and ``salary_truth``. A score is the root mean squared percentage error (RMSPE)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tabscore.functions.metrics import regression_metrics, rmspe
from tabscore.functions.numeric import finite
from tabscore.operators.lookups import Lookup
from tabscore.operators.quantiles import quartile_specs, approx_quantiles
from tabscore.operators.stats import box_stats, histogram
from tabscore.plans.contest import audits, rules
from tabscore.plans.contest.evaluation import (
    Evaluation,
    score_entrants,
    join_ground_truth,
    round_score,
    tier_distribution,
)
from tabscore.plans.contest.latest import LatestPredictions
from tabscore.session import run_concurrently
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tabscore.storage import materialize, materialise_table


def score_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: float = rules.BASELINE,
    id_column: str = "id",
    prediction_column: str = "salary_average",
) -> DataFrame:
    """Score the contest: error, rank, percentile, tier, penalties and prediction statistics per entrant.

    Writes ``results``, sorted by rank, and ``unmatched_entrants`` (no matching id). Both column names apply
    to the submissions and the ground truth. For DataFrame inputs, use ``Evaluation`` and its ``export`` method.
    """
    evaluation = Evaluation(
        *_read_inputs(spark, data_dir, id=id_column, salary_average=prediction_column),
        baseline
    )
    evaluation.export(Outputs(spark, output_dir))
    return evaluation.results()


def competition_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: float = rules.BASELINE,
    student_id: str | None = None,
) -> DataFrame:
    """Produce all contest reports from one evaluation, and return the class summary.

    Writes the ``score_submissions`` outputs, ``leaderboard``, ``grade_distribution`` and ``summary``. If
    ``student_id`` is given, also writes that entrant's ``report``. An unknown id raises ``UnknownEntrant``
    after the other outputs are written.
    """
    evaluation = Evaluation(*_read_inputs(spark, data_dir), baseline)
    outputs = Outputs(spark, output_dir)
    summary, _ = run_concurrently(spark, evaluation.summary, evaluation.results)
    run_concurrently(
        spark,
        lambda: evaluation.export(outputs),
        lambda: outputs.write_csv("leaderboard", evaluation.leaderboard()),
        lambda: outputs.write_csv(
            "grade_distribution", evaluation.grade_distribution()
        ),
        lambda: outputs.write_csv("summary", summary),
    )
    if student_id is not None:
        outputs.write_report("report", [evaluation.report_for(student_id)])
    return summary


def leaderboard_top_ten(
    spark: SparkSession,
    data_dir: str,
    places: int | None = 10,
    baseline: float = rules.BASELINE,
    details: bool = False,
) -> DataFrame:
    """Return the top entrants with rank, grade, percentile and display text, or all if ``places`` is None or 0."""
    return Evaluation(*_read_inputs(spark, data_dir), baseline).leaderboard(
        places, details
    )


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of entrants per grade."""
    return tier_distribution(score_entrants(_read_matched_submissions(spark, data_dir)))


def entrant_reports(
    spark: SparkSession, data_dir: str, baseline: float = rules.BASELINE
) -> DataFrame:
    """Compare each scored entrant with their peers, the baseline and the class statistics."""
    return Evaluation(*_read_inputs(spark, data_dir), baseline).reports()


def baseline_comparison(
    spark: SparkSession, data_dir: str, baseline: float = rules.BASELINE
) -> DataFrame:
    """Classify each scored entrant as below, equal to or above the baseline, and flag the best and worst."""
    return Evaluation(*_read_inputs(spark, data_dir), baseline).against_baseline()


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of entrant scores with equal-width bins."""
    return histogram(
        _compute_published_scores(spark, data_dir), "rmspe", bins
    ).withColumnRenamed("count", "students")


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for entrant scores: quartiles, whiskers and outlier counts."""
    return box_stats(
        _compute_published_scores(spark, data_dir), "rmspe"
    ).withColumnRenamed("value_count", "students")


def submission_penalties(
    spark: SparkSession, data_dir: str, deadline: datetime | None = rules.DEADLINE
) -> DataFrame:
    """Return each entrant's four penalty flags and penalised score. ``deadline=None`` disables the late penalty."""
    factor = rules.penalty_factor()
    return score_entrants(_read_matched_submissions(spark, data_dir), deadline).select(
        "student_id",
        *rules.PENALTIES,
        factor.alias("factor"),
        (col("score") * factor).alias("penalty_rmspe")
    )


def submission_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entrant's null, unknown and duplicate ids and missing predictions, and flag who can be scored."""
    return audits.compute_coverage(*_read_inputs(spark, data_dir))


def entrant_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's squared, absolute and relative error metrics and R-squared."""
    metric_inputs = col("actual"), col("predicted")
    metrics = [
        *regression_metrics(*metric_inputs),
        rmspe(*metric_inputs, scale=1.0).alias("rmspe_ratio"),
    ]
    return (
        _read_matched_submissions(spark, data_dir).groupBy("student_id").agg(*metrics)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error and bias per country and role."""
    submissions, ground_truth = _read_inputs(spark, data_dir)
    test_with_actuals = read_table(spark, data_dir, "salary_test").join(
        ground_truth.toDF("id", "actual"), "id"
    )
    return audits.segment_errors(submissions, test_with_actuals, ["country", "role"])


def daily_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's cumulative score by day."""
    return audits.cumulative_daily_scores(_read_matched_submissions(spark, data_dir))


def approx_salary_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of all finite predictions per role, within a guaranteed rank error."""
    valid_df = _read_submissions_with(spark, data_dir, "role").filter(
        finite(col("salary_average")).isNotNull()
    )
    return approx_quantiles(
        valid_df,
        quartile_specs("salary_average"),
        rank_error,
        ["role"],
        [count("*").alias("n")],
    )


def approx_distinct_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entrants and predicted test rows per country."""
    return audits.approx_distinct_counts(
        _read_submissions_with(spark, data_dir, "country"), "country"
    )


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert submissions in batches into a persistent table of each entrant's latest prediction per id.

    Maintains ``latest_predictions`` and ``rows_without_id``. Idempotent and safe to rerun after an interruption.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    submissions = read_table(spark, data_dir, "submissions")
    latest = LatestPredictions(spark, Outputs(spark, output_dir).folder)
    batched = submissions.withColumn(
        "batch", pmod(xxhash64("submitted_at"), lit(batches))
    )
    staged = materialise_table(batched, "batches", "batch")
    for batch_id in range(batches):
        latest.merge(staged.filter(col("batch") == batch_id))
    return latest.table.read()


def _read_inputs(
    spark: SparkSession, data_dir: str, **stored_as: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name, **stored_as)
        for name in ("submissions", "salary_truth")
    ]


def _read_matched_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ground_truth(*_read_inputs(spark, data_dir))


def _read_submissions_with(
    spark: SparkSession, data_dir: str, test_column: str
) -> DataFrame:
    test_lookup = Lookup.measure(
        read_table(spark, data_dir, "salary_test").select("id", test_column)
    )
    return test_lookup.join(read_table(spark, data_dir, "submissions"), ["id"], "inner")


def _compute_published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        score_entrants(_read_matched_submissions(spark, data_dir)).select(
            round_score(col("score")).alias("rmspe")
        )
    )
