"""Jobs that replay a stored table as a stream of micro-batches and return the final result.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.contest.rules import DEADLINE
from tabscore.plans.salary.linear_models import SixFeatureModel
from tabscore.plans.salary.tables import SalaryTables
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tabscore.streaming.hourly_intake import HourlySubmissionCounts
from tabscore.streaming.inbox import run_available_now, replay_table
from tabscore.streaming.predictions import StreamingPredictions
from tabscore.streaming.standings import StreamingLeaderboard, StreamingPassRates
from tabscore.streaming.upload_intake import UploadIngestion

BATCHES = 3


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the leaderboard incrementally as predictions arrive."""
    outputs = Outputs(spark, output_dir)
    leaderboard = StreamingLeaderboard(spark, outputs.folder)
    submissions = replay_table(outputs, data_dir, "submissions", batches)
    run_available_now(
        leaderboard.writer(submissions, read_table(spark, data_dir, "salary_truth"))
    )
    return leaderboard.read()


def stream_hourly_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    deadline: datetime | None = DEADLINE,
) -> DataFrame:
    """Deduplicate contest submissions and count them per hour of submission time."""
    outputs = Outputs(spark, output_dir)
    hourly_counts = HourlySubmissionCounts(spark, outputs.folder, deadline)
    run_available_now(
        hourly_counts.writer(replay_table(outputs, data_dir, "submissions", batches))
    )
    return hourly_counts.read()


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Validate prediction files as they arrive, keeping the latest valid file per student and model."""
    outputs = Outputs(spark, output_dir)
    ingestion = UploadIngestion(spark, outputs.folder)
    run_available_now(
        *ingestion.writers(replay_table(outputs, data_dir, "uploads", batches))
    )
    return ingestion.read()


def stream_pass_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Grade exam answers as they arrive and update the pass rate per question and test case."""
    outputs = Outputs(spark, output_dir)
    pass_rates = StreamingPassRates(spark, outputs.folder)
    run_available_now(
        pass_rates.writer(replay_table(outputs, data_dir, "check_outputs", batches))
    )
    return pass_rates.read()


def stream_salary_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Fit and save the six-feature salary model once, then predict salaries for test rows as they arrive."""
    tables = SalaryTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    predictions = StreamingPredictions(outputs)
    test_df = replay_table(outputs, data_dir, "salary_test", batches)
    run_available_now(
        predictions.writer(
            test_df, lambda: SixFeatureModel.fit(tables.train, tables.costs)
        )
    )
    return predictions.read()
