"""Jobs for the ``uploads`` table of raw student submissions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tabscore.plans.contest.rules import DEADLINE
from tabscore.plans.uploads import curves, handins, predictions
from tabscore.session import run_concurrently, spread
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table, table_path
from tabscore.sources.uploads import bad_lines, get_prediction_files
from tabscore.storage import materialize
from tabscore.streaming.inbox import run_available_now, read_table_stream
from tabscore.streaming.upload_intake import UploadArchive


def upload_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline: datetime | None = DEADLINE,
) -> DataFrame:
    """Validate each upload against the naming and format rules, and flag late and superseded uploads.

    Writes ``rejected_uploads`` with the rejection reasons.
    """
    audit_df = predictions.audit_uploads(
        read_table(spark, data_dir, "uploads"), deadline
    )
    Outputs(spark, output_dir).write_csv(
        "rejected_uploads", _get_rejected_uploads(audit_df)
    )
    return audit_df.select(
        "upload_id", "student_id", "kind", "status", "is_late", "is_current"
    )


def ingest_prediction_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the students' prediction files into one typed table, tagged by student and model.

    Loads ``upload_records`` incrementally, so a rerun appends only new uploads. Writes the cumulative
    ``rejected_files`` and ``quarantined_lines``.
    """
    uploads_df = read_table(spark, data_dir, "uploads")
    outputs = Outputs(spark, output_dir)
    stream_df = read_table_stream(
        outputs,
        uploads_df,
        table_path(spark, data_dir, "uploads"),
        "uploads",
        "upload_id",
    )
    archive = UploadArchive(spark, outputs.path("upload_records"))
    run_available_now(archive.writer(stream_df))
    parsed = archive.read()
    run_concurrently(
        spark,
        lambda: outputs.write_csv("rejected_files", parsed.rejected_files()),
        lambda: outputs.write_csv("quarantined_lines", parsed.bad_lines()),
    )
    return parsed.good_lines()


def quarantined_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in valid prediction files, so they can be reported to students."""
    return bad_lines(get_prediction_files(_read_uploads(spark, data_dir)))


def score_uploaded_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank each student's latest valid linear and network files, and identify the better model.

    Writes ``model_scores``.
    """
    uploads_df = read_table(spark, data_dir, "uploads")
    truth_df = read_table(spark, data_dir, "salary_truth")
    scores_df = predictions.model_scores(uploads_df, truth_df)
    Outputs(spark, output_dir).write_csv("model_scores", scores_df)
    return scores_df


def averaged_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each student's final linear and network predictions into one ensemble."""
    return predictions.ensemble_current_predictions(
        read_table(spark, data_dir, "uploads")
    )


def rank_descent_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    friction: float = 0.0,
) -> DataFrame:
    """Validate each student's latest curve, compute the bead's descent time, and rank the students.

    Writes ``curve_ranking``, fastest first.
    """
    ranking_df = curves.ranking(_read_uploads(spark, data_dir), friction)
    Outputs(spark, output_dir).write_csv(
        "curve_ranking", ranking_df.orderBy(asc_nulls_last("rank"), "student_id")
    )
    return ranking_df


def descent_curves_with_friction(
    spark: SparkSession, data_dir: str, friction: float = 0.1
) -> DataFrame:
    """Rank the students' latest curves by descent time with sliding friction."""
    return curves.ranking(_read_uploads(spark, data_dir), friction)


def curve_segments(
    spark: SparkSession, data_dir: str, friction: float = 0.0
) -> DataFrame:
    """Split each well-formed curve into segments with their length, slope angle and travel time."""
    return curves.segments(_read_uploads(spark, data_dir), friction)


def exam_handin_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline: datetime | None = DEADLINE,
) -> DataFrame:
    """Report final exam results per student: both model scores, descent time, and missing, rejected or late files.

    Writes ``result_sheet`` and ``rejected_uploads``.
    """
    uploads_df = read_table(spark, data_dir, "uploads")
    outputs = Outputs(spark, output_dir)
    audit_df = predictions.audit_uploads(uploads_df, deadline)
    results_df = materialize(
        handins.result_sheet(
            uploads_df, audit_df, read_table(spark, data_dir, "salary_truth"), deadline
        )
    )
    outputs.write_csv("rejected_uploads", _get_rejected_uploads(audit_df))
    outputs.write_csv("result_sheet", results_df)
    return results_df


def _get_rejected_uploads(audit_df: DataFrame) -> DataFrame:
    return audit_df.filter("status != 'ok'").select(
        "upload_id", "file_name", col("status").alias("reason")
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "uploads"), "upload_id")
