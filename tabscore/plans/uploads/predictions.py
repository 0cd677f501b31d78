"""Loading, scoring and ensembling of the predictions in student uploads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least, lit, max_by, when

from tabscore.functions.metrics import rmspe
from tabscore.functions.numeric import round_for_ranking
from tabscore.functions.times import is_after
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import rank_rows
from tabscore.sources.uploads import (
    MODEL_KINDS,
    validate_uploads,
    explode_file_lines,
    good_lines,
    get_latest_files,
    get_prediction_files,
)
from tabscore.storage import materialize, materialise_table


def audit_uploads(uploads_df: DataFrame, deadline: datetime | None) -> DataFrame:
    """Return each upload's status, with ``is_late`` and ``is_current`` (latest valid file per student and kind)."""
    # Read the file bodies once, then drop them; only the validation results are materialized and joined.
    validated_df = materialize(validate_uploads(uploads_df).drop("body"))
    current_df = get_latest_files(
        validated_df.filter("status = 'ok'"), "student_id", "kind"
    )
    flagged_df = validated_df.join(
        current_df.select("upload_id", lit(True).alias("is_current")),
        "upload_id",
        "left",
    )
    return flagged_df.fillna({"is_current": False}).withColumn(
        "is_late", is_after(col("uploaded_at"), deadline)
    )


def get_current_files(uploads_df: DataFrame) -> DataFrame:
    """Return the latest valid file for each student and model."""
    return get_latest_files(get_prediction_files(uploads_df), "student_id", "model")


def score_files(files_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Compute ``rmspe`` per ``student_id`` and ``model``. Expects one prediction file per combination."""
    # Keep the header line: it matches no id, but ensures files with no predictions still appear in the result.
    lines_df = (
        explode_file_lines(files_df)
        .filter("is_good or line_no = 1")
        .select("student_id", "model", "id", "salary_average")
    )
    actuals = Lookup.measure(
        truth_df.select("id", col("salary_average").alias("actual"))
    )
    # The shuffle join first samples the lines for skewed keys, so materialize them to avoid parsing twice.
    joined_df = actuals.join(
        (
            lines_df
            if actuals.is_small
            else materialise_table(lines_df, "prediction-lines")
        ),
        ["id"],
    )
    return joined_df.groupBy("student_id", "model").agg(
        rmspe(col("actual"), col("salary_average")).alias("rmspe")
    )


def model_scores(uploads_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Score and rank each student's current linear and network files, and identify the better model."""
    scores_df = materialize(score_files(get_current_files(uploads_df), truth_df))
    ranked_df = rank_rows(
        scores_df, round_for_ranking(col("rmspe")), ["model"]
    ).withColumn("rank", col("rank").cast("int"))
    pivoted_df = ranked_df.groupBy("student_id").agg(
        *[
            expr(
                f"max({metric}) filter (where model = '{model}' and rmspe is not null) as {model.lower()}_{metric}"
            )
            for model in MODEL_KINDS
            for metric in ("rmspe", "rank")
        ]
    )
    lr_rmspe = col("lr_rmspe")
    nn_rmspe = col("nn_rmspe")
    is_nn_better = nn_rmspe.isNotNull() & (
        lr_rmspe.isNull() | (round_for_ranking(nn_rmspe) < round_for_ranking(lr_rmspe))
    )
    best_model = when(is_nn_better, "NN").when(lr_rmspe.isNotNull(), "LR")
    return pivoted_df.select(
        "student_id",
        lr_rmspe,
        nn_rmspe,
        (lr_rmspe - nn_rmspe).alias("nn_gain"),
        best_model.alias("best_model"),
        "lr_rank",
        "nn_rank",
    )


def ensemble_current_predictions(uploads_df: DataFrame) -> DataFrame:
    """Average each student's current linear and network predictions for ids present in both files.

    Duplicate ids within a file are resolved by keeping the last line.
    """
    line_no_by_model = {
        model.lower(): when(col("model") == model, col("line_no"))
        for model in MODEL_KINDS
    }
    pivoted_df = (
        good_lines(get_current_files(uploads_df))
        .groupBy("student_id", "id")
        .agg(
            *[
                max_by("salary_average", line_no).alias(f"{model}_prediction")
                for model, line_no in line_no_by_model.items()
            ],
            least(*map(count, line_no_by_model.values())).alias("fewest_lines"),
        )
    )
    mean_prediction = col("lr_prediction") / 2 + col("nn_prediction") / 2
    return (
        pivoted_df.filter("fewest_lines > 0")
        .drop("fewest_lines")
        .withColumn("ensemble_prediction", mean_prediction)
    )
