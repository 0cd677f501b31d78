"""Final exam result sheet with each student's submission statuses and scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tabscore.functions.times import is_after
from tabscore.operators.columns import union_with_source
from tabscore.plans.uploads import curves, predictions
from tabscore.sources.uploads import CURVE_KIND, MODEL_KINDS


def result_sheet(
    uploads_df: DataFrame,
    audit_df: DataFrame,
    truth_df: DataFrame,
    deadline: datetime | None,
) -> DataFrame:
    """Build one result row per student with a validly named file.

    ``audit_df`` is the output of ``audit_uploads``. Late submission does not affect scores.
    """
    scores_df = predictions.score_files(
        predictions.get_current_files(uploads_df), truth_df
    )
    is_current_and_late = (col("is_current") & col("is_late")).alias("late")
    curve_cols = {
        "kind": lit(CURVE_KIND),
        "late": is_after(col("uploaded_at"), deadline),
    }
    source_dfs = {
        "file": audit_df.filter(col("kind").isin(*MODEL_KINDS)).select(
            "student_id", "kind", "status", is_current_and_late
        ),
        "score": scores_df.withColumnRenamed("model", "kind"),
        "curve": curves.evaluate_latest_curves(uploads_df).withColumns(curve_cols),
    }
    by_student = union_with_source(source_dfs, "fact").groupBy("student_id")
    results_df = by_student.agg(
        *[column for kind in MODEL_KINDS for column in _model_result_columns(kind)],
        coalesce(_max_for_kind(CURVE_KIND, col("status")), lit("missing")).alias(
            "curve_status"
        ),
        F.max("descent_time").alias("descent_time"),
        count_if("late").cast("int").alias("late_files"),
    )
    return results_df.withColumn(
        "is_complete",
        expr("(lr_status, nn_status, curve_status) = ('scored', 'scored', 'ok')"),
    )


def _model_result_columns(kind: str) -> list[Column]:
    has_valid_file = _max_for_kind(kind, col("status") == "ok")
    score = _max_for_kind(kind, col("rmspe"))
    status = when(has_valid_file.isNull(), "missing").when(~has_valid_file, "rejected")
    status = status.when(score.isNull(), "unscored").otherwise("scored")
    return [
        status.alias(f"{kind.lower()}_status"),
        score.alias(f"{kind.lower()}_rmspe"),
    ]


def _max_for_kind(kind: str, value: Column) -> Column:
    return F.max(when(col("kind") == kind, value))
