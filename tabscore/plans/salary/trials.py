"""Validation of models based on country, state and role: a 20% holdout and five-fold cross-validation in id order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tabscore.models.pooling import pool_rows, compute_weighted_errors
from tabscore.models.validation import (
    is_held_out,
    ordered_fold,
    out_of_fold_prediction,
    summarise_folds,
    mask_labels_by_fold,
)
from tabscore.plans.salary.forecast import Reports
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, NUM_FOLDS, LABEL
from tabscore.session import run_concurrently


class TrainingSplits:
    """Pooled training ``rows`` and seven ``targets`` to fit: one final, one holdout and one per fold."""

    FINAL, HOLDOUT = "final", "holdout"

    def __init__(self, train: DataFrame, *extra_split_cols: Column):
        split_cols = [
            ordered_fold(train, "id", NUM_FOLDS).alias("fold"),
            is_held_out("id").alias("is_held_out"),
        ]
        self.rows = pool_rows(
            train, [*CATEGORICAL_COLUMNS, *split_cols, *extra_split_cols], LABEL
        )
        self.targets = {
            self.FINAL: col(LABEL),
            self.HOLDOUT: when(~col("is_held_out"), col(LABEL)),
            **mask_labels_by_fold(LABEL, col("fold"), NUM_FOLDS),
        }

    def reports(
        self, features_df: DataFrame, predictions: Mapping[str | int, Column]
    ) -> Reports:
        """Report holdout and per-fold errors, given ``rows`` with model features and each target's predictions."""
        if self.FINAL not in predictions:
            raise ValueError("there are no rows to fit on")
        holdout_prediction = predictions.get(self.HOLDOUT, lit(None).cast("double"))
        holdout_errors_df = compute_weighted_errors(
            features_df.filter("is_held_out"), [], LABEL, holdout_prediction
        )
        fold_predictions = {
            target: prediction
            for target, prediction in predictions.items()
            if isinstance(target, int)
        }
        fold_errors_df = compute_weighted_errors(
            features_df,
            ["fold"],
            LABEL,
            out_of_fold_prediction(col("fold"), fold_predictions),
        )
        holdout_metrics, fold_metrics = run_concurrently(
            features_df.sparkSession,
            holdout_errors_df.withColumn("rmspe_fraction", col("rmspe") / 100).first,
            lambda: summarise_folds(fold_errors_df, "rmse"),
        )
        return {
            "holdout_errors": [holdout_metrics.asDict()],
            "fold_errors": fold_metrics,
        }
