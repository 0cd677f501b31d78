"""Ridge salary models using one-hot encoded country, state and role."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tabscore.features.encode import OneHotEncoder
from tabscore.models.examples import FeatureLayout
from tabscore.models.indicator_ridge import (
    IndicatorRidge,
    fit_indicator_ridge,
    fit_indicator_ridges,
)
from tabscore.models.pooling import COPIES_COLUMN, pool_rows, compute_weighted_errors
from tabscore.models.validation import (
    average_predictions,
    ordered_fold,
    out_of_fold_prediction,
    summarise_folds,
    mask_labels_by_fold,
)
from tabscore.plans.salary.area_features import RIDGE_DESIGN, StateDesign
from tabscore.plans.salary.forecast import Training
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, LABEL
from tabscore.plans.salary.trials import TrainingSplits
from tabscore.session import run_concurrently
from tabscore.storage import materialize


@dataclass(frozen=True)
class StateRidge:
    """Ridge regression on state-cost principal components and one-hot categories. Predictions are not floored."""

    design: StateDesign
    ridge: IndicatorRidge

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame) -> Self:
        design = StateDesign.fit(train, costs, RIDGE_DESIGN)
        features_df = design.transform(pool_rows(train, CATEGORICAL_COLUMNS, LABEL))
        return cls(
            design,
            fit_indicator_ridge(features_df, design.layout, LABEL, COPIES_COLUMN),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return self.design.transform(df).select(
            "id", self.ridge.prediction().alias(LABEL)
        )


def train_state_ridge(train: DataFrame, costs: DataFrame) -> Training:
    """Fit a ``StateRidge`` on all rows, plus the holdout and five-fold cross-validation models in the same pass."""
    design, splits = run_concurrently(
        train.sparkSession,
        partial(StateDesign.fit, train, costs, RIDGE_DESIGN),
        partial(TrainingSplits, train),
    )
    features_df = materialize(design.transform(splits.rows))
    models = fit_indicator_ridges(
        features_df, design.layout, splits.targets, COPIES_COLUMN
    )
    reports = splits.reports(
        features_df, {name: model.prediction() for name, model in models.items()}
    )
    return Training(StateRidge(design, models[TrainingSplits.FINAL]), reports)


def category_effects(train: DataFrame) -> DataFrame:
    """Return the ridge ``coefficient`` and training ``row_count`` for each country, state and role."""
    pooled_df = pool_rows(train, CATEGORICAL_COLUMNS, LABEL)
    encoder = OneHotEncoder.fit(pooled_df, CATEGORICAL_COLUMNS, weight=COPIES_COLUMN)
    model = fit_indicator_ridge(
        encoder.transform(pooled_df), _indicator_layout(encoder), LABEL, COPIES_COLUMN
    )
    coefficient_exprs = {
        "coefficient": model.weight_of(col("slot")),
        "intercept": lit(model.intercept),
    }
    return encoder.categories().withColumns(coefficient_exprs).drop("slot")


@dataclass(frozen=True)
class FoldRidgeModels:
    """Ridge models on one-hot categories, one per held-out fold. Folds are assigned in id order."""

    encoder: OneHotEncoder
    fold: Column
    predictions: dict[int, Column]
    pooled_inputs: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, folds: int) -> Self:
        """Fit one model per fold. They can share an encoder because the L2 penalty gives unseen categories zero weight."""

        def pool_by_fold() -> tuple[Column, DataFrame]:
            fold_col = ordered_fold(train, "id", folds)
            return fold_col, pool_rows(
                train, [*CATEGORICAL_COLUMNS, fold_col.alias("fold")], LABEL
            )

        encoder, (fold_col, pooled_df) = run_concurrently(
            train.sparkSession,
            partial(OneHotEncoder.fit, train, CATEGORICAL_COLUMNS),
            pool_by_fold,
        )
        encoded_df = encoder.transform(pooled_df)
        targets = mask_labels_by_fold(LABEL, col("fold"), folds)
        models = fit_indicator_ridges(
            encoded_df, _indicator_layout(encoder), targets, COPIES_COLUMN
        )
        if not models:
            raise ValueError("there are no rows to fit on")
        return cls(
            encoder,
            fold_col,
            {fold: model.prediction() for fold, model in models.items()},
            encoded_df,
        )

    def errors(self) -> list[dict]:
        """Return out-of-fold error metrics per fold, with the mean and standard deviation of RMSE across folds."""
        oof_prediction = out_of_fold_prediction(col("fold"), self.predictions)
        return summarise_folds(
            compute_weighted_errors(
                self.pooled_inputs, ["fold"], LABEL, oof_prediction
            ),
            "rmse",
        )

    def transform(self, df: DataFrame, is_training: Column) -> DataFrame:
        """Add ``fold`` and ``prediction``: out-of-fold for training rows, and the mean across models otherwise."""
        folds_df = self.encoder.transform(df).withColumn(
            "fold", when(is_training, self.fold)
        )
        oof_prediction = out_of_fold_prediction(col("fold"), self.predictions)
        mean_prediction = average_predictions(list(self.predictions.values()))
        return folds_df.withColumn(
            "prediction", when(is_training, oof_prediction).otherwise(mean_prediction)
        )


def _indicator_layout(encoder: OneHotEncoder) -> FeatureLayout:
    return FeatureLayout([], encoder.slot_columns, encoder.width)
