"""Least-squares and ridge salary models using city-level cost features."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabscore.models.linear import LinearModel
from tabscore.models.moments import compute_moments, moments_by_group, combine_moments
from tabscore.models.validation import (
    best_model,
    compare_models,
    compute_errors_by_group,
    is_held_out,
    out_of_fold_prediction,
    shuffled_fold,
    summarise_folds,
)
from tabscore.plans.salary.city_features import (
    BASELINE_BASKETS,
    SIX_FEATURE_BASKETS,
    LinearFeatures,
)
from tabscore.plans.salary.forecast import Training, floored
from tabscore.plans.salary.tables import NUM_FOLDS, LABEL

BASELINE_PENALTIES = {"Linear": 0.0, "Ridge": 1.0}


@dataclass(frozen=True)
class SixFeatureModel:
    """Least-squares regression on four cost indices and two role features."""

    features: LinearFeatures
    regression: LinearModel

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame) -> Self:
        features, features_df = LinearFeatures.fit_transform(
            train, costs, SIX_FEATURE_BASKETS
        )
        return cls(features, LinearModel.fit(features_df, features.names, LABEL))

    def predict(self, df: DataFrame) -> DataFrame:
        return self.features.transform(df).select(
            "id", floored(self.regression.prediction())
        )


@dataclass(frozen=True)
class BaselineModel:
    """Regression on two cost indices and two role features. ``name`` identifies the selected candidate."""

    features: LinearFeatures
    regression: LinearModel
    name: str

    def predict(self, df: DataFrame) -> DataFrame:
        prediction = floored(self.regression.prediction())
        return self.features.transform(df).select(
            "id", prediction, lit(self.name).alias("model")
        )


def train_baseline(train: DataFrame, costs: DataFrame) -> Training:
    """Fit four-feature least-squares and ridge models on 80% of the rows and select the better on the holdout set."""
    features, features_df = LinearFeatures.fit_transform(train, costs, BASELINE_BASKETS)
    is_validation = is_held_out("id")
    moments = compute_moments(
        features_df.filter(~is_validation), [*features.names, LABEL]
    )
    candidates = {
        name: LinearModel.solve(moments, features.names, {LABEL: 1.0}, penalty)
        for name, penalty in BASELINE_PENALTIES.items()
    }
    predictions = {name: model.prediction() for name, model in candidates.items()}
    errors = compare_models(features_df.filter(is_validation), LABEL, predictions)
    best_name = best_model(errors)
    return Training(
        BaselineModel(features, candidates[best_name], best_name),
        {"validation_errors": errors},
    )


def train_cross_validated(train: DataFrame, costs: DataFrame) -> Training:
    """Cross-validate the six-feature model and refit it on all rows. All six fits share one pass over the data."""
    features, features_df = LinearFeatures.fit_transform(
        train, costs, SIX_FEATURE_BASKETS
    )
    folds_df = features_df.withColumn("fold", shuffled_fold("id", NUM_FOLDS))
    moments_by_fold = moments_by_group(folds_df, [*features.names, LABEL], col("fold"))

    def fit_excluding_fold(held_out_fold: int | None) -> LinearModel:
        moments = combine_moments(
            fold_moments
            for fold, fold_moments in moments_by_fold.items()
            if fold != held_out_fold
        )
        return LinearModel.solve(moments, features.names, {LABEL: 1.0})

    final_model = SixFeatureModel(features, fit_excluding_fold(None))
    fold_predictions = {
        fold: fit_excluding_fold(fold).prediction()
        for fold in moments_by_fold
        if len(moments_by_fold) > 1
    }
    errors = compute_errors_by_group(
        folds_df,
        ["fold"],
        col(LABEL),
        out_of_fold_prediction(col("fold"), fold_predictions),
    )
    reports = {
        "fold_errors": summarise_folds(errors, "rmspe"),
        "coefficients": final_model.regression.ranking(),
    }
    return Training(final_model, reports)
