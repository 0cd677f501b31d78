"""Compare the ridge and neural network models on state-cost principal components using the same folds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from tabscore.models.indicator_ridge import fit_indicator_ridges
from tabscore.models.pooling import COPIES_COLUMN, pool_rows, compute_weighted_errors
from tabscore.models.relu_network import NetworkSettings, fit_networks, is_for_stopping
from tabscore.models.validation import (
    ordered_fold,
    out_of_fold_prediction,
    summarise_folds,
    mask_labels_by_fold,
)
from tabscore.plans.salary.area_features import (
    NETWORK_DESIGN,
    RIDGE_DESIGN,
    DesignSettings,
    StateDesign,
)
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, NUM_FOLDS, LABEL
from tabscore.session import run_concurrently
from tabscore.storage import materialize


def compare_by_fold(
    train: DataFrame, costs: DataFrame
) -> tuple[list[dict], list[dict]]:
    """Return both models' first-component scale and RMSE per fold, and the RMSE mean and standard deviation per model."""
    pooled_df = pool_rows(
        train,
        [
            *CATEGORICAL_COLUMNS,
            ordered_fold(train, "id", NUM_FOLDS).alias("fold"),
            is_for_stopping(),
        ],
        LABEL,
    )
    fold_col = col("fold")
    targets = mask_labels_by_fold(LABEL, fold_col, NUM_FOLDS)

    def cross_validate(settings: DesignSettings, fit_fn: Callable) -> list[dict]:
        design = StateDesign.fit(train, costs, settings)
        features_df = materialize(design.transform(pooled_df))
        models = fit_fn(features_df, design.layout, targets, weight=COPIES_COLUMN)
        oof_prediction = out_of_fold_prediction(
            fold_col, {fold: model.prediction() for fold, model in models.items()}
        )
        fold_metrics = summarise_folds(
            compute_weighted_errors(features_df, ["fold"], LABEL, oof_prediction),
            "rmse",
        )
        scales = (
            design.components.deviations[0] * std
            for std in _first_component_std_by_fold(features_df)
        )
        return [
            metrics | {"scale": scale} for metrics, scale in zip(fold_metrics, scales)
        ]

    fit_fold_networks = partial(
        fit_networks, candidates={fold: (fold, NetworkSettings()) for fold in targets}
    )
    model_specs = {
        "ridge": (RIDGE_DESIGN, fit_indicator_ridges),
        "network": (NETWORK_DESIGN, fit_fold_networks),
    }
    cv_results = dict(
        zip(
            model_specs,
            run_concurrently(
                train.sparkSession,
                *[partial(cross_validate, *spec) for spec in model_specs.values()],
            ),
        )
    )
    comparison = [
        {"fold": metrics["fold"], "row_count": metrics["n"]}
        | {
            f"{model}_{metric}": results[i][metric]
            for model, results in cv_results.items()
            for metric in ("scale", "rmse")
        }
        for i, metrics in enumerate(cv_results["ridge"])
    ]
    summary_keys = ("mean_rmse", "std_rmse")
    return comparison, [
        {"model": model} | {key: results[0][key] for key in summary_keys}
        for model, results in cv_results.items()
    ]


def _first_component_std_by_fold(df: DataFrame) -> list[float]:
    """Return the population standard deviation of the standardised first component, excluding each fold in turn."""
    component, std_exprs = col("z_1"), []
    for weight in mask_labels_by_fold(COPIES_COLUMN, col("fold"), NUM_FOLDS).values():
        mean, mean_square = (
            F.sum(weight * term) / F.sum(weight)
            for term in (component, component * component)
        )
        has_variance = F.min(when(weight > 0, component)) < F.max(
            when(weight > 0, component)
        )
        std_exprs.append(
            when(has_variance, sqrt(F.abs(mean_square - mean * mean))).otherwise(0.0)
        )
    return list(df.agg(*std_exprs).first())
