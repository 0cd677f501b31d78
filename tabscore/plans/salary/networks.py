"""Training, feature importance and tuning for the salary network on state-cost components and one-hot categories."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, sqrt

from tabscore.models.matrices import element_of
from tabscore.models.pooling import COPIES_COLUMN, pool_rows, pooled_mse
from tabscore.models.relu_network import (
    NetworkSettings,
    ReluNetwork,
    fit_network,
    fit_networks,
    is_for_stopping,
    build_early_stopping_report,
)
from tabscore.models.validation import shuffled_fold, mask_labels_by_fold
from tabscore.operators.ordering import add_row_numbers
from tabscore.plans.salary.area_features import NETWORK_DESIGN, StateDesign
from tabscore.plans.salary.forecast import Training, floored
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, LABEL
from tabscore.plans.salary.trials import TrainingSplits
from tabscore.session import run_concurrently
from tabscore.sources.tables import literal_table
from tabscore.storage import materialize

# Hyperparameter search space: layer sizes, and ranges for L2 strength, learning rate and batch size.
LAYER_SIZES = [(32, 32), (64, 32), (32, 16), (64, 64)]
L2_RANGE = (0.0001, 0.1001)
RATE_RANGE = (0.0001, 0.0101)
BATCH_RANGE = (32, 256)


@dataclass(frozen=True)
class StateNetwork:
    """A neural network and its fitted feature transformer. Predicted salaries are floored at zero."""

    design: StateDesign
    network: ReluNetwork

    def predict(self, df: DataFrame) -> DataFrame:
        return self.design.transform(df).select(
            "id", floored(self.network.prediction(), lowest=0)
        )


def train_state_network(train: DataFrame, costs: DataFrame) -> Training:
    """Fit the 32-32 network on all rows, along with networks for holdout and five-fold cross-validation."""
    design, splits = run_concurrently(
        train.sparkSession,
        partial(StateDesign.fit, train, costs, NETWORK_DESIGN),
        partial(TrainingSplits, train, is_for_stopping()),
    )
    features_df = materialize(design.transform(splits.rows))
    candidates = {name: (name, NetworkSettings()) for name in splits.targets}
    networks = fit_networks(
        features_df, design.layout, splits.targets, candidates, COPIES_COLUMN
    )
    reports = splits.reports(
        features_df, {name: network.prediction() for name, network in networks.items()}
    )
    return Training(
        StateNetwork(design, networks[TrainingSplits.FINAL]),
        reports | {"stopping": build_early_stopping_report(networks)},
    )


def rank_feature_importance(train: DataFrame, costs: DataFrame) -> DataFrame:
    """Fit the network and rank its features by descending mean absolute first-layer weight."""
    design, features_df = _prepare_training_data(train, costs)
    network = fit_network(features_df, design.layout, LABEL, weight=COPIES_COLUMN)
    components = [
        {"column_name": name, "slot": slot}
        for slot, name in enumerate(design.layout.numbers)
    ]
    metadata_df = literal_table(
        train.sparkSession, components, "column_name string, category string, slot int"
    ).unionByName(design.indicators.categories().drop("row_count"))
    importance = element_of(network.input_importances(), col("slot"))
    ranked_df, _ = add_row_numbers(
        metadata_df.withColumn("importance", importance), [desc("importance"), "slot"]
    )
    return ranked_df.select(
        col("position").cast("int"), "slot", "column_name", "category", "importance"
    )


def sample_settings(num_samples: int, seed: int) -> list[NetworkSettings]:
    rng = np.random.default_rng(seed)
    return [
        NetworkSettings(
            hidden=LAYER_SIZES[rng.integers(len(LAYER_SIZES))],
            l2=float(rng.uniform(*L2_RANGE)),
            rate=float(rng.uniform(*RATE_RANGE)),
            batch_size=int(rng.integers(*BATCH_RANGE)),
        )
        for _ in range(num_samples)
    ]


class SearchResult(NamedTuple):
    """Sampled hyperparameters ranked from best to worst, and the best model."""

    ranking: list[dict]
    model: StateNetwork


def random_search(
    train: DataFrame,
    costs: DataFrame,
    trial_settings: list[NetworkSettings],
    folds: int,
) -> SearchResult:
    """Rank hyperparameter settings by cross-validated MSE and refit the best on all rows."""
    design, features_df = _prepare_training_data(
        train, costs, shuffled_fold("id", folds).alias("fold")
    )
    targets = mask_labels_by_fold(LABEL, col("fold"), folds)
    candidates = {
        (trial, fold): (fold, settings)
        for trial, settings in enumerate(trial_settings)
        for fold in targets
    }
    networks = fit_networks(
        features_df, design.layout, targets, candidates, COPIES_COLUMN
    )

    def evaluate_fold(fold: int) -> tuple:
        mse_exprs = [
            pooled_mse(LABEL, networks[trial, fold].prediction())
            for trial in range(len(trial_settings))
        ]
        return features_df.filter(col("fold") == fold).agg(*mse_exprs).first()

    fold_errors = run_concurrently(
        train.sparkSession,
        *[partial(evaluate_fold, fold) for fold in targets if (0, fold) in networks],
    )
    if not (
        non_null_errors := [errors for errors in fold_errors if errors[0] is not None]
    ):
        raise ValueError("there are too few rows to cross-validate")
    mse_means = np.mean(non_null_errors, axis=0).tolist()
    mse_stds = np.std(non_null_errors, axis=0).tolist()
    ranked_trials = np.argsort(mse_means, kind="stable").tolist()
    best_network = fit_network(
        features_df,
        design.layout,
        LABEL,
        trial_settings[ranked_trials[0]],
        COPIES_COLUMN,
    )
    refit_rmse = features_df.agg(
        sqrt(pooled_mse(LABEL, best_network.prediction()))
    ).first()[0]
    ranking = [
        {
            "position": rank,
            "draw": trial + 1,
            "hidden_layers": "-".join(map(str, trial_settings[trial].hidden)),
            "l2": trial_settings[trial].l2,
            "learning_rate": trial_settings[trial].rate,
            "batch_size": trial_settings[trial].batch_size,
            "mean_mse": mse_means[trial],
            "std_mse": mse_stds[trial],
            "is_best": rank == 1,
            "refit_rmse": refit_rmse if rank == 1 else None,
        }
        for rank, trial in enumerate(ranked_trials, start=1)
    ]
    return SearchResult(ranking, StateNetwork(design, best_network))


def _prepare_training_data(
    train: DataFrame, costs: DataFrame, *split_cols: Column
) -> tuple[StateDesign, DataFrame]:
    design, pooled_df = run_concurrently(
        train.sparkSession,
        partial(StateDesign.fit, train, costs, NETWORK_DESIGN),
        partial(
            pool_rows,
            train,
            [*CATEGORICAL_COLUMNS, is_for_stopping(), *split_cols],
            LABEL,
        ),
    )
    return design, materialize(design.transform(pooled_df))
