"""Stacked ensemble of boosted trees and a network, with a ridge meta-model trained on out-of-fold predictions."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tabscore.models.linear import LinearModel
from tabscore.models.moments import compute_moments
from tabscore.models.pooling import COPIES_COLUMN, pool_rows
from tabscore.models.relu_network import (
    NetworkSettings,
    ReluNetwork,
    fit_networks,
    is_for_stopping,
    build_early_stopping_report,
)
from tabscore.models.trees import BoostSettings, TreeEnsemble, TreeExamples, fit_boosted
from tabscore.models.validation import (
    average_predictions,
    out_of_fold_prediction,
    shuffled_fold,
    mask_labels_by_fold,
)
from tabscore.operators.lookups import Lookup
from tabscore.plans.salary.area_features import StackDesign
from tabscore.plans.salary.forecast import Training
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, NUM_FOLDS, LABEL
from tabscore.session import run_concurrently
from tabscore.storage import materialize

BASE_TREE_SETTINGS = BoostSettings(trees=40, depth=5, rate=0.25)
STACKING_PENALTY = 1.0
_BASE_MODEL_NAMES = ("tree", "network")


@dataclass(frozen=True)
class FoldModels:
    """Base models for each fold: boosted trees and a network, both fitted on the remaining folds."""

    design: StackDesign
    trees: dict[int, TreeEnsemble]
    networks: dict[int, ReluNetwork]

    @classmethod
    def fit(cls, pooled_df: DataFrame, design: StackDesign, folds: int) -> Self:
        """Fit on rows pooled by country, state, role and ``fold``; the model inputs depend only on these columns."""
        if pooled_df.select("fold").distinct().count() < 2:
            raise ValueError("there are too few rows to cross-validate")
        examples = materialize(design.vectors(pooled_df))
        targets = mask_labels_by_fold(LABEL, col("fold"), folds)
        candidates = {fold: (fold, NetworkSettings()) for fold in targets}
        networks, *trees = run_concurrently(
            pooled_df.sparkSession,
            partial(
                fit_networks,
                examples,
                design.layout,
                targets,
                candidates,
                COPIES_COLUMN,
            ),
            *[partial(_fit_fold_trees, examples, fold) for fold in targets],
        )
        return cls(design, dict(zip(targets, trees)), networks)

    def lookup(self, df: DataFrame) -> Lookup:
        """Build a lookup of ``tree_N`` and ``network_N`` predictions per distinct country, state and role in ``df``."""
        profiles_df = self.design.vectors(df.select(*CATEGORICAL_COLUMNS).distinct())
        for fold, trees in self.trees.items():
            profiles_df = trees.transform(profiles_df, f"tree_{fold}")
        network_cols = [
            network.prediction().alias(f"network_{fold}")
            for fold, network in self.networks.items()
        ]
        return Lookup.store(
            profiles_df.select(
                *CATEGORICAL_COLUMNS,
                *[f"tree_{fold}" for fold in self.trees],
                *network_cols,
            )
        )

    def predictions(self) -> dict[str, dict[int, Column]]:
        """Map ``tree_prediction`` and ``network_prediction`` to their per-fold ``lookup`` columns."""
        return {
            f"{model}_prediction": {fold: col(f"{model}_{fold}") for fold in self.trees}
            for model in _BASE_MODEL_NAMES
        }


@dataclass(frozen=True)
class StackedModel:
    """A linear ``blend`` of the tree and network predictions, each averaged across folds."""

    bases: FoldModels
    blend: LinearModel

    def predict(self, df: DataFrame) -> DataFrame:
        mean_cols = {
            name: average_predictions(list(by_fold.values()))
            for name, by_fold in self.bases.predictions().items()
        }
        averaged_df = (
            self.bases.lookup(df).attach(df, CATEGORICAL_COLUMNS).withColumns(mean_cols)
        )
        return averaged_df.select(
            "id", *mean_cols, self.blend.prediction().alias(LABEL)
        )


def train_stack(
    train_df: DataFrame, costs_df: DataFrame, macro_df: DataFrame
) -> Training:
    """Fit the base models, then learn the stacking weights from their out-of-fold predictions."""
    pooled_df = pool_rows(
        train_df,
        [
            *CATEGORICAL_COLUMNS,
            shuffled_fold("id", NUM_FOLDS).alias("fold"),
            is_for_stopping(),
        ],
        LABEL,
    )
    base_models = FoldModels.fit(
        pooled_df, StackDesign.fit(train_df, costs_df, macro_df), NUM_FOLDS
    )
    oof_cols = {
        name: out_of_fold_prediction(col("fold"), by_fold)
        for name, by_fold in base_models.predictions().items()
    }
    oof_df = (
        base_models.lookup(pooled_df)
        .attach(pooled_df, CATEGORICAL_COLUMNS)
        .withColumns(oof_cols)
    )
    moments = compute_moments(oof_df, [*oof_cols, LABEL], COPIES_COLUMN)
    meta_model = LinearModel.solve(
        moments, list(oof_cols), {LABEL: 1.0}, STACKING_PENALTY, standardise=False
    )
    weights = [
        {"input": name, "weight": weight}
        for name, weight in meta_model.coefficients.items()
    ]
    reports = {
        "stacking_weights": weights,
        "stopping": build_early_stopping_report(base_models.networks),
    }
    return Training(StackedModel(base_models, meta_model), reports)


def _fit_fold_trees(examples: DataFrame, fold: int) -> TreeEnsemble:
    total_weight = F.sum(COPIES_COLUMN)
    agg_exprs = [
        total_weight.alias(COPIES_COLUMN),
        (F.sum(col(COPIES_COLUMN) * col(LABEL)) / total_weight).alias(LABEL),
    ]
    group_key = struct(*CATEGORICAL_COLUMNS).alias("id")
    aggregated_df = (
        examples.filter(col("fold") != fold)
        .groupBy(group_key, "features")
        .agg(*agg_exprs)
    )
    return fit_boosted(
        TreeExamples.store(aggregated_df, ["features"], LABEL, COPIES_COLUMN),
        BASE_TREE_SETTINGS,
    )
