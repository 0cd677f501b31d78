"""Hyperparameter tuning of the salary network as one MLlib pipeline that is cross-validated, refitted and saved."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from tabscore.features.encode import OneHotEncoder
from tabscore.models.network_regressor import NetworkRegressor
from tabscore.models.pooling import COPIES_COLUMN, pool_rows
from tabscore.models.relu_network import NetworkSettings, is_for_stopping
from tabscore.models.stages import (
    FittedStage,
    PooledMseEvaluator,
    SharedPrefixPipeline,
    Stage,
)
from tabscore.models.validation import ordered_fold
from tabscore.plans.salary.area_features import NETWORK_DESIGN, StateComponents
from tabscore.plans.salary.forecast import floored
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS, LABEL
from tabscore.session import run_concurrently
from tabscore.storage import materialize

_MAX_CONCURRENT_EVALUATIONS = 8


@dataclass(frozen=True)
class SalaryFloor:
    """Sets the salary column to ``prediction``, clipped to a minimum of ``lowest``."""

    lowest: float

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LABEL, floored(df["prediction"], self.lowest))


@dataclass(frozen=True)
class TunedNetwork:
    """End-to-end MLlib model for raw rows: state components, one-hot encoding, network with scaling, salary floor."""

    pipeline: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df).select("id", LABEL)


class TuningResult(NamedTuple):
    """Cross-validated MSE per candidate, the index of the best one (first on ties), and its refitted ``model``."""

    errors: list[float]
    winner: int
    model: TunedNetwork


def tune_network(
    train_df: DataFrame,
    costs_df: DataFrame,
    candidates: Sequence[NetworkSettings],
    folds: int,
) -> TuningResult:
    """Cross-validate the candidates over folds in id order and refit the best one.

    State components are fitted once; all other stages are fitted per fold, excluding the validation fold.
    Rows with identical model inputs are pooled first, so the search itself never scans the training table.
    """
    if not candidates:
        raise ValueError("there must be at least one candidate")

    def pool_training_rows() -> DataFrame:
        fold = (ordered_fold(train_df, "id", folds) - 1).alias("fold")
        return pool_rows(
            train_df, [*CATEGORICAL_COLUMNS, fold, is_for_stopping()], LABEL
        )

    fit_components = partial(StateComponents.fit, train_df, costs_df, NETWORK_DESIGN)
    components, pooled_df = run_concurrently(
        train_df.sparkSession, fit_components, pool_training_rows
    )
    encoder = Stage(
        OneHotEncoder.fit,
        CATEGORICAL_COLUMNS,
        first_slot=len(components.columns),
        weight=COPIES_COLUMN,
    )
    slot_cols = [f"{column}_slot" for column in CATEGORICAL_COLUMNS]
    network = NetworkRegressor(
        numberCols=components.columns,
        slotCols=slot_cols,
        labelCol=LABEL,
        weightCol=COPIES_COLUMN,
    )
    cv_model = CrossValidator(
        estimator=SharedPrefixPipeline(stages=[encoder, network]),
        estimatorParamMaps=[network.param_map(settings) for settings in candidates],
        evaluator=PooledMseEvaluator(LABEL),
        numFolds=folds,
        foldCol="fold",
        parallelism=_MAX_CONCURRENT_EVALUATIONS,
    ).fit(materialize(components.transform(pooled_df)))
    pipeline_model = PipelineModel(
        [
            FittedStage(components),
            *cv_model.bestModel.stages,
            FittedStage(SalaryFloor(0.0)),
        ]
    )
    return TuningResult(
        list(map(float, cv_model.avgMetrics)),
        int(np.argmin(cv_model.avgMetrics)),
        TunedNetwork(pipeline_model),
    )
