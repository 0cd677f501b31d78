"""Tests for tuning, saving and reloading the neural network as a single MLlib pipeline."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, col

from tabscore.features.encode import OneHotEncoder
from tabscore.models.examples import FeatureLayout
from tabscore.models.relu_network import fit_networks
from tabscore.plans.salary.area_features import NETWORK_DESIGN, StateComponents
from tabscore.plans.salary.networks import sample_settings
from tabscore.plans.salary.tables import SalaryTables
from tabscore.plans.salary.tuning import tune_network
from tabscore.storage import materialize
from tests.comparison import assert_rows, delivered
from tests.plain_models import CATEGORICAL_COLUMNS, LABEL


def test_tuning_matches_manual_cross_validation_on_unpooled_rows(
    spark, small_data, output_dir
):
    tables = SalaryTables(spark, small_data)
    candidates = [params._replace(most_epochs=8) for params in sample_settings(3, 1)]
    tuning = tune_network(tables.train, tables.costs, candidates, folds=2)

    components = StateComponents.fit(tables.train, tables.costs, NETWORK_DESIGN)
    train_df = materialize(components.transform(tables.train))
    fold_errors = []
    for fold_ids in np.array_split(sorted(row.id for row in train_df.collect()), 2):
        in_fold = col("id").between(int(fold_ids[0]), int(fold_ids[-1]))
        encoder = OneHotEncoder.fit(
            train_df.filter(~in_fold), CATEGORICAL_COLUMNS, first_slot=5
        )
        encoded_df = encoder.transform(train_df)
        layout = FeatureLayout(components.columns, encoder.slot_columns, encoder.width)
        networks = fit_networks(
            encoded_df.filter(~in_fold),
            layout,
            {0: col(LABEL)},
            {params: (0, params) for params in candidates},
        )
        mse_exprs = [
            avg((networks[params].prediction() - col(LABEL)) ** 2)
            for params in candidates
        ]
        fold_errors.append(encoded_df.filter(in_fold).agg(*mse_exprs).first())
    assert tuning.errors == pytest.approx(np.mean(fold_errors, axis=0), rel=1e-4)
    assert tuning.winner == np.mean(fold_errors, axis=0).argmin()
    assert (
        tuning.model.pipeline.stages[2].fitted.network.sizes[1:-1]
        == candidates[tuning.winner].hidden
    )

    tuning.model.pipeline.save(output_dir)
    reloaded_predictions_df = (
        PipelineModel.load(output_dir).transform(tables.test).select("id", LABEL)
    )
    assert_rows(
        reloaded_predictions_df,
        tuning.model.predict(tables.test).collect(),
        tolerance=0,
    )
