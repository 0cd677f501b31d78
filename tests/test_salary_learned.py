"""Validate the randomised salary jobs, run with their full settings, against holdout labels and invariants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tabscore.models.pooling import pool_rows
from tabscore.models.relu_network import is_for_stopping
from tabscore.models.validation import shuffled_fold
from tabscore.plans.salary.area_features import StackDesign
from tabscore.plans.salary.feature_jobs import engineered_features
from tabscore.plans.salary.stacking import FoldModels
from tabscore.plans.salary.tables import SalaryTables
from tabscore.sources.tables import read_table
from tabscore.streaming.jobs import stream_salary_predictions
from tests.comparison import delivered
from tests.plain_models import CATEGORICAL_COLUMNS, LABEL, LOCATION_COLUMNS


def test_stacking_fold_models_do_not_train_on_their_holdout_fold(spark, small_data):
    tables = SalaryTables(spark, small_data)
    train_df = tables.train.withColumn("fold", shuffled_fold("id", 2)).withColumn(
        LABEL, 1000.0 * col("fold")
    )
    pooled_df = pool_rows(
        train_df, [*CATEGORICAL_COLUMNS, "fold", is_for_stopping()], LABEL
    )
    models = FoldModels.fit(
        pooled_df, StackDesign.fit(tables.train, tables.costs, tables.macro), folds=2
    )
    predictions = (
        models.lookup(tables.test)
        .rows.select("tree_1", "network_1", "tree_2", "network_2")
        .toPandas()
    )
    assert np.allclose(predictions, [2000, 2000, 1000, 1000])
