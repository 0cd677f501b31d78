"""Batch inference using a model saved by a salary job."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.salary.distillation import LinearStudent, NetworkStudent
from tabscore.plans.salary.forecast import SAVED_MODEL, SalaryModel
from tabscore.plans.salary.linear_models import BaselineModel, SixFeatureModel
from tabscore.plans.salary.networks import StateNetwork
from tabscore.plans.salary.ridge_models import StateRidge
from tabscore.plans.salary.stacking import StackedModel
from tabscore.plans.salary.teachers import TreeModel
from tabscore.plans.salary.tuning import TunedNetwork
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table

_SINGLE_MODELS = (
    BaselineModel
    | SixFeatureModel
    | StateRidge
    | StateNetwork
    | TunedNetwork
    | TreeModel
)
_ENSEMBLE_MODELS = LinearStudent | NetworkStudent | StackedModel


def load_salary_model(spark: SparkSession, model_dir: str) -> SalaryModel:
    """Load the latest model of any supported type from ``model_dir``, the ``output_dir`` of a salary job."""
    return Outputs(spark, model_dir).read_model(
        SAVED_MODEL, _SINGLE_MODELS | _ENSEMBLE_MODELS
    )


def predict_salaries(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict salaries for ``salary_test`` using the model saved in ``model_dir``."""
    return load_salary_model(spark, model_dir).predict(
        read_table(spark, data_dir, "salary_test")
    )
