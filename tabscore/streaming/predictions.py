"""Streaming inference for salary models."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabscore.plans.salary.forecast import SAVED_MODEL, SalaryModel
from tabscore.plans.salary.saved_models import load_salary_model
from tabscore.sources.outputs import Outputs
from tabscore.streaming.tables import AppendOnlyTable


class StreamingPredictions:
    """Appends predictions from a model that is fitted once and saved, so every restart uses the same model."""

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.predictions = AppendOnlyTable(
            outputs.spark,
            outputs.path("predictions"),
            "id bigint, salary_average double",
        )

    def writer(self, df: DataFrame, fit: Callable[[], SalaryModel]) -> DataStreamWriter:
        """Return the predictions writer, calling ``fit`` only if no saved model exists yet."""
        if not self.outputs.has(SAVED_MODEL):
            self.outputs.write_model(SAVED_MODEL, fit())
        return self.predictions.writer(
            load_salary_model(self.outputs.spark, self.outputs.folder).predict(df)
        )

    def read(self) -> DataFrame:
        return self.predictions.read()
