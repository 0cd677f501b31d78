"""Input tables for the salary prediction task."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.columns import union_with_source
from tabscore.sources.tables import has_table, read_table

LABEL = "salary_average"
CATEGORICAL_COLUMNS = ["country", "state", "role"]
MIN_SALARY = 1000
NUM_FOLDS = 5


class SalaryTables:
    """Lazily loaded tables from a data directory, stored as Parquet or CSV with a header."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def train(self) -> DataFrame:
        """Training rows with a non-null salary."""
        return self._read("salary_train").filter(f"{LABEL} is not null")

    @cached_property
    def test(self) -> DataFrame:
        return self._read("salary_test")

    @cached_property
    def both(self) -> DataFrame:
        """Union of the training and test rows, with a ``split`` column identifying the source."""
        return union_with_source({"train": self.train, "test": self.test}, "split")

    @cached_property
    def costs(self) -> DataFrame:
        return self._read("cost_of_living")

    @cached_property
    def macro(self) -> DataFrame:
        return self._read("country_macro")

    @cached_property
    def truth(self) -> DataFrame | None:
        """Ground-truth test salaries, if present. Only the organiser has them, and they must not leak into models."""
        return (
            self._read("salary_truth")
            if has_table(self.spark, self.data_dir, "salary_truth")
            else None
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
