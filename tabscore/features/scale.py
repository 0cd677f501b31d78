"""Feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabscore.functions.literals import sql_double, sql_name


@dataclass(frozen=True)
class Standardizer:
    """Subtracts the training mean and divides by the population standard deviation, or by 1 for a constant column."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        agg_exprs = [
            "struct(min({0}), max({0}), avg({0}), stddev_pop({0}))".format(
                sql_name(name)
            )
            for name in columns
        ]
        means, stddevs = {}, {}
        for name, (min_value, max_value, mean, stddev) in zip(
            columns, rows.selectExpr(*agg_exprs).first()
        ):
            # Detect constant columns by min == max, since floating-point error can give them a tiny nonzero stddev.
            means[name], stddevs[name] = (
                (float(min_value or 0), 1.0)
                if min_value == max_value
                else (mean, stddev)
            )
        return cls(means, stddevs)

    def transform(self, rows: DataFrame) -> DataFrame:
        scaled_cols = {
            name: expr(
                f"({sql_name(name)} - {sql_double(mean)}) / {sql_double(self.deviations[name])}"
            )
            for name, mean in self.means.items()
        }
        return rows.withColumns(scaled_cols)
