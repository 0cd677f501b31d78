"""Missing value imputation for numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tabscore.functions.literals import sql_double, sql_name
from tabscore.operators.quantiles import column_medians


@dataclass(frozen=True)
class MedianImputer:
    """Fills nulls with each column's exact training median, converting the column to double.

    Columns that are all null in training are left unchanged.
    """

    medians: dict[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        weight: str | None = None,
        row_count: int | None = None,
    ) -> Self:
        medians = column_medians(rows, columns, weight, row_count)
        return cls(
            {name: median for name, median in medians.items() if median is not None}
        )

    @property
    def columns(self) -> list[str]:
        """The columns with a fitted median, which contain no nulls after ``transform``."""
        return list(self.medians)

    def transform(self, rows: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({sql_name(name)}, {sql_double(median)}) as {sql_name(name)}"
            for name, median in self.medians.items()
        }
        return rows.selectExpr(
            *[fill_exprs.get(name, sql_name(name)) for name in rows.columns]
        )
