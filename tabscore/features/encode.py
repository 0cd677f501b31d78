"""Categorical encoders. Per-category state is stored in lookup tables, so there is no limit on cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import feature as mllib
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
)

from tabscore.operators.columns import union_with_source
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import add_row_numbers
from tabscore.operators.quantiles import Quantile, exact_quantiles
from tabscore.operators.stats import value_counts
from tabscore.storage import materialize


@dataclass(frozen=True)
class FrequencyEncoder:
    """Adds ``COLUMN_freq``, the fraction of all training rows with the same value.

    Null and unseen values fall back to the median frequency of the column's distinct values.
    """

    shares: dict[str, Lookup]
    fallbacks: dict[str, float | None]
    training_rows: int

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        total = rows.count()
        counts_df = value_counts(rows, columns).filter("value is not null")
        freq_df = materialize(
            counts_df.select(
                "column_name", "value", (col("row_count") / total).alias("share")
            )
        )
        medians_df = exact_quantiles(
            freq_df, {"median": Quantile("share")}, ["column_name"], row_count=total
        )
        fallbacks = dict.fromkeys(columns) | dict(medians_df.collect())
        return cls(Lookup.split(freq_df, "column_name", columns), fallbacks, total)

    def transform(self, rows: DataFrame) -> DataFrame:
        encoded_df = rows
        for column, lookup in self.shares.items():
            renamed_lookup = lookup.select(
                col("value").alias(column), col("share").alias(f"{column}_freq")
            )
            encoded_df = renamed_lookup.join(encoded_df, [column], history=rows)
        fill_values = {
            f"{column}_freq": freq
            for column, freq in self.fallbacks.items()
            if freq is not None
        }
        return encoded_df.fillna(fill_values) if fill_values else encoded_df


@dataclass(frozen=True)
class CountEncoder:
    """Adds ``COLUMN_count``, the number of training rows with the same value, or ``default`` if null or unseen."""

    column: str
    counts: Lookup
    default: int

    @classmethod
    def fit(cls, rows: DataFrame, column: str, default: int) -> Self:
        return cls(
            column,
            Lookup.store(rows.groupBy(column).agg(count("*").alias(f"{column}_count"))),
            default,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.counts.join_or_default(
            rows, [self.column], {f"{self.column}_count": self.default}
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """Assigns a one-hot vector slot to each (column, value) seen in training; ``COLUMN_slot`` is a row's active slot.

    Slots are ordered by column, then by value in code point order with nulls last.
    Unseen values get no slot.
    """

    slots: dict[str, Lookup]
    first_slot: int
    width: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        first_slot: int = 0,
        weight: str | None = None,
    ) -> Self:
        column_order = array_position(lit(list(columns)), col("column_name"))
        numbered_df, num_slots = add_row_numbers(
            value_counts(rows, columns, weight), [column_order, asc_nulls_last("value")]
        )
        slot = (col("position") + (first_slot - 1)).cast("int")
        slots_df = numbered_df.select(
            "column_name",
            col("value").alias("category"),
            slot.alias("slot"),
            "row_count",
        )
        return cls(
            Lookup.split(slots_df, "column_name", columns),
            first_slot,
            first_slot + num_slots,
        )

    @property
    def slot_columns(self) -> list[str]:
        return [f"{column}_slot" for column in self.slots]

    def categories(self) -> DataFrame:
        """Return one row per slot: ``column_name``, ``category``, ``slot`` and its training ``row_count``."""
        return union_with_source(
            {column: lookup.rows for column, lookup in self.slots.items()},
            "column_name",
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        for column, lookup in self.slots.items():
            renamed_lookup = lookup.select(
                col("category").alias(column), col("slot").alias(f"{column}_slot")
            )
            rows = renamed_lookup.attach(rows, [column])
        return rows

    def with_vector(
        self, encoded_df: DataFrame, leading: Sequence[str], name: str = "features"
    ) -> DataFrame:
        """Add an MLlib vector of size ``width``: the numeric ``leading`` columns (nulls as 0), then the indicators."""
        if len(leading) != self.first_slot:
            raise ValueError(
                f"the indicators start after {self.first_slot} numbers, not {len(leading)}"
            )
        cardinalities = dict(self.categories().groupBy("column_name").count().collect())
        index_cols, offset = {}, self.first_slot
        for column in (column for column in self.slots if column in cardinalities):
            # Unseen values map to an extra index, which the encoder drops. Cardinality metadata avoids a scan in fit.
            index = coalesce(col(f"{column}_slot") - offset, lit(cardinalities[column]))
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": cardinalities[column] + 1}
            }
            index_cols[f"_{column}_index"] = index.alias(
                f"_{column}_index", metadata=metadata
            )
            offset += cardinalities[column]
        df = encoded_df.fillna(0, list(leading)).select("*", *index_cols.values())
        vector_cols = [f"{index}_vector" for index in index_cols]
        if index_cols:
            df = (
                mllib.OneHotEncoder(inputCols=list(index_cols), outputCols=vector_cols)
                .fit(df)
                .transform(df)
            )
        assembled_df = mllib.VectorAssembler(
            inputCols=[*leading, *vector_cols], outputCol=name
        ).transform(df)
        return assembled_df.drop(*index_cols, *vector_cols).withMetadata(
            name, {"ml_attr": {"num_attrs": self.width}}
        )
