"""Features based on city-level costs and category frequencies in the training data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, log1p, when

from tabscore.features.encode import FrequencyEncoder
from tabscore.features.impute import MedianImputer
from tabscore.functions.numeric import safe_sqrt
from tabscore.operators.columns import union_with_source
from tabscore.operators.lookups import Lookup
from tabscore.plans.costs.prices import (
    BASKETS,
    PLACE,
    SPREAD_MEASURES,
    SPREAD_PRICES,
    price_names,
    with_indices,
    with_spread,
)
from tabscore.plans.salary.tables import LABEL
from tabscore.session import run_concurrently
from tabscore.storage import materialize

# Price columns that make up each cost index in the four-, six- and eleven-feature models.
BASELINE_BASKETS = {
    "cost_overall": price_names(*range(1, 11)),
    "cost_basic": BASKETS["cost_basic"],
}
SIX_FEATURE_BASKETS = {
    "cost_basic": BASKETS["cost_basic"],
    "cost_housing": price_names(1),
    "cost_transport": price_names(2),
}
COMPACT_BASKETS = {
    "cost_basic": price_names(1, 2, 3),
    "cost_housing": price_names(14, 15, 16),
    "cost_transport": price_names(4, 5),
}

DERIVED_FEATURES: dict[str, Callable[[], Column]] = {
    "cost_role_interaction": lambda: col("cost_overall") * col("role_freq"),
    "cost_housing_role": lambda: col("cost_housing") * col("role_freq"),
    "cost_transport_role": lambda: col("cost_transport") * col("role_freq"),
    "log_cost_overall": lambda: log1p("cost_overall"),
    "log_cost_housing": lambda: log1p("cost_housing"),
    "sqrt_cost_basic": lambda: safe_sqrt(col("cost_basic")),
}
COMPACT_DERIVED_FEATURES = [
    "cost_role_interaction",
    "cost_housing_role",
    "log_cost_overall",
    "sqrt_cost_basic",
]


@dataclass(frozen=True)
class CityCosts:
    """Adds cost metrics with a null-safe join on location. Unmatched rows are imputed with the training medians."""

    measures: list[str]
    places: Lookup
    unlisted: MedianImputer

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        costs: DataFrame,
        baskets: Mapping[str, Sequence[str]],
        spread: bool = False,
    ) -> Self:
        required_cols = {
            price for basket in baskets.values() for price in basket
        } | set(SPREAD_PRICES if spread else [])
        cost_row_count = costs.count()
        price_imputer = MedianImputer.fit(
            costs, sorted(required_cols), row_count=cost_row_count
        )
        # A single-price index falls back to the basic basket if that price is missing from every row.
        baskets = {
            name: (
                baskets["cost_basic"]
                if len(basket) == 1 and basket[0] not in price_imputer.columns
                else basket
            )
            for name, basket in baskets.items()
        }
        indices_df = with_indices(price_imputer.transform(costs), baskets)
        metric_cols = list(
            dict.fromkeys(
                [*baskets, "cost_overall", *(SPREAD_MEASURES if spread else [])]
            )
        )
        # A single aggregation averages duplicate locations to prevent join fan-out, and counts training rows per
        # location so that the training medians can be computed without rescanning the training data.
        sources = {
            "costs": with_spread(indices_df) if spread else indices_df,
            "train": train.select(*PLACE),
        }
        agg_exprs = [f"avg({name}) as {name}" for name in metric_cols]
        agg_exprs += [f"count_if(source = '{name}') as {name}_rows" for name in sources]
        aggregated_df = (
            union_with_source(sources, "source")
            .groupBy(*PLACE)
            .agg(*map(expr, agg_exprs))
        )
        lookup = Lookup.store(aggregated_df.filter("costs_rows > 0").drop("costs_rows"))
        unmatched_imputer = MedianImputer.fit(
            lookup.rows.filter("train_rows > 0"),
            metric_cols,
            "train_rows",
            cost_row_count,
        )
        return cls(metric_cols, lookup.select(*PLACE, *metric_cols), unmatched_imputer)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.unlisted.transform(self.places.attach(df, PLACE))


@dataclass(frozen=True)
class LinearFeatures:
    """Cost indices, role frequency, and the interaction between role frequency and overall cost."""

    costs: CityCosts
    roles: FrequencyEncoder

    @classmethod
    def fit_transform(
        cls, train: DataFrame, costs: DataFrame, baskets: Mapping[str, Sequence[str]]
    ) -> tuple[Self, DataFrame]:
        """Return the fitted transformer and the training ``id``, salary and features, joined once and materialised.

        For training rows only, a null role has both role features imputed with the medians of the remaining rows.
        """
        city_costs, role_encoder = run_concurrently(
            train.sparkSession,
            partial(CityCosts.fit, train, costs, baskets),
            partial(FrequencyEncoder.fit, train, ["role"]),
        )
        features = cls(city_costs, role_encoder)
        role_exprs = {
            name: when(isnotnull("role"), col(name))
            for name in ("role_freq", "cost_role_interaction")
        }
        features_df = materialize(
            features.transform(train)
            .withColumns(role_exprs)
            .select("id", LABEL, *features.names)
        )
        return features, MedianImputer.fit(
            features_df, list(role_exprs), row_count=role_encoder.training_rows
        ).transform(features_df)

    @property
    def names(self) -> list[str]:
        return list(
            dict.fromkeys(
                [
                    "cost_overall",
                    *self.costs.measures,
                    "role_freq",
                    "cost_role_interaction",
                ]
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_df = self.roles.transform(self.costs.transform(df))
        return encoded_df.withColumn(
            "cost_role_interaction", DERIVED_FEATURES["cost_role_interaction"]()
        )


@dataclass(frozen=True)
class EngineeredFeatures:
    """Cost metrics, category frequencies, interactions, and log and sqrt transforms: 19 features, or 11 if compact."""

    costs: CityCosts
    shares: FrequencyEncoder
    derived: list[str]

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame, compact: bool = False) -> Self:
        baskets, derived_cols = (
            (COMPACT_BASKETS, COMPACT_DERIVED_FEATURES)
            if compact
            else (BASKETS, list(DERIVED_FEATURES))
        )
        city_costs, encoder = run_concurrently(
            train.sparkSession,
            partial(CityCosts.fit, train, costs, baskets, spread=not compact),
            partial(FrequencyEncoder.fit, train, ["role", "country", "state"]),
        )
        return cls(city_costs, encoder, derived_cols)

    @property
    def names(self) -> list[str]:
        return [
            *self.costs.measures,
            "role_freq",
            *self.derived,
            "country_freq",
            "state_freq",
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_df = self.shares.transform(self.costs.transform(df))
        return encoded_df.withColumns(
            {name: DERIVED_FEATURES[name]() for name in self.derived}
        )
