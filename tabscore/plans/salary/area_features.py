"""City-independent features. These generalise best because most test rows are in cities unseen during training."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabscore.features.components import PrincipalComponents
from tabscore.features.encode import CountEncoder, OneHotEncoder
from tabscore.features.impute import MedianImputer
from tabscore.features.scale import Standardizer
from tabscore.functions.text import group_labels
from tabscore.models.clusters import Clusters
from tabscore.models.examples import FeatureLayout
from tabscore.operators.lookups import FallbackLevel, Lookup, join_with_fallback
from tabscore.operators.quantiles import column_medians
from tabscore.plans.costs import prices
from tabscore.plans.costs.prices import COUNTRY, STATE
from tabscore.plans.salary.tables import CATEGORICAL_COLUMNS
from tabscore.session import run_concurrently
from tabscore.sources.tables import numbered
from tabscore.storage import materialize

# Roles by department, and default values for an unknown country, role or area.
DEPARTMENTS = {
    "Finance": [
        "accountant",
        "budget-finance-analyst",
        "treasury-analyst",
        "payroll-specialist",
    ],
    "Operations": ["procurement-specialist", "supply-chain-specialist"],
    "HR": ["specialist-human-resources"],
    "Marketing": ["marketing-specialist"],
    "Tech": ["automation-analyst"],
}
DEFAULT_DEPARTMENT = "Other"
DEFAULT_MACRO = {"gdp_ppp": 35000.0, "tech_score": 5.0}
DEFAULT_ROLE_COUNT = 10
DEFAULT_CLUSTER = 4.0


@dataclass(frozen=True)
class StateCosts:
    """Median prices for each non-null state."""

    columns: list[str]
    states: Lookup

    @classmethod
    def fit(
        cls, costs: DataFrame, price_count: int, gaps_from: Literal["states", "rows"]
    ) -> Self:
        """Compute state medians, imputing nulls with the median across states or cost rows, per ``gaps_from``."""
        columns = prices.price_columns(costs)[:price_count]
        row_count = costs.count()
        states = Lookup.store(prices.area_medians(costs, STATE, columns, row_count))
        imputer = MedianImputer.fit(
            states.rows if gaps_from == "states" else costs,
            columns,
            row_count=row_count,
        )
        return cls(columns, states.view(imputer.transform))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.states.join(df, STATE)


class DesignSettings(NamedTuple):
    price_count: int
    gaps_from: Literal["states", "rows"]
    null_category: str | None


RIDGE_DESIGN = DesignSettings(price_count=10, gaps_from="states", null_category=None)
NETWORK_DESIGN = DesignSettings(
    price_count=15, gaps_from="rows", null_category="missing"
)


@dataclass(frozen=True)
class StateComponents:
    """Adds standardised principal components ``z_N`` of state prices and optionally fills null categories."""

    costs: StateCosts
    components: PrincipalComponents
    null_category: str | None

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame, settings: DesignSettings) -> Self:
        state_costs = StateCosts.fit(costs, settings.price_count, settings.gaps_from)
        return cls(
            state_costs,
            _fit_components(state_costs, _count_category_combinations(train)),
            settings.null_category,
        )

    @property
    def columns(self) -> list[str]:
        return numbered("z_", *range(1, len(self.components.directions) + 1))

    def transform(self, df: DataFrame) -> DataFrame:
        """Compute the components once per state, then join them to ``df``."""
        states = self.costs.states.view(
            partial(self.components.transform, prefix="z_", standardise=True)
        )
        projected_df = states.join_or_default(
            df, STATE, self.components.of_blank_row("z_", standardise=True)
        )
        return _fill_null_categories(projected_df, self.null_category)


@dataclass(frozen=True)
class StateDesign:
    """Design matrix of standardised state-price principal components ``z_N`` and one-hot country, state and role."""

    costs: StateCosts
    components: PrincipalComponents
    indicators: OneHotEncoder
    null_category: str | None

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame, settings: DesignSettings) -> Self:
        """Fit on row counts grouped by country, state and role, so ``train`` is scanned only once."""
        spark = train.sparkSession
        state_costs, category_counts_df = run_concurrently(
            spark,
            partial(StateCosts.fit, costs, settings.price_count, settings.gaps_from),
            partial(_count_category_combinations, train),
        )
        filled_df = _fill_null_categories(category_counts_df, settings.null_category)
        components, encoder = run_concurrently(
            spark,
            partial(_fit_components, state_costs, category_counts_df),
            partial(
                OneHotEncoder.fit,
                filled_df,
                CATEGORICAL_COLUMNS,
                first_slot=prices.NUM_COMPONENTS,
                weight="count",
            ),
        )
        return cls(state_costs, components, encoder, settings.null_category)

    @property
    def layout(self) -> FeatureLayout:
        component_cols = numbered("z_", *range(1, self.indicators.first_slot + 1))
        return FeatureLayout(
            component_cols, self.indicators.slot_columns, self.indicators.width
        )

    def transform(self, df: DataFrame) -> DataFrame:
        projected_df = StateComponents(
            self.costs, self.components, self.null_category
        ).transform(df)
        return self.indicators.transform(projected_df)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Apply ``transform`` and assemble the features into an MLlib vector column, ``features``."""
        return self.indicators.with_vector(self.transform(df), self.layout.numbers)


@dataclass(frozen=True)
class AreaCosts:
    """Median cost metrics by state, falling back to the country median and then the global median."""

    states: Lookup
    countries: Lookup
    world: dict[str, float | None]

    @classmethod
    def fit(cls, metrics_df: DataFrame, columns: list[str]) -> Self:
        row_count = metrics_df.count()
        states, countries, global_medians = run_concurrently(
            metrics_df.sparkSession,
            lambda: Lookup.store(
                prices.area_medians(metrics_df, STATE, columns, row_count)
            ),
            lambda: Lookup.store(
                prices.area_medians(metrics_df, COUNTRY, columns, row_count)
            ),
            lambda: column_medians(metrics_df, columns, row_count=row_count),
        )
        return cls(states, countries, global_medians)

    @classmethod
    def with_cost_types(cls, costs: DataFrame) -> Self:
        """Fit ``col_index`` and the k-means ``cluster`` per area. Unknown countries default to a middle cluster."""
        imputer = MedianImputer.fit(costs, prices.price_columns(costs))
        metric_cols = ["col_index", "cluster"]
        imputed_df = imputer.transform(costs)
        clustered_df = Clusters.fit(
            imputed_df, imputer.columns, prices.NUM_COST_CLUSTERS
        ).transform(prices.with_median_price(imputed_df))
        area_costs = cls.fit(
            materialize(clustered_df.select(*STATE, *metric_cols)), metric_cols
        )
        return replace(
            area_costs, world=area_costs.world | {"cluster": DEFAULT_CLUSTER}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        levels = [
            FallbackLevel("state", STATE, self.states),
            FallbackLevel("country", COUNTRY, self.countries),
        ]
        global_defaults = {
            name: lit(value).cast("double") for name, value in self.world.items()
        }
        return join_with_fallback(df, levels, global_defaults)


@dataclass(frozen=True)
class CountryRoleFeatures:
    """Adds macroeconomic features by country, and the department and training row count by role."""

    macro: Lookup
    roles: CountEncoder

    @classmethod
    def fit(cls, train: DataFrame, macro: DataFrame) -> Self:
        return cls(
            Lookup.measure(macro), CountEncoder.fit(train, "role", DEFAULT_ROLE_COUNT)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.roles.transform(
            self.macro.join_or_default(df, COUNTRY, DEFAULT_MACRO)
        ).withColumns(
            {
                "wealth_index": col("gdp_ppp") * col("tech_score"),
                "department": group_labels(
                    col("role"), DEPARTMENTS, DEFAULT_DEPARTMENT
                ),
            }
        )


@dataclass(frozen=True)
class StackDesign:
    """Stacked model design matrix: standardised cost, cluster, country and role features, then one-hot categories."""

    areas: AreaCosts
    figures: CountryRoleFeatures
    scaling: Standardizer
    indicators: OneHotEncoder

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame, macro: DataFrame) -> Self:
        spark = train.sparkSession
        numeric_cols = [
            "col_index",
            "cluster",
            *DEFAULT_MACRO,
            "wealth_index",
            "role_count",
        ]
        area_costs, country_role_features = run_concurrently(
            spark,
            partial(AreaCosts.with_cost_types, costs),
            partial(CountryRoleFeatures.fit, train, macro),
        )
        features_df = _with_area_and_role_features(
            train, area_costs, country_role_features
        )
        scaler, encoder = run_concurrently(
            spark,
            partial(Standardizer.fit, features_df, numeric_cols),
            partial(
                OneHotEncoder.fit,
                features_df,
                [*CATEGORICAL_COLUMNS, "department"],
                first_slot=len(numeric_cols),
            ),
        )
        return cls(area_costs, country_role_features, scaler, encoder)

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(
            list(self.scaling.means),
            self.indicators.slot_columns,
            self.indicators.width,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.indicators.transform(
            self.scaling.transform(
                _with_area_and_role_features(df, self.areas, self.figures)
            )
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Apply ``transform`` and assemble the features into an MLlib vector column, ``features``."""
        return self.indicators.with_vector(self.transform(df), self.layout.numbers)


def _count_category_combinations(train: DataFrame) -> DataFrame:
    return materialize(train.groupBy(*CATEGORICAL_COLUMNS).count())


def _fit_components(costs: StateCosts, profiles: DataFrame) -> PrincipalComponents:
    return PrincipalComponents.fit(
        costs.transform(profiles), costs.columns, prices.NUM_COMPONENTS, weight="count"
    )


def _fill_null_categories(df: DataFrame, name: str | None) -> DataFrame:
    return df if name is None else df.fillna(name, CATEGORICAL_COLUMNS)


def _with_area_and_role_features(
    df: DataFrame, area_costs: AreaCosts, country_role_features: CountryRoleFeatures
) -> DataFrame:
    return country_role_features.transform(area_costs.transform(df)).withColumn(
        "cluster", col("cluster").cast("int")
    )
