"""Transformations on the wide price table: imputation, row-wise cost indices and medians per area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tabscore.features.impute import MedianImputer
from tabscore.functions.rowwise import row_stddev, row_mean, row_median
from tabscore.operators.columns import find_columns
from tabscore.operators.quantiles import exact_quantiles, median_specs, approx_quantiles
from tabscore.sources.tables import PRICE_PREFIX, numbered

COUNTRY = ["country"]
STATE = ["country", "state"]
PLACE = ["country", "state", "city"]
NUM_COST_CLUSTERS = 8
NUM_COMPONENTS = 5


def price_names(*numbers: int) -> list[str]:
    return numbered(PRICE_PREFIX, *numbers)


# Price columns averaged by each cost index, and those used to measure spread.
BASKETS = {
    "cost_basic": price_names(1, 2, 3, 14, 15),
    "cost_housing": price_names(16, 17, 18, 19, 20),
    "cost_transport": price_names(4, 5, 6),
    "cost_food": price_names(7, 8, 9, 10),
    "cost_entertainment": price_names(21, 22, 23, 24),
}
SPREAD_PRICES = price_names(*range(1, 21))
SPREAD_MEASURES = ["cost_std", "cost_max", "cost_min", "cost_range"]


def price_columns(costs: DataFrame) -> list[str]:
    return find_columns(costs, prefix=PRICE_PREFIX)


def impute_prices(costs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing values in ``columns`` (default: all price columns) with the column median."""
    return MedianImputer.fit(costs, columns or price_columns(costs)).transform(costs)


def with_indices(costs: DataFrame, baskets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each basket's mean price. Unless defined in ``baskets``, ``cost_overall`` is the mean of those means."""
    indices_df = costs.withColumns(
        {name: row_mean(basket) for name, basket in baskets.items()}
    )
    return (
        indices_df
        if "cost_overall" in baskets
        else indices_df.withColumn("cost_overall", row_mean(list(baskets)))
    )


def with_spread(costs: DataFrame) -> DataFrame:
    """Add ``SPREAD_MEASURES``: the row-wise sample standard deviation, max, min and range of ``SPREAD_PRICES``."""
    max_price = greatest(*SPREAD_PRICES)
    min_price = least(*SPREAD_PRICES)
    measures = [row_stddev(SPREAD_PRICES), max_price, min_price, max_price - min_price]
    return costs.withColumns(dict(zip(SPREAD_MEASURES, measures)))


def with_median_price(costs: DataFrame) -> DataFrame:
    """Add ``col_index``, the row-wise median of all price columns."""
    return costs.withColumn("col_index", row_median(price_columns(costs)))


def area_medians(
    costs: DataFrame, area: Sequence[str], columns: Sequence[str], row_count: int
) -> DataFrame:
    """Compute exact medians of ``columns`` per area, dropping null keys. ``row_count`` is the input row count."""
    return exact_quantiles(
        costs.dropna(subset=list(area)),
        median_specs(columns),
        area,
        row_count=row_count,
    )


def listed_area_medians(
    costs: DataFrame,
    area: Sequence[str],
    row_count: int | None = None,
    rank_error: float | None = None,
) -> DataFrame:
    """Return ``value_count`` and ``median_value`` in long format, with one row per area and price column.

    Rows with a null area key are dropped. Medians are approximate if ``rank_error`` is given.
    """
    columns = price_columns(costs)
    valid_df = costs.dropna(subset=list(area))
    counts = [expr(f"count({name}) as count_{name}") for name in columns]
    if rank_error is None:
        medians = exact_quantiles(
            valid_df, median_specs(columns), area, counts, row_count
        )
    else:
        medians = approx_quantiles(
            valid_df, median_specs(columns), rank_error, area, counts
        )
    struct_exprs = map(
        "struct('{0}' as column_name, count_{0} as value_count, {0} as median_value)".format,
        columns,
    )
    return medians.selectExpr(*area, f"inline(array({', '.join(struct_exprs)}))")
