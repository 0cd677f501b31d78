"""Jobs over ``cost_of_living``, which has 24 price columns per location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabscore.features.components import PrincipalComponents
from tabscore.features.impute import MedianImputer
from tabscore.functions.rowwise import row_count
from tabscore.models.clusters import Clusters
from tabscore.operators.columns import find_columns, union_with_source
from tabscore.operators.stats import summarise_columns
from tabscore.plans.costs import prices
from tabscore.session import run_concurrently
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table


def cost_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price column: counts, range, mean, exact median, and population and sample standard deviation."""
    profile = summarise_columns(*_read_costs(spark, data_dir))
    return profile.withColumnsRenamed(
        {name: f"{name}_value" for name in ("min", "max", "mean", "median")}
    )


def cost_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city prices to exact medians per state and per country."""
    costs = read_table(spark, data_dir, "cost_of_living")
    num_rows = costs.count()
    areas = {"state": prices.STATE, "country": prices.COUNTRY}
    medians = run_concurrently(
        spark,
        *[
            partial(prices.listed_area_medians, costs, area, num_rows)
            for area in areas.values()
        ],
    )
    return union_with_source(dict(zip(areas, medians)), "level")


def approx_cost_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median of every price per country in one pass, within a guaranteed rank error."""
    costs = read_table(spark, data_dir, "cost_of_living")
    medians = prices.listed_area_medians(costs, prices.COUNTRY, rank_error=rank_error)
    return medians.withColumnRenamed("value_count", "n")


def impute_cost_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing prices with the exact column median. Saves the fitted ``imputer``."""
    costs, columns = _read_costs(spark, data_dir)
    imputer = MedianImputer.fit(costs, columns)
    Outputs(spark, output_dir).write_model("imputer", imputer)
    missing_count = len(imputer.columns) - row_count(imputer.columns)
    return imputer.transform(
        costs.select("cost_id", *columns, missing_count.alias("filled_count"))
    )


def cost_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost indices and measures of spread from each row's prices."""
    indices_df = prices.with_indices(
        prices.impute_prices(read_table(spark, data_dir, "cost_of_living")),
        prices.BASKETS,
    )
    stats_df = prices.with_median_price(prices.with_spread(indices_df))
    return stats_df.select(
        "cost_id", *prices.BASKETS, "cost_overall", *prices.SPREAD_MEASURES, "col_index"
    )


def cost_principal_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = prices.NUM_COMPONENTS,
) -> DataFrame:
    """Project each row's prices onto the top principal components. Saves the fitted ``components``."""
    costs, columns = _read_costs(spark, data_dir)
    model = PrincipalComponents.fit(costs, columns, components)
    Outputs(spark, output_dir).write_model("components", model)
    projected = model.transform(costs, "col_pca_")
    return projected.select("cost_id", *find_columns(projected, prefix="col_pca_"))


def cost_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = prices.NUM_COST_CLUSTERS,
) -> DataFrame:
    """Cluster rows by price with k-means, ordering clusters from lowest to highest cost. Saves the ``centres``."""
    costs, columns = _read_costs(spark, data_dir)
    imputer = MedianImputer.fit(costs, columns)
    imputed = imputer.transform(costs)
    model = Clusters.fit(imputed, imputer.columns, clusters)
    Outputs(spark, output_dir).write_model("centres", model)
    return model.transform(imputed).select(
        "cost_id", col("cluster").alias("city_cluster"), "distance"
    )


def _read_costs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    costs = read_table(spark, data_dir, "cost_of_living")
    return costs, prices.price_columns(costs)
