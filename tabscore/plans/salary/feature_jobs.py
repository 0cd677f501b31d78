"""Jobs that profile, enrich, encode and split the salary data. Test rows are never used for fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, when

from tabscore.features.encode import FrequencyEncoder, OneHotEncoder
from tabscore.features.scale import Standardizer
from tabscore.functions.rowwise import row_mean
from tabscore.models.validation import SEED, is_held_out, ordered_fold, shuffled_fold
from tabscore.operators.columns import union_with_source
from tabscore.operators.joins import left_join_null_safe
from tabscore.operators.lookups import attach
from tabscore.operators.stats import summarise, value_counts
from tabscore.plans.costs import prices
from tabscore.plans.salary.area_features import (
    NETWORK_DESIGN,
    RIDGE_DESIGN,
    AreaCosts,
    CountryRoleFeatures,
    StateCosts,
    StateDesign,
)
from tabscore.plans.salary.city_features import (
    BASELINE_BASKETS,
    EngineeredFeatures,
    LinearFeatures,
)
from tabscore.plans.salary.tables import (
    CATEGORICAL_COLUMNS,
    NUM_FOLDS,
    LABEL,
    SalaryTables,
)
from tabscore.sources.csv_files import read_csv
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tabscore.storage import materialize

TEXT_COLUMNS = [*prices.PLACE, "role"]


def salary_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table as CSV with a header and read it back. Lossless, except empty strings become null.

    Writes ``salary_train``, overwriting any previous export.
    """
    train_df = read_table(spark, data_dir, "salary_train").withColumnRenamed("id", "ID")
    csv_dir = Outputs(spark, output_dir).write_csv("salary_train", train_df)
    return read_csv(
        spark, csv_dir, train_df.schema, line_ending="\n", multi_line=True
    ).withColumnRenamed("ID", "id")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, relative frequencies and cardinality for each categorical training column."""
    counts_df = materialize(
        value_counts(SalaryTables(spark, data_dir).train, TEXT_COLUMNS)
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("rows"), count("value").alias("distinct_values")
    )
    # Safe to broadcast: the totals have one row for each of the four columns.
    joined_df = counts_df.filter("value is not null").join(
        broadcast(totals_df), "column_name"
    )
    return joined_df.selectExpr(
        "column_name",
        "value",
        "row_count",
        "row_count / rows as share",
        "distinct_values",
    )


def salary_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise salaries by country and role, with exact medians and population and sample standard deviations."""
    train_df = SalaryTables(spark, data_dir).train
    group_cols = ["country", "role"]
    city_counts_df = train_df.groupBy(*group_cols).agg(
        count_distinct("city").alias("cities")
    )
    return attach(
        summarise(train_df, LABEL, group_cols), city_counts_df, group_cols
    ).select(
        *group_cols,
        col("value_count").alias("row_count"),
        "cities",
        *[
            col(name).alias(f"{name}_salary")
            for name in ("min", "max", "mean", "median")
        ],
        "std_population",
        "std_sample",
    )


def enrich_city_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each training row to all cost rows for its city."""
    tables = SalaryTables(spark, data_dir)
    costs_df = tables.costs.select(
        *prices.PLACE,
        "cost_id",
        row_mean(prices.BASKETS["cost_basic"]).alias("cost_basic"),
    )
    return left_join_null_safe(tables.train, costs_df, prices.PLACE, "cost_id").select(
        "id", "cost_id", "role", LABEL, "cost_basic"
    )


def enrich_state_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join state-level median prices to training and test rows, avoiding city-level leakage."""
    tables = SalaryTables(spark, data_dir)
    state_costs = StateCosts.fit(
        tables.costs, RIDGE_DESIGN.price_count, RIDGE_DESIGN.gaps_from
    )
    return state_costs.transform(tables.both).select(
        "split", "id", *state_costs.columns
    )


def enrich_fallback_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the state-level cost index, falling back to the country median and then the global median."""
    tables = SalaryTables(spark, data_dir)
    cost_index_df = materialize(
        prices.with_median_price(prices.impute_prices(tables.costs)).select(
            *prices.STATE, "col_index"
        )
    )
    return (
        AreaCosts.fit(cost_index_df, ["col_index"])
        .transform(tables.both)
        .select("split", "id", "col_index", "source")
    )


def country_role_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country's macroeconomic features, with defaults, and the role's department and training row count."""
    tables = SalaryTables(spark, data_dir)
    features_df = CountryRoleFeatures.fit(tables.train, tables.macro).transform(
        tables.both
    )
    return features_df.select(
        "split",
        "id",
        "gdp_ppp",
        "tech_score",
        "wealth_index",
        "department",
        "role_count",
    )


def frequency_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode categories as their relative frequency in the training data. Saves the fitted ``encoder``."""
    tables = SalaryTables(spark, data_dir)
    encoder = FrequencyEncoder.fit(tables.train, TEXT_COLUMNS)
    Outputs(spark, output_dir).write_model("encoder", encoder)
    return encoder.transform(tables.both).select(
        "split", "id", *[f"{name}_freq" for name in TEXT_COLUMNS]
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each test row's active one-hot slots, based on the training categories. Saves the fitted ``encoder``."""
    tables = SalaryTables(spark, data_dir)
    encoder = OneHotEncoder.fit(tables.train, CATEGORICAL_COLUMNS)
    Outputs(spark, output_dir).write_model("encoder", encoder)
    struct_exprs = [
        f"struct({name}_slot as slot, '{name}' as column_name, {name} as category)"
        for name in CATEGORICAL_COLUMNS
    ]
    exploded_df = encoder.transform(tables.test).selectExpr(
        "id", f"inline(array({', '.join(struct_exprs)}))"
    )
    return exploded_df.filter("slot is not null").withColumn(
        "width", lit(encoder.width)
    )


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four features of the baseline model for training and test rows."""
    tables = SalaryTables(spark, data_dir)
    features, train_df = LinearFeatures.fit_transform(
        tables.train, tables.costs, BASELINE_BASKETS
    )
    combined_df = union_with_source(
        {"train": train_df, "test": features.transform(tables.test)}, "split"
    )
    return combined_df.select("split", "id", *features.names)


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the baseline features by their training mean and standard deviation. Saves the scaler as ``scaling``."""
    features_df = baseline_features(spark, data_dir)
    scaler = Standardizer.fit(
        features_df.filter("split = 'train'"), features_df.drop("split", "id").columns
    )
    Outputs(spark, output_dir).write_model("scaling", scaler)
    return scaler.transform(features_df)


def engineered_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 19 features of the tree and distilled models. Saves the fitted transformer as ``features``."""
    tables = SalaryTables(spark, data_dir)
    features = EngineeredFeatures.fit(tables.train, tables.costs)
    Outputs(spark, output_dir).write_model("features", features)
    return features.transform(tables.both).select("split", "id", *features.names)


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 11 features of the distilled network, whose cost indices use smaller baskets."""
    tables = SalaryTables(spark, data_dir)
    features = EngineeredFeatures.fit(tables.train, tables.costs, compact=True)
    return features.transform(tables.both).select("split", "id", *features.names)


def area_cost_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the state's median cost cluster, falling back to the country's, as in the stacked model."""
    tables = SalaryTables(spark, data_dir)
    clustered_df = AreaCosts.with_cost_types(tables.costs).transform(tables.both)
    return clustered_df.select(
        "split", "id", col("cluster").cast("int").alias("city_cluster"), "source"
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the network's design matrix: standardised cost principal components, followed by one-hot slot indices.

    Writes ``vectors``, a Parquet table with one MLlib feature vector per row.
    """
    tables = SalaryTables(spark, data_dir)
    design = StateDesign.fit(tables.train, tables.costs, NETWORK_DESIGN)
    vectors_df = design.vectors(tables.both).select("split", "id", "features")
    Outputs(spark, output_dir).publish("vectors", vectors_df.write.parquet)
    numeric_cols, slot_cols, width = design.layout
    return design.transform(tables.both).select(
        "split", "id", *numeric_cols, *slot_cols, lit(width).alias("width")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Create a deterministic train/validation split, holding out approximately ``share`` of the rows."""
    split = when(is_held_out("id", share, seed), "validation").otherwise("train")
    return SalaryTables(spark, data_dir).train.select("id", split.alias("split"), LABEL)


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the training rows to cross-validation folds, both in id order and shuffled."""
    train_df = SalaryTables(spark, data_dir).train
    ordered = ordered_fold(train_df, "id", folds)
    shuffled = shuffled_fold("id", folds, seed)
    return train_df.select(
        "id", ordered.alias("ordered_fold"), shuffled.alias("shuffled_fold")
    )
