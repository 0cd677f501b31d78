"""Pre-aggregate labelled rows into one row per distinct combination of feature values.

A model on a few categorical features predicts the same value for every row in a group. The group's count, means and
variances therefore determine both the fit and the error metrics exactly, so the table is read once and never joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabscore.storage import materialize

COPIES_COLUMN = "copies"


def pool_rows(rows: DataFrame, keys: Sequence[str | Column], label: str) -> DataFrame:
    """Materialize one row per group, with its count as ``copies``, its mean as ``label``, and error metric inputs."""
    inverse_label = try_divide(lit(1.0), col(label))
    pooled_df = rows.groupBy(*keys).agg(
        count(label).alias(COPIES_COLUMN),
        avg(label).alias(label),
        var_pop(label).alias("variance"),
        count(inverse_label).alias("nonzero_copies"),
        avg(inverse_label).alias("inverse_mean"),
        var_pop(inverse_label).alias("inverse_variance"),
    )
    return materialize(pooled_df)


def pooled_mse(label: str, predicted: Column) -> Column:
    """Return the MSE of the original rows: the weighted mean of each group's variance plus its mean's squared error."""
    group_mse = col("variance") + (col(label) - predicted) ** 2
    return F.sum(col(COPIES_COLUMN) * group_mse) / F.sum(COPIES_COLUMN)


def compute_weighted_errors(
    pooled_df: DataFrame, group_cols: Sequence[str], label: str, predicted: Column
) -> DataFrame:
    """Compute ``n``, ``rmspe`` (in percent) and ``rmse`` per group, as if evaluated on the original rows."""
    prediction = col("predicted")
    group_mspe = (
        1 - prediction * col("inverse_mean")
    ) ** 2 + prediction * prediction * col("inverse_variance")
    mspe = try_divide(
        F.sum(col("nonzero_copies") * group_mspe), F.sum("nonzero_copies")
    )
    grouped = pooled_df.withColumn("predicted", predicted).groupBy(*group_cols)
    return grouped.agg(
        coalesce(F.sum(COPIES_COLUMN), lit(0)).alias("n"),
        when(count(prediction) > 0, 100 * sqrt(coalesce(mspe, lit(0.0)))).alias(
            "rmspe"
        ),
        sqrt(pooled_mse(label, prediction)).alias("rmse"),
    )
