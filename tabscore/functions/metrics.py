"""Regression metrics as aggregate expressions.

Rows with a null actual value are ignored. In the remaining rows, any null or non-finite prediction makes the
whole group's metric null, because skipping the row, as ``avg`` would, rewards omitting hard cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabscore.functions.numeric import finite


def has_complete_predictions(actual: Column, predicted: Column) -> Column:
    """Return whether the group has actual values and a finite prediction for each of them."""
    return bool_and(when(actual.isNotNull(), finite(predicted).isNotNull()))


def rmspe(actual: Column, predicted: Column, scale: float = 100.0) -> Column:
    """Compute the root mean squared percentage error; ``scale=1`` gives a fraction.

    Zero actuals are skipped because their relative error is undefined. If all actuals are zero, the result is 0.
    """
    relative_error = try_divide(actual - predicted, actual)
    error = scale * sqrt(coalesce(avg(relative_error * relative_error), lit(0.0)))
    return when(has_complete_predictions(actual, predicted), error)


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregate columns ``n``, ``sse``, ``mse``, ``rmse``, ``mae`` and ``r2``.

    ``r2`` is null for a single row. For constant actuals it is 1 if every prediction is exact, otherwise 0.
    """
    is_complete = has_complete_predictions(actual, predicted)
    residual = actual - predicted
    count = F.count(actual)
    sse = F.sum(residual * residual)
    r2 = when(F.min(actual) == F.max(actual), (sse == 0).cast("double")).otherwise(
        1 - try_divide(sse, count * var_pop(actual))
    )
    metrics = {
        "sse": sse,
        "mse": sse / count,
        "rmse": sqrt(sse / count),
        "mae": avg(F.abs(residual)),
        "r2": when(count > 1, r2),
    }
    return [
        count.alias("n"),
        *[when(is_complete, metric).alias(name) for name, metric in metrics.items()],
    ]
