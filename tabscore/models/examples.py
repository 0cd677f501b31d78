"""Training examples with numeric features and one-hot indicator slots, shared across multiple models."""

from collections.abc import Collection, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tabscore.functions.literals import sql_name
from tabscore.models.matrices import MatrixBlocks
from tabscore.storage import materialize

# A variance below this fraction of the mean square is treated as rounding noise.
_NOISE_THRESHOLD = 1e-12


class FeatureLayout(NamedTuple):
    """Layout of ``width`` features: the ``numbers`` columns, then one-hot indicators indexed by the ``slots`` columns."""

    numbers: Sequence[str]
    slots: Sequence[str]
    width: int


def input_columns(layout: FeatureLayout) -> list[Column]:
    """Return the feature columns with nulls filled: 0 for numeric features, the out-of-range index ``width`` for slots."""
    defaults = {name: 0 for name in layout.numbers} | {
        name: layout.width for name in layout.slots
    }
    return [
        expr(f"coalesce({sql_name(name)}, {default})").alias(name)
        for name, default in defaults.items()
    ]


def aggregate_examples(
    df: DataFrame, layout: FeatureLayout, targets: Sequence[Column], weight: str | None
) -> DataFrame:
    """Materialize one row per distinct feature vector, followed by ``copies_N`` and then ``mean_N`` for each target.

    A null target excludes the row from that target's model. Under squared error, rows with identical features are
    equivalent to their mean target weighted by their count, so the aggregation does not affect the fit. ``weight``
    names an optional column holding the number of rows each input row already represents.
    """
    target_cols = [target.alias(f"_target_{i}") for i, target in enumerate(targets)]
    inputs_df = df.select(
        *input_columns(layout),
        *target_cols,
        (col(weight) if weight else lit(1)).alias("_copies"),
    )
    count_cols, mean_cols = [], []
    for i in range(len(targets)):
        count_sql = f"sum(if(_target_{i} is null, 0, _copies))"
        count_cols.append(expr(f"{count_sql} as copies_{i}"))
        mean_cols.append(
            expr(
                f"coalesce(try_divide(sum(_copies * _target_{i}), {count_sql}), 0) as mean_{i}"
            )
        )
    return materialize(
        inputs_df.groupBy(*layout.numbers, *layout.slots).agg(*count_cols, *mean_cols)
    )


def unpack_examples(
    block: np.ndarray, layout: FeatureLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split a matrix of aggregated examples into numeric features, slots, row counts and target means."""
    numeric_features, slots, targets = np.split(
        block, np.cumsum([len(layout.numbers), len(layout.slots)]), axis=1
    )
    return numeric_features, slots.astype(np.int64), *np.split(targets, 2, axis=1)


class FeatureStats(NamedTuple):
    """Numeric feature means and standard deviations, and a mask of ``used`` features, for one model's training rows.

    Constant features get a standard deviation of 1. Numeric features are always used; indicators only if a row sets them.
    """

    means: np.ndarray
    deviations: np.ndarray
    used: np.ndarray

    @classmethod
    def measure(
        cls,
        blocks: MatrixBlocks,
        layout: FeatureLayout,
        model_targets: Sequence[Collection[int]],
    ) -> list[Self]:
        """Compute statistics for each model, given its target indices, in one pass over the aggregated examples."""

        def compute_block_sums(block: np.ndarray) -> dict:
            numeric_features, slots, counts, _ = unpack_examples(block, layout)
            row_weights = np.stack(
                [counts[:, list(targets)].sum(axis=1) for targets in model_targets]
            )
            slot_counts = [
                np.bincount(slots[weights > 0].ravel(), minlength=layout.width + 1)[:-1]
                for weights in row_weights
            ]
            power_sums = {
                "rows": row_weights.sum(axis=1),
                "first": row_weights @ numeric_features,
                "second": row_weights @ numeric_features**2,
            }
            return power_sums | {"uses": np.stack(slot_counts)}

        totals = blocks.sum(compute_block_sums)
        means, mean_squares = (
            totals[moment] / totals["rows"][:, None] for moment in ("first", "second")
        )
        variances = np.where(
            mean_squares - means**2 > _NOISE_THRESHOLD * mean_squares,
            mean_squares - means**2,
            1.0,
        )
        used = (totals["uses"] > 0) | (np.arange(layout.width) < len(layout.numbers))
        return [cls(*stats) for stats in zip(means, np.sqrt(variances), used)]
