"""Holdout and cross-validation splits, model evaluation and model comparison."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tabscore.functions.metrics import regression_metrics, rmspe
from tabscore.operators.ordering import add_row_numbers

SEED = 42
_HASH_BUCKETS = 1 << 40


def is_held_out(
    key: str, fraction: float = 0.2, seed: int = SEED, purpose: str = "holdout"
) -> Column:
    """Flag about ``fraction`` of the keys as held out. Splits with different ``purpose`` values are independent.

    The split hashes the key and seed, so unlike ``randomSplit`` it is stable across repartitioning and task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    return _hash_bucket(key, seed, purpose, _HASH_BUCKETS) < round(
        fraction * _HASH_BUCKETS
    )


def shuffled_fold(key: str, num_folds: int = 5, seed: int = SEED) -> Column:
    """Assign a deterministic pseudo-random fold from 1 to ``num_folds``."""
    _validate_folds(num_folds)
    return (_hash_bucket(key, seed, "fold", num_folds) + 1).cast("int")


def ordered_fold(df: DataFrame, key: str, num_folds: int = 5) -> Column:
    """Assign contiguous, equal-sized, 1-based folds ordered by the unique ``key``; earlier folds get the remainder.

    Only the boundary keys are collected, so the resulting expression just compares against them.
    """
    _validate_folds(num_folds)
    numbered_df, count = add_row_numbers(df.select(key), [key])
    fold_starts = [
        1 + fold * (count // num_folds) + min(fold, count % num_folds)
        for fold in range(1, num_folds)
    ]
    boundary_keys = (
        numbered_df.filter(col("position").isin(fold_starts)).select(key).collect()
    )
    return sum(
        ((col(key) >= boundary).cast("int") for (boundary,) in boundary_keys), lit(1)
    )


def mask_labels_by_fold(label: str, fold: Column, num_folds: int) -> dict[int, Column]:
    """Return the training target for each fold: the label, set to null in that fold's own rows."""
    return {
        fold_id: when(fold != fold_id, col(label))
        for fold_id in range(1, num_folds + 1)
    }


def out_of_fold_prediction(fold: Column, predictions: Mapping[int, Column]) -> Column:
    """Select each row's prediction from the model fitted without that row's fold."""
    return coalesce(
        *[when(fold == fold_id, pred) for fold_id, pred in predictions.items()],
        expr("double(null)"),
    )


def average_predictions(predictions: Sequence[Column]) -> Column:
    """Average several models' predictions; the result is null if any prediction is null."""
    return sum(predictions[1:], predictions[0]) / len(predictions)


def compute_errors_by_group(
    df: DataFrame, group_cols: Sequence[str], actual: Column, predicted: Column
) -> DataFrame:
    """Compute ``n``, ``rmspe`` (in percent), ``rmse``, ``mae`` and ``r2`` for each group."""
    grouped = df.select(
        *group_cols, actual.alias("actual"), predicted.alias("predicted")
    ).groupBy(*group_cols)
    metric_inputs = col("actual"), col("predicted")
    metrics_df = grouped.agg(
        rmspe(*metric_inputs).alias("rmspe"), *regression_metrics(*metric_inputs)
    )
    return metrics_df.select(*group_cols, "n", "rmspe", "rmse", "mae", "r2")


def compare_models(
    df: DataFrame, label: str, predictions: Mapping[str, Column]
) -> list[dict]:
    """Compute error metrics per ``model`` in one pass, preserving model order. Metrics are None for empty input."""
    wide_df = df.select(
        label,
        *[
            pred.alias(f"_model_{index}")
            for index, pred in enumerate(predictions.values())
        ],
    )
    long_df = wide_df.select(
        label, posexplode(array(*wide_df.columns[1:])).alias("model", "value")
    )
    metrics_df = compute_errors_by_group(long_df, ["model"], col(label), col("value"))
    metrics_by_index = {row["model"]: row.asDict() for row in metrics_df.collect()}
    empty_metrics = dict.fromkeys(metrics_df.columns) | {"n": 0}
    return [
        metrics_by_index.get(index, empty_metrics) | {"model": name}
        for index, name in enumerate(predictions)
    ]


def summarise_folds(metrics_df: DataFrame, metric: str) -> list[dict]:
    """Return one record per ``fold``, adding the mean and population standard deviation of ``metric`` across folds."""
    records = sorted(
        (row.asDict() for row in metrics_df.collect()),
        key=lambda record: record["fold"],
    )
    values = [record[metric] for record in records if record[metric] is not None]
    mean, std = (
        (float(np.mean(values)), float(np.std(values))) if values else (None, None)
    )
    return [
        record | {f"mean_{metric}": mean, f"std_{metric}": std} for record in records
    ]


def best_model(model_metrics: Sequence[Mapping], metric: str = "rmspe") -> str:
    """Return the name of the model with the lowest ``metric``. Ties go to the first model, and None ranks last."""
    return min(
        model_metrics, key=lambda record: (record[metric] is None, record[metric] or 0)
    )["model"]


def _hash_bucket(key: str, seed: int, purpose: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(f"{purpose}:{seed}"), key), lit(num_buckets))


def _validate_folds(num_folds: int) -> None:
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
