"""Gaussian naive Bayes without smoothing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tabscore.functions.literals import sql_name
from tabscore.storage import materialize

CLASSES_PER_PASS = 4096


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """A fitted model. ``classes`` has one row per candidate class: its ``label``, ``base`` score, means and variances."""

    features: list[str]
    classes: DataFrame
    class_count: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        variance_floor: float = 0.0,
    ) -> Self:
        """Estimate priors, means and population variances in one aggregation.

        A class with a constant feature has an undefined density. Unless ``variance_floor`` is positive, it is
        never predicted, but its rows still count towards the total used for the other classes' priors.
        """
        variances = [
            greatest(
                when(F.min(name) < F.max(name), var_pop(name)), lit(variance_floor)
            )
            for name in features
        ]
        stats_df = materialize(
            rows.groupBy(col(label).alias("label")).agg(
                count("*").alias("size"),
                array(*map(avg, features)).alias("means"),
                array(*variances).alias("variances"),
            )
        )
        class_count, row_count = stats_df.agg(count("*"), F.sum("size")).first()
        base_score = aggregate(
            "variances",
            log(col("size") / (row_count or 1)),
            lambda acc, v: acc - 0.5 * log(2 * math.pi * v),
        )
        classes_df = stats_df.filter(array_min("variances") > 0).select(
            "label", base_score.alias("base"), "means", "variances"
        )
        return cls(list(features), classes_df, class_count)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (the lowest label on ties) and its ``log_score``; null if there is no candidate class.

        Classes are attached by scalar subquery, a few thousand at a time, to avoid shuffling the input rows.
        """
        num_passes = max(-(-self.class_count // CLASSES_PER_PASS), 1)
        best_class = array_min(F.transform("_classes", self._cost))
        for pass_idx in range(num_passes):
            class_batch_df = self.classes.filter(
                pmod(xxhash64("label"), lit(num_passes)) == pass_idx
            )
            with_classes_df = (materialize(rows) if pass_idx else rows).withColumn(
                "_classes", class_batch_df.agg(collect_list(struct("*"))).scalar()
            )
            rows = with_classes_df.withColumn(
                "_best", least("_best", best_class) if pass_idx else best_class
            ).drop("_classes")
        return rows.withColumns(
            {"prediction": col("_best.label"), "log_score": -col("_best.cost")}
        ).drop("_best")

    def _cost(self, class_stats: Column) -> Column:
        deltas = [
            col(sql_name(name)) - class_stats["means"][i]
            for i, name in enumerate(self.features)
        ]
        quadratic_term = sum(
            0.5 * delta * delta / class_stats["variances"][i]
            for i, delta in enumerate(deltas)
        )
        return struct(
            (quadratic_term - class_stats["base"]).alias("cost"),
            class_stats["label"].alias("label"),
        )
